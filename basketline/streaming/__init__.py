"""Structured Streaming jobs.

Each job processes the files that arrived since its last run, updates the tables under ``target``
and returns. Calling it again with the same ``target`` resumes from its checkpoint.
"""
