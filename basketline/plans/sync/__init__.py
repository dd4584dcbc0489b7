"""Jobs that incrementally load warehouse tables from landed API pages and report files.

Each job takes a ``target`` directory, loads the input not yet processed for that target and commits
its tables together with its checkpoint. Jobs are idempotent and safe to rerun after a failure.
Late-arriving or partial input ultimately produces the same tables as a single load of all input.
"""
