"""Readers and writers. All schemas are declared explicitly, never inferred from the data."""
