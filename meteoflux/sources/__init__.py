"""Readers and writers: stored tables, wide station files, the message log,
appended summary text, report exports and snapshots."""
