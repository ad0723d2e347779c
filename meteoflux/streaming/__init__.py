"""Structured Streaming jobs over the message log.

Every job reads the log with ``readStream`` (Kafka, or a folder of log files),
keeps its read positions in a checkpoint, and writes in a way that a retried
micro-batch replaces its own output instead of adding to it.
"""
