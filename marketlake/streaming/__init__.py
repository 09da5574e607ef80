"""Incremental jobs on Structured Streaming: the batch jobs applied per micro-batch."""
