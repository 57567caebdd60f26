"""Streaming jobs over a landing folder of frame-log files, each
micro-batch handled with DataFrame code and idempotent partition writes."""
