"""Structured Streaming jobs. Each stores its checkpoint and output under one directory.

Restarting a job on the same directory resumes from its checkpoint with exactly-once semantics.
"""
