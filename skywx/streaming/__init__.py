"""Structured Streaming jobs.

Each job is a transformation of message streams, wrapped in a ``StreamJob`` that can be started
on live sources. A companion function taking ``(spark, data_dir)`` replays the captured
messages in a data directory through the same job and returns its output.
"""
