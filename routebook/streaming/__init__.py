"""Structured Streaming jobs that incrementally update stored tables as data arrives.

Feeds can arrive weeks late and must still be processed, so no job uses a watermark. Every
micro-batch is applied idempotently, so a restart neither loses nor duplicates data.
"""
