"""Structured Streaming jobs that update results incrementally as files arrive.

Each job stores its checkpoint and results under one folder and resumes from that checkpoint on
restart. Micro-batch processing is idempotent. Releases and individual rows can arrive months late
and must still be included, so no job sets a watermark.
"""
