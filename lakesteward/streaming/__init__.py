"""Structured Streaming jobs that update tables incrementally and resume from their checkpoints.

Most of them must handle arbitrarily late data. That rules out a watermark, and without one Spark's
state store would grow without bound. They therefore use the target table as their state: each
micro-batch is aggregated and then merged into only the affected partitions.
"""
