"""Governed analytics as Spark jobs: summaries, access control, discovery, audit and lineage."""

__version__ = "0.1.0"
