"""Batch pipelines, organized into one package per domain.

In each package, the topic modules define DataFrame transformations, ``jobs`` runs them on a
directory of tables, and ``sql`` reproduces the exact results in DuckDB SQL as a cross-check.
"""
