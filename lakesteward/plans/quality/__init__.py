"""Data quality: detect rows that violate key constraints and documented value rules."""
