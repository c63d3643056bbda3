"""Suggestions and answers for human review. This package never modifies tags, grants or comments."""
