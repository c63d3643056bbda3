"""Table and column lineage: upstream sources, downstream dependents and graph structure."""
