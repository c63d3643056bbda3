"""Order analytics: loading, documenting and summarizing the seven order tables."""
