"""Access control: grants, tag-based column masks and row filters, and access reviews."""
