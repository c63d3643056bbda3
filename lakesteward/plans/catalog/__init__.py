"""Data catalog: table discovery, tag governance and metadata maintenance."""
