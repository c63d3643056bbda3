"""Data sharing: table entitlements and snapshot delivery for external recipients."""
