"""Column-level helpers: code tables, zone-safe time arithmetic and text rules."""
