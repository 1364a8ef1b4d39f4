"""Column expressions: code tables, planar geometry, severity and rounding."""
