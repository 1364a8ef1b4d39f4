"""Readers for the city tables, the CSV exports and the centerline shapefile."""
