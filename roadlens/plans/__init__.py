"""Table-building plans: staging, marts, reports, analyses and the table store."""
