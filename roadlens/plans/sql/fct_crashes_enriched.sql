SELECT * FROM fct_crashes_enriched
