SELECT * FROM fct_crash_factors
