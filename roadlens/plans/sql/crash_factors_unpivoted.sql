SELECT * FROM crash_factors_unpivoted
