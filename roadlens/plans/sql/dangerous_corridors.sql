SELECT * FROM dangerous_corridors
ORDER BY total_severity_score DESC, segment_id, factor_rank, contributing_factor
