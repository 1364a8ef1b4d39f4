SELECT * FROM factor_contributions
ORDER BY attribute_name, rate_ratio DESC, attribute_value, contributing_factor
