-- needs: country_whitespace
SELECT merchant, count(DISTINCT country) AS sized_countries, sum(value_25pct)::BIGINT AS total_value_25pct,
       sum(value_full)::BIGINT AS total_value_full
FROM country_whitespace
WHERE gap_units > 0
GROUP BY merchant
