-- needs: country_whitespace merchant_coverage
SELECT capture_pct,
       (row_number() OVER (PARTITION BY capture_pct ORDER BY scenario_value DESC NULLS LAST, merchant, country))::INT
           AS position,
       merchant, country, merchant || ' · ' || country AS label, gap_kind, gap_units, scenario_value
FROM country_whitespace,
     LATERAL (VALUES (10, value_10pct), (25, value_25pct), (100, value_full)) AS scenarios(capture_pct, scenario_value)
WHERE gap_units > 0 AND merchant IN (SELECT merchant FROM merchant_coverage)
QUALIFY position <= 15
