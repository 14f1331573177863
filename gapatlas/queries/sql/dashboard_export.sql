-- needs: country_whitespace merchant_coverage
SELECT merchant, country, region, if(gap_kind = 'WIN_BACK', 'Win-back', 'New country') AS gap_kind_label,
       external_units, internal_stores, former_stores, gap_units, benchmark_per_store, benchmark_basis,
       value_25pct AS scenario_value, nullif(source_name, '') AS source_name, nullif(as_of_period, '') AS as_of_period,
       nullif(source_tier, '') AS source_tier, nullif(source_url, '') AS source_url
FROM country_whitespace
WHERE merchant IN (SELECT merchant FROM merchant_coverage) AND region IN ('WEST', 'EAST')
  AND gap_units > 0 AND gap_kind IN ('NEW_COUNTRY', 'WIN_BACK')
