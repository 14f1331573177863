-- needs: merchant_coverage
SELECT merchant, country_coverage_pct, country_whitespace_count,
       row_number() OVER (ORDER BY country_coverage_pct DESC NULLS LAST, merchant) AS coverage_position,
       row_number() OVER (ORDER BY country_whitespace_count DESC, merchant) AS unserved_position
FROM merchant_coverage
