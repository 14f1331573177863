-- needs: country_whitespace merchant_coverage
SELECT row_number() OVER (ORDER BY merchant, source_tier, source_name, source_url, as_of_period) AS position, *
FROM (SELECT merchant, source_name, source_url, as_of_period, source_tier FROM country_whitespace
      UNION SELECT merchant, source_name, source_url, as_of_period, source_tier FROM merchant_coverage)
WHERE source_url IS NOT NULL
