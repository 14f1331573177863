-- needs: franchisee_leads merchant_coverage
SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY value) AS position
FROM (SELECT 'merchant' AS dimension, merchant AS value FROM merchant_coverage
      UNION SELECT 'region', region FROM country_whitespace
      UNION SELECT 'region', region FROM franchisee_leads)
WHERE value IS NOT NULL
