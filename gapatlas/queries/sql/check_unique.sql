-- needs: franchisee_leads merchant_coverage
SELECT table_name, key_columns, array_to_string(key, ' | ') AS key_value, count(*) AS occurrences
FROM (SELECT 'merchant_coverage' AS table_name, 'merchant' AS key_columns, [merchant] AS key FROM merchant_coverage
      UNION ALL SELECT 'country_whitespace', 'merchant,country', [merchant, country] FROM country_whitespace
      UNION ALL SELECT 'external_footprint', 'merchant,country', [merchant, country] FROM external_footprint
      UNION ALL SELECT 'franchisee_leads', 'priority_rank', [priority_rank::VARCHAR] FROM franchisee_leads
      UNION ALL SELECT 'franchisee_leads', 'merchant,country,operator_name', [merchant, country, operator_name]
                FROM franchisee_leads)
WHERE list_count(key) = len(key)
GROUP BY table_name, key_columns, key
HAVING count(*) > 1
