-- needs: check_not_null check_unique check_accepted_values check_provenance check_whitespace_invariants check_exclusions
SELECT step, if(step LIKE 'check%', 'test', 'table') AS kind, row_count,
       if(kind = 'table', 'OK', if(row_count = 0, 'PASS', 'FAIL')) AS status
FROM (SELECT 'brand_resolution' AS step, count(*) AS row_count FROM brand_resolution
      UNION ALL SELECT 'internal_footprint', count(*) FROM internal_footprint
      UNION ALL SELECT 'value_benchmark', count(*) FROM value_benchmark
      UNION ALL SELECT 'external_footprint', count(*) FROM external_footprint
      UNION ALL SELECT 'merchant_coverage', count(*) FROM merchant_coverage
      UNION ALL SELECT 'country_whitespace', count(*) FROM country_whitespace
      UNION ALL SELECT 'franchisee_leads', count(*) FROM franchisee_leads
      UNION ALL SELECT 'merchant_briefings', count(*) FROM merchant_coverage
      UNION ALL SELECT 'coverage_history', count(*) FROM merchant_coverage
      UNION ALL SELECT 'check_not_null', count(*) FROM check_not_null
      UNION ALL SELECT 'check_unique', count(*) FROM check_unique
      UNION ALL SELECT 'check_accepted_values', count(*) FROM check_accepted_values
      UNION ALL SELECT 'check_provenance', count(*) FROM check_provenance
      UNION ALL SELECT 'check_whitespace_invariants', count(*) FROM check_whitespace_invariants
      UNION ALL SELECT 'check_exclusions', count(*) FROM check_exclusions WHERE matcher = 'rules')
