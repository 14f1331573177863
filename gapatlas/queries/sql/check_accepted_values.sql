-- needs: franchisee_leads
SELECT table_name, column_name, value, count(*) AS occurrences
FROM (SELECT 'brand_rules' AS table_name, 'rule_type' AS column_name, rule_type AS value,
             ['include', 'subbrand', 'exclude'] AS allowed FROM brand_rules
      UNION ALL SELECT 'brand_rules', 'match_mode', match_mode, ['ilike', 'word', 'prefix', 'leading'] FROM brand_rules
      UNION ALL SELECT 'brand_rules', 'merchant', merchant, (SELECT list_append(list(merchant), '*') FROM brand_totals)
                FROM brand_rules
      UNION ALL SELECT 'brand_totals', 'source_tier', source_tier, ['A', 'B', 'C'] FROM brand_totals
      UNION ALL SELECT 'external_footprint', 'source_tier', source_tier, ['A', 'B', 'C'] FROM external_footprint
      UNION ALL SELECT 'brand_resolution', 'resolution_method', resolution_method, ['DIRECT', 'SUBBRAND']
                FROM brand_resolution
      UNION ALL SELECT 'country_whitespace', 'gap_kind', gap_kind, ['DEPTH', 'WIN_BACK', 'NEW_COUNTRY']
                FROM country_whitespace
      UNION ALL SELECT 'franchisee_leads', 'gap_status', gap_status,
                       ['PORTFOLIO', 'UNSIZED', 'FULLY_COVERED', 'OPEN_GAP'] FROM franchisee_leads
      UNION ALL SELECT 'franchisee_leads', 'opportunity_type', opportunity_type,
                       ['PORTFOLIO_RELATIONSHIP', 'EXPAND_EXISTING_RELATIONSHIP', 'WARM_INTRO_EXISTING_OPERATOR',
                        'KNOWN_COUNTRY_NEW_OPERATOR', 'NEW_OPERATOR_NEW_COUNTRY'] FROM franchisee_leads)
WHERE NOT list_contains(allowed, value)
GROUP BY ALL
