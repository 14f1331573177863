-- needs: refresh_country_units refresh_brand_totals refresh_franchisees
WITH seeds(stage, table_name, cells) AS (
    SELECT 'current', 'brand_rules', to_json(t) FROM brand_rules t
    UNION ALL SELECT 'current', 'brand_totals', to_json(t) FROM brand_totals t
    UNION ALL SELECT 'current', 'country_units', to_json(t) FROM country_units t
    UNION ALL SELECT 'current', 'franchisees', to_json(t) FROM franchisees t
    UNION ALL SELECT 'current', 'country_regions', to_json(t) FROM country_regions t
    UNION ALL SELECT 'refreshed', 'brand_totals', to_json(t) FROM refresh_brand_totals t
    UNION ALL SELECT 'refreshed', 'country_units', to_json(t) FROM refresh_country_units t
    UNION ALL SELECT 'refreshed', 'franchisees', to_json(t) FROM refresh_franchisees t
), tests AS (
    SELECT stage, table_name, unnest(names) AS column_name, test
    FROM (VALUES ('brand_rules', 'not_null', ['merchant', 'pattern']),
                 ('brand_totals', 'not_null', ['merchant', 'source_url', 'as_of_period']),
                 ('country_units', 'not_null', ['merchant', 'country', 'external_units', 'source_url', 'as_of_period']),
                 ('franchisees', 'not_null', ['merchant', 'country', 'operator_name', 'source_url']),
                 ('country_regions', 'not_null', ['country', 'region']),
                 ('brand_totals', 'unique', ['merchant']),
                 ('country_regions', 'unique', ['country'])) AS listed(table_name, test, names),
         (VALUES ('current'), ('refreshed')) AS stages(stage)
    WHERE stage = 'current' OR table_name NOT IN ('brand_rules', 'country_regions')
), tallies AS (
    SELECT tests.*, nullif(cells->>column_name, '') AS value, count(cells) AS n
    FROM tests LEFT JOIN seeds USING (stage, table_name)
    GROUP BY ALL
)
SELECT stage, table_name, column_name, test, sum(n)::BIGINT AS rows_tested,
       sum(if(test = 'unique', (value IS NOT NULL AND n > 1)::INT, if(value IS NULL, n, 0)))::BIGINT AS failures,
       if(failures = 0, 'PASS', 'FAIL') AS status
FROM tallies
GROUP BY stage, table_name, column_name, test
