-- needs: franchisee_leads merchant_coverage
WITH counts AS (
    SELECT 'staged_outlets' AS table_name, count(*) - count(COLUMNS(['data_source'])) FROM staged_outlets
    UNION ALL BY NAME
    SELECT 'brand_resolution' AS table_name,
           count(*) - count(COLUMNS(['merchant', 'is_shared_location', 'is_decommissioned']))
    FROM brand_resolution
    UNION ALL BY NAME
    SELECT 'internal_footprint' AS table_name, count(*) - count(COLUMNS(['merchant', 'country']))
    FROM internal_footprint
    UNION ALL BY NAME
    SELECT 'value_benchmark' AS table_name, count(*) - count(COLUMNS(['merchant', 'country'])) FROM value_benchmark
    UNION ALL BY NAME
    SELECT 'external_footprint' AS table_name, count(*) - count(COLUMNS(['merchant', 'country', 'source_url']))
    FROM external_footprint
    UNION ALL BY NAME
    SELECT 'country_whitespace' AS table_name, count(*) - count(COLUMNS(['merchant', 'country', 'source_url']))
    FROM country_whitespace
    UNION ALL BY NAME
    SELECT 'merchant_coverage' AS table_name, count(*) - count(COLUMNS(['merchant', 'source_url']))
    FROM merchant_coverage
    UNION ALL BY NAME
    SELECT 'franchisee_leads' AS table_name,
           count(*) - count(COLUMNS(['merchant', 'operator_name', 'source_url', 'priority_rank']))
    FROM franchisee_leads
    UNION ALL BY NAME
    SELECT 'merchant_briefings' AS table_name, count(*) - count(COLUMNS(['merchant'])) FROM merchant_coverage
)
SELECT * FROM counts UNPIVOT (null_rows FOR column_name IN (COLUMNS(* EXCLUDE (table_name)))) WHERE null_rows > 0
