-- needs: franchisee_leads merchant_coverage
WITH facts AS (
    SELECT 3 AS reach, MAP {'total_served_stores': served_stores} AS metrics, merchant, vertical, operating_model
    FROM merchant_coverage
    UNION ALL BY NAME
    SELECT 7 AS reach,
           MAP {'total_gap_units': gap_units, 'total_value_25': value_25pct, 'total_value_full': value_full} AS metrics,
           c.merchant, c.vertical, operating_model, country, region, is_whitespace, w.source_tier
    FROM country_whitespace w LEFT JOIN merchant_coverage c ON c.merchant = w.merchant
    UNION ALL BY NAME
    SELECT 11 AS reach, MAP {'lead_value_25': est_gap_value_25pct} AS metrics,
           c.merchant, c.vertical, operating_model, w.country, w.region, is_whitespace, w.source_tier,
           operator_name, operator_role, opportunity_type, existing_relationship
    FROM franchisee_leads l
    LEFT JOIN country_whitespace w ON w.merchant = l.merchant AND w.country = l.country
    LEFT JOIN merchant_coverage c ON c.merchant = w.merchant
), by_dimension AS (
    SELECT metrics, unnest(map_entries(MAP {
        'merchant': merchant, 'vertical': vertical, 'operating_model': operating_model,
        'country': country, 'region': region, 'is_whitespace': is_whitespace::VARCHAR, 'source_tier': source_tier,
        'operator_name': operator_name, 'operator_role': operator_role, 'opportunity_type': opportunity_type,
        'existing_relationship': existing_relationship::VARCHAR})[:reach]) AS split
    FROM facts
)
SELECT measure.key AS metric, split.key AS dimension, split.value AS dimension_value,
       sum(measure.value)::BIGINT AS metric_value
FROM (SELECT split, unnest(map_entries(metrics)) AS measure FROM by_dimension)
GROUP BY ALL
