SELECT uid, account_id, data_source, brand, customer_name, account_name, country, merchant, vertical
FROM outlets, LATERAL (
    SELECT merchant, max(vertical) AS vertical
    FROM brand_rules
    WHERE rule_type = 'include' AND match_mode = 'ilike' AND lower(brand) LIKE lower(pattern)
    GROUP BY merchant
)
