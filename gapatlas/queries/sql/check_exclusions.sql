-- needs: brand_resolution pattern_tagging
WITH checked AS (
    SELECT 'rules' AS matcher, merchant, uid, country, brand, customer_name, account_name FROM brand_resolution
    UNION ALL
    SELECT 'brand_only', merchant, uid, canonical, brand, customer_name, account_name
    FROM pattern_tagging LEFT JOIN country_names ON raw = country
)
SELECT matcher, c.merchant, uid, c.country, lower(pattern) AS pattern, match_text
FROM checked c
JOIN text_hits h ON match_text = lower(concat(brand, ' | ', customer_name, ' | ', account_name))
                AND h.country IS NOT DISTINCT FROM c.country
WHERE rule_type = 'exclude' AND h.merchant IN (c.merchant, '*')
