-- needs: outlet_merchants revenue_by_outlet
WITH brands AS (
    SELECT brand_name, count(*) AS outlet_count, coalesce(sum(revenue), 0) AS ttm_revenue
    FROM (SELECT DISTINCT uid, lower(trim(brand, ' ')) AS brand_name FROM staged_outlets)
    LEFT JOIN revenue_by_outlet USING (uid)
    WHERE brand_name <> '' AND uid IS NOT NULL AND uid NOT IN (SELECT uid FROM outlet_merchants)
    GROUP BY brand_name
)
SELECT (row_number() OVER (ORDER BY ttm_revenue DESC, brand_name))::INT AS position, *
FROM brands
QUALIFY position <= 100
