-- needs: brand_resolution
SELECT merchant, product_family, count(DISTINCT uid) AS location_count, count(DISTINCT country) AS country_count
FROM brand_resolution
JOIN (VALUES ('gateway', 'Gateway'), ('gateway_web', 'Gateway'), ('acquiring', 'Acquiring'),
             ('taxfree', 'Tax Free'), ('taxfree_legacy', 'Tax Free'), ('pms', 'PMS'))
    AS families(data_source, product_family) USING (data_source)
GROUP BY ALL
