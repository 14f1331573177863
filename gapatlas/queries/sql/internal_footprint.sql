-- needs: brand_resolution
WITH records AS (SELECT *, NOT is_decommissioned AS live FROM brand_resolution WHERE country IS NOT NULL)
SELECT merchant, vertical, country,
       count(DISTINCT uid) FILTER (live) AS internal_stores,
       count(DISTINCT uid) FILTER (NOT live) AS former_stores,
       count(DISTINCT city) FILTER (live) AS internal_cities,
       count(DISTINCT account_id) FILTER (live) AS internal_accounts,
       count(DISTINCT uid) FILTER (live AND data_source = 'gateway') AS gateway_stores,
       count(DISTINCT uid) FILTER (live AND data_source = 'acquiring') AS acquiring_stores,
       count(DISTINCT uid) FILTER (live AND data_source = 'taxfree') AS taxfree_stores,
       count(DISTINCT uid) FILTER (live AND opportunity_id IS NOT NULL) AS stores_in_open_opportunity,
       count(DISTINCT uid) FILTER (live AND is_shared_location) AS shared_location_stores
FROM records
GROUP BY ALL
