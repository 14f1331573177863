-- needs: published_markets internal_footprint
WITH served AS (
    SELECT merchant, max(vertical) AS vertical,
           count(*) FILTER (internal_stores > 0) AS countries,
           count(*) FILTER (internal_stores = 0 AND former_stores > 0) AS left_countries,
           sum(COLUMNS('stores'))::BIGINT
    FROM internal_footprint
    GROUP BY merchant
)
SELECT merchant, coalesce(vertical, 'Unknown') AS vertical, unit_type, operating_model,
       brand_total_units, brand_total_countries,
       coalesce(countries, 0) AS served_countries, coalesce(internal_stores, 0) AS served_stores,
       coalesce(shared_location_stores, 0) AS shared_location_stores, coalesce(former_stores, 0) AS former_stores,
       coalesce(left_countries, 0) AS former_only_countries, coalesce(gateway_stores, 0) AS gateway_stores,
       coalesce(acquiring_stores, 0) AS acquiring_stores,
       coalesce(stores_in_open_opportunity, 0) AS stores_in_open_opportunity,
       external_known_countries, external_known_units,
       if(brand_total_units = 0, 0 * internal_stores,
          sign(brand_total_units) * ((2000 * internal_stores // abs(brand_total_units) + 1) // 2)) / 10
           AS store_coverage_pct,
       if(brand_total_countries = 0, 0 * countries,
          sign(brand_total_countries) * ((2000 * countries // abs(brand_total_countries) + 1) // 2)) / 10
           AS country_coverage_pct,
       greatest(coalesce(brand_total_countries, 0) - served_countries, 0) AS country_whitespace_count,
       source_name, source_url, as_of_period, source_tier
FROM brand_totals
LEFT JOIN served USING (merchant)
LEFT JOIN (SELECT merchant, count(*) AS external_known_countries, sum(external_units)::BIGINT AS external_known_units
           FROM published_markets GROUP BY merchant) USING (merchant)
