-- needs: refresh_country_units country_whitespace
WITH stripped AS (
    SELECT regexp_replace(COLUMNS(['merchant', 'external_units']), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'),
           canonical AS country
    FROM refresh_country_units JOIN country_names ON raw = country
    WHERE source_id IN ('filings', 'registers', 'directories') AND granularity = 'country' AND canonical IS NOT NULL
), refreshed AS (
    SELECT merchant, country, units_after, greatest(units_after - coalesce(internal_stores, 0), 0) AS gap_after,
           (coalesce(own.ttm_revenue, blend.ttm_revenue) * 100)::HUGEINT AS cents,
           coalesce(own.revenue_stores, blend.revenue_stores)::HUGEINT AS stores
    FROM (SELECT merchant, country, sum(TRY_CAST(external_units AS BIGINT))::BIGINT AS units_after
          FROM stripped GROUP BY ALL HAVING units_after IS NOT NULL)
    LEFT JOIN internal_footprint USING (merchant, country)
    LEFT JOIN value_benchmark own USING (merchant, country)
    LEFT JOIN blended_benchmark blend USING (merchant)
)
SELECT merchant, country,
       if(external_units IS NULL, 'ADDED', if(units_after IS NULL, 'REMOVED', 'CHANGED')) AS change,
       external_units AS units_before, units_after, gap_units AS gap_before, gap_after, value_25pct AS value_before,
       (sign(cents) * ((abs(cents) * gap_after + 200 * stores) // (400 * stores)))::BIGINT AS value_after
FROM country_whitespace FULL JOIN refreshed USING (merchant, country)
WHERE external_units IS DISTINCT FROM units_after
