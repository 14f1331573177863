-- needs: published_markets internal_footprint blended_benchmark
-- Values are rounded in whole-number arithmetic on cents, so that halves are exact.
WITH markets AS (
    SELECT p.*, coalesce(f.internal_stores, 0) AS live, coalesce(f.former_stores, 0) AS former,
           greatest(p.external_units - live, 0) AS gap, own.merchant IS NOT NULL AS has_own,
           (coalesce(own.ttm_revenue, blend.ttm_revenue) * 100)::HUGEINT AS cents,
           coalesce(own.revenue_stores, blend.revenue_stores)::HUGEINT AS stores
    FROM published_markets p
    LEFT JOIN internal_footprint f USING (merchant, country)
    LEFT JOIN value_benchmark own USING (merchant, country)
    LEFT JOIN blended_benchmark blend USING (merchant)
)
SELECT merchant, (SELECT max(vertical) FROM internal_footprint f WHERE f.merchant = markets.merchant) AS vertical,
       country, region, external_units, live AS internal_stores, former AS former_stores, gap AS gap_units,
       live = 0 AS is_whitespace,
       if(live > 0, 'DEPTH', if(former > 0, 'WIN_BACK', 'NEW_COUNTRY')) AS gap_kind,
       ((sign(cents) * ((2 * abs(cents) + stores) // (2 * stores)))::BIGINT * 0.01)::DECIMAL(38, 2)
           AS benchmark_per_store,
       if(has_own, 'COUNTRY_REALISED', 'MERCHANT_BLENDED') AS benchmark_basis,
       (sign(cents) * ((abs(cents) * gap + 50 * stores) // (100 * stores)))::BIGINT AS value_full,
       (sign(cents) * ((abs(cents) * gap + 200 * stores) // (400 * stores)))::BIGINT AS value_25pct,
       (sign(cents) * ((abs(cents) * gap + 500 * stores) // (1000 * stores)))::BIGINT AS value_10pct,
       source_name, source_url, as_of_period, source_tier
FROM markets LEFT JOIN country_regions USING (country)
