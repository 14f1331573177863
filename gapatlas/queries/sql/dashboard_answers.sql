-- needs: filter_domains merchant_coverage country_whitespace franchisee_leads
WITH views AS (
    SELECT *
    FROM (SELECT value AS merchant FROM filter_domains WHERE dimension = 'merchant' UNION ALL SELECT NULL),
         (SELECT value AS region FROM filter_domains WHERE dimension = 'region' UNION ALL SELECT NULL),
         (VALUES ('NEW_COUNTRY'), ('WIN_BACK'), ('DEPTH'), (NULL)) AS kinds(gap_kind),
         (VALUES (10), (25), (100)) AS scenarios(capture_pct),
         (VALUES (true), (false)) AS switch(warm_only)
), covered AS (
    SELECT v.*, count(c.merchant) AS merchants, sum(served_stores) AS served_stores,
           sum(country_whitespace_count) AS unserved_countries
    FROM views v LEFT JOIN merchant_coverage c ON coalesce(c.merchant = v.merchant, true)
    GROUP BY ALL
), gaps AS (
    SELECT v.*, w.gap_units, coalesce(w.gap_kind = v.gap_kind, true) AS is_of_kind,
           CASE capture_pct WHEN 10 THEN value_10pct WHEN 25 THEN value_25pct ELSE value_full END AS value
    FROM views v
    LEFT JOIN (FROM country_whitespace SEMI JOIN merchant_coverage USING (merchant) WHERE gap_units > 0) w
        ON (v.merchant IS NULL OR w.merchant = v.merchant) AND (v.region IS NULL OR w.region = v.region)
), leads AS (
    SELECT v.*, count_if(is_warm AND gap_status = 'OPEN_GAP') AS warm_open_leads,
           count_if(is_warm AND gap_status = 'UNSIZED') AS warm_unsized_leads,
           count_if(is_warm OR NOT warm_only) AS leads_shown, count_if(gap_status = 'UNSIZED') AS unsized_leads,
           sum(est_gap_value_25pct) FILTER (is_warm OR NOT warm_only) AS value_shown
    FROM views v
    JOIN (FROM franchisee_leads SEMI JOIN merchant_coverage USING (merchant)) l
        ON (v.merchant IS NULL OR l.merchant = v.merchant) AND (v.region IS NULL OR l.region = v.region)
    GROUP BY ALL
)
SELECT merchant, region, gap_kind, capture_pct, warm_only,
       coalesce(sum(COLUMNS(* EXCLUDE (merchant, region, gap_kind, capture_pct, warm_only))), 0)::BIGINT
FROM (FROM covered
      UNION ALL BY NAME
      SELECT merchant, region, gap_kind, capture_pct, warm_only, sum(value) AS gap_value, sum(gap_units) AS gap_units,
             count(gap_units) AS gap_markets, 0 AS warm_open_leads, 0 AS warm_unsized_leads,
             count(gap_units) FILTER (is_of_kind) AS kind_markets, sum(gap_units) FILTER (is_of_kind) AS kind_units,
             sum(value) FILTER (is_of_kind) AS kind_value
      FROM gaps GROUP BY merchant, region, gap_kind, capture_pct, warm_only
      UNION ALL BY NAME
      FROM leads)
GROUP BY merchant, region, gap_kind, capture_pct, warm_only
