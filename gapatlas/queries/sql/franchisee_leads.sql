-- needs: warm_franchisees country_whitespace
WITH leads AS (
    SELECT entry_id, merchant, country, r.region, operator_name, operator_role, existing_relationship,
           warm.operator_name IS NOT NULL AS is_warm, served_in, external_units,
           coalesce(f.internal_stores, 0) AS internal_stores, gap_units,
           if(country = 'GLOBAL', 'PORTFOLIO',
              if(gap_units > 0, 'OPEN_GAP', if(gap_units = 0, 'FULLY_COVERED', 'UNSIZED'))) AS gap_status,
           value_25pct AS est_gap_value_25pct,
           CASE WHEN country = 'GLOBAL' THEN 'PORTFOLIO_RELATIONSHIP'
                WHEN existing_relationship THEN 'EXPAND_EXISTING_RELATIONSHIP'
                WHEN is_warm THEN 'WARM_INTRO_EXISTING_OPERATOR'
                WHEN f.internal_stores > 0 THEN 'KNOWN_COUNTRY_NEW_OPERATOR'
                ELSE 'NEW_OPERATOR_NEW_COUNTRY' END AS opportunity_type,
           0 AS priority_rank, evidence, e.source_url, e.as_of_period
    FROM evidence_franchisees e
    LEFT JOIN warm_franchisees warm USING (operator_name)
    LEFT JOIN country_whitespace USING (merchant, country)
    LEFT JOIN internal_footprint f USING (merchant, country)
    LEFT JOIN country_regions r USING (country)
)
SELECT * REPLACE (row_number() OVER (
    ORDER BY gap_status <> 'OPEN_GAP', gap_status <> 'UNSIZED', NOT is_warm, -coalesce(est_gap_value_25pct, 0),
             merchant, country NULLS LAST, operator_name, entry_id) AS priority_rank)
FROM leads
