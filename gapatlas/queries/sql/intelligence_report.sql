-- needs: location_gaps eligible_crosssell merchant_accounts open_opportunities
SELECT *,
       count(gap_type) OVER (PARTITION BY merchant) AS location_gap_count,
       count(missing_product) OVER (PARTITION BY merchant) AS product_gap_count,
       merchant IN (SELECT merchant FROM merchant_accounts JOIN open_opportunities USING (account_id))
           AS has_open_opportunity
FROM (SELECT merchant, 'FOOTPRINT_GAP' AS intelligence_type, country || ': ' || coalesce(city, '?') AS location_detail,
             gap_type, source_tier
      FROM location_gaps
      UNION ALL BY NAME
      SELECT merchant, 'ELIGIBLE_CROSSSELL' AS intelligence_type,
             missing_product, annual_gateway_volume, opportunity_size
      FROM eligible_crosssell)
