-- needs: intelligence_report
SELECT merchant, location_gap_count, product_gap_count,
       string_agg(DISTINCT missing_product, ', ' ORDER BY missing_product) AS missing_products,
       max(annual_gateway_volume) AS annual_gateway_volume,
       left(string_agg(DISTINCT location_detail, '; ' ORDER BY location_detail), 500) AS gap_locations
FROM intelligence_report
WHERE NOT has_open_opportunity
GROUP BY merchant, location_gap_count, product_gap_count
