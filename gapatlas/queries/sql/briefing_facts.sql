-- needs: merchant_coverage gap_totals winback_list top_gaps_per_merchant top_leads_per_merchant
SELECT merchant, vertical, served_stores, served_countries, brand_total_units, brand_total_countries,
       country_coverage_pct, country_whitespace_count, source_name, as_of_period,
       sized_countries, total_value_25pct, total_value_full, top_gaps, winback_countries, top_operators
FROM merchant_coverage
LEFT JOIN gap_totals USING (merchant)
LEFT JOIN winback_list USING (merchant)
LEFT JOIN top_gaps_per_merchant USING (merchant)
LEFT JOIN top_leads_per_merchant USING (merchant)
