-- needs: refreshed_evidence
SELECT merchant, unit_type, brand_total_units, brand_total_countries, operating_model,
       source_name, source_url, as_of_period, source_tier
FROM refreshed_evidence
WHERE kind = 'brand_totals'
