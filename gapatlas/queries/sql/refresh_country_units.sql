-- needs: refreshed_evidence
SELECT entry_id, merchant, country, external_units, granularity, source_id,
       source_name, source_url, as_of_period, source_tier
FROM refreshed_evidence
WHERE kind = 'country_units'
