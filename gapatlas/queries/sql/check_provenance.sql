-- needs: external_footprint evidence_franchisees
SELECT failure, entry_id, merchant, country, source_id
FROM (SELECT 'external_footprint_missing_provenance' AS failure, * FROM external_footprint
      UNION ALL BY NAME
      SELECT 'operator_map_missing_provenance' AS failure, * FROM evidence_franchisees)
WHERE replace(coalesce(source_url, ''), ' ', '') = '' OR as_of_period IS NULL
