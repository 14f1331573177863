-- needs: fuzzy_location_match internal_estate
SELECT merchant, country, city, address, store_name, source_tier, discovered_at,
       coalesce(served, 0) AS served_locations_in_country,
       if(served IS NULL, 'NEW_COUNTRY', 'NEW_LOCATION_IN_KNOWN_COUNTRY') AS gap_type
FROM fuzzy_location_match
LEFT JOIN (SELECT merchant, country, count(*) AS served FROM internal_estate GROUP BY ALL) USING (merchant, country)
WHERE match_status = 'UNMATCHED'
