-- needs: external_footprint located_stores
SELECT * EXCLUDE (entry_id) FROM external_footprint
UNION ALL
SELECT merchant, country, count(DISTINCT (city, address)), 'country', 'places', 'places', max(url),
       strftime(max(fetched_at) AT TIME ZONE 'UTC', '%Y-%m-%d'), max(source_tier)
FROM located_stores
WHERE country IS NOT NULL AND capture_id IN (SELECT capture_id FROM locator_pages WHERE source_id = 'places')
GROUP BY merchant, country
