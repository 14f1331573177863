-- needs: locator_stores
SELECT capture_id, position, 'STORE' AS row_kind, merchant, country, city, address, store_name, latitude, longitude,
       url AS source_url
FROM locator_stores
UNION ALL BY NAME
SELECT capture_id, row_kind, merchant, if(row_kind = 'MARKER', NULL, url) AS source_url,
       CASE row_kind WHEN 'MARKER' THEN 'MODEL_REQUIRED:' || merchant
                     WHEN 'ERROR' THEN 'ERROR: ' || outcome || ': ' || left(url, 200)
                     ELSE left(page, 100000) END AS raw_content
FROM routed_fetches
WHERE row_kind <> 'STORE'
