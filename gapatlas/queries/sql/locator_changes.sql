-- needs: locator_stores
WITH captures AS (
    SELECT *, lag(capture_id) OVER (PARTITION BY merchant, url ORDER BY fetched_at, capture_id) AS earlier_id
    FROM (SELECT DISTINCT capture_id, merchant, url, fetched_at FROM locator_stores)
), places AS (
    SELECT DISTINCT capture_id AS seen_in, lower(trim(coalesce(city, ''), ' ')) AS city,
           lower(trim(address, ' ')) AS address
    FROM locator_stores
    WHERE trim(address, ' ') <> ''
)
SELECT capture_id, merchant, url, fetched_at, city, address, if(min(seen_in) = capture_id, 'OPENED', 'CLOSED') AS change
FROM (SELECT *, unnest([capture_id, earlier_id]) AS seen_in FROM captures WHERE earlier_id IS NOT NULL)
JOIN places USING (seen_in)
GROUP BY capture_id, merchant, url, fetched_at, city, address
HAVING count(*) = 1
