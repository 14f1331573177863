-- needs: locator_stores
WITH RECURSIVE points AS (
    SELECT {'capture_id': capture_id, 'position': position} AS id, merchant,
           radians(latitude) AS lat, radians(longitude) AS lon
    FROM locator_stores
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
), links AS MATERIALIZED (
    SELECT a.id AS here, b.id AS there
    FROM points a JOIN points b ON a.merchant = b.merchant AND abs(a.lat - b.lat) < 0.00001
    WHERE 2 * 6371000 * asin(least(1, sqrt(
              sin((a.lat - b.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ^ 2))) <= 50
), reach(id, merchant, here) AS (
    SELECT id, merchant, id FROM points
    UNION
    SELECT id, merchant, there FROM reach JOIN links USING (here)
)
SELECT id.capture_id, id.position, merchant, min(here).capture_id AS cluster_capture_id,
       min(here).position AS cluster_position, count(*) AS sightings
FROM reach
GROUP BY id, merchant
