-- needs: located_stores brand_resolution
-- DuckDB scores bytes, so the characters of each pair of names are first mapped to single bytes.
WITH places AS (
    SELECT DISTINCT ON (merchant, country, city, address)
           merchant, country, city, address, store_name, source_tier, fetched_at AS discovered_at,
           lower(coalesce(city, '')) AS name
    FROM located_stores
    ORDER BY merchant, country, city, address, capture_id DESC, position DESC
), pairs AS (
    SELECT *, array_to_string(list_distinct(string_split(name || served_name, '')), '') AS alphabet,
           array_to_string([chr(code::INT) FOR code IN range(1, length(alphabet) + 1)], '') AS bytes
    FROM (SELECT DISTINCT merchant, country, name FROM places)
    JOIN (SELECT DISTINCT merchant, country, uid, city, store, lower(coalesce(city, '')) AS served_name
          FROM brand_resolution WHERE data_source = 'gateway') USING (merchant, country)
), winners AS (
    SELECT DISTINCT ON (merchant, country, name)
           merchant, country, name, uid AS matched_location_no, city AS matched_city, store AS matched_store,
           if(name = '' OR served_name = '', 0, floor(100 * jaro_winkler_similarity(
               translate(name, alphabet, bytes), translate(served_name, alphabet, bytes)) + 1e-9))::INT
               AS city_similarity
    FROM pairs
    ORDER BY merchant, country, name, city_similarity DESC, uid, city, store
)
SELECT * EXCLUDE (name),
       if(matched_location_no IS NULL, 'UNMATCHED', if(city_similarity >= 80, 'MATCHED', 'WEAK_MATCH')) AS match_status
FROM places LEFT JOIN winners USING (merchant, country, name)
