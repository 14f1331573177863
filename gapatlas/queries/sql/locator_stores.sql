-- needs: routed_fetches
WITH lists AS (
    SELECT capture_id,
           [found FOR found IN json_extract(page, ['$', '$.stores', '$.results', '$.locations', '$.hotels', '$.data',
                                                   '$.result', '$.items']) IF json_type(found) = 'ARRAY'][1] AS top,
           [found FOR found IN json_extract(page, ['$.result.stores', '$.result.results', '$.result.locations'])
            IF json_type(found) = 'ARRAY'][1] AS nested
    FROM routed_fetches
    WHERE row_kind = 'STORE'
), entries AS (
    SELECT capture_id, generate_subscripts(list, 1)::INT AS position, unnest(list) AS e
    FROM (SELECT capture_id, json_extract(if(json_array_length(top) > 0, top, nested), '$[*]')[:500] AS list FROM lists)
)
SELECT capture_id, position, merchant, url, fetched_at, source_tier,
       coalesce(e->>'country', e->>'countryCode', e->>'country_code', e->>'countryName') AS country,
       coalesce(e->>'city', e->>'locality', e->>'town') AS city,
       coalesce(e->>'address', e->>'streetAddress', e->>'street', e->>'addressLine1', e->>'formattedAddress')
           AS address,
       coalesce(e->>'name', e->>'storeName', e->>'store_name', e->>'title', e->>'hotelName') AS store_name,
       [x FOR x IN TRY_CAST(e->>['$.latitude', '$.lat', '$.geo.lat'] AS DOUBLE[]) IF isfinite(x)][1] AS latitude,
       [x FOR x IN TRY_CAST(e->>['$.longitude', '$.lng', '$.lon', '$.geo.lng'] AS DOUBLE[]) IF isfinite(x)][1]
           AS longitude
FROM entries JOIN locator_pages USING (capture_id)
