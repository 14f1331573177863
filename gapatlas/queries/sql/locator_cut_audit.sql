-- needs: locator_stores
WITH lists AS (
    SELECT *, if(scrape_method = 'API' AND json_valid(body), body, NULL) AS whole,
           [found FOR found IN json_extract(whole, ['$', '$.stores', '$.results', '$.locations', '$.hotels', '$.data',
                                                    '$.result', '$.items']) IF json_type(found) = 'ARRAY'][1] AS top,
           [found FOR found IN json_extract(whole, ['$.result.stores', '$.result.results', '$.result.locations'])
            IF json_type(found) = 'ARRAY'][1] AS nested
    FROM routed_fetches
    WHERE row_kind IN ('STORE', 'RAW')
), measured AS (
    SELECT capture_id, merchant, url, row_kind, length(coalesce(body, '')) AS body_chars,
           coalesce(json_array_length(if(json_array_length(top) > 0, top, nested)), 0)::BIGINT AS stores_listed,
           (SELECT count(*) FROM locator_stores s WHERE s.capture_id = lists.capture_id) AS stores_kept
    FROM lists
)
SELECT capture_id, merchant, url, body_chars, body_chars > 500000 AS body_cut, stores_listed > 500 AS list_cut,
       row_kind = 'RAW' AND body_chars > 100000 AS raw_cut, stores_listed, stores_kept,
       greatest(stores_listed - stores_kept, 0) AS stores_lost
FROM measured
WHERE body_cut OR list_cut OR raw_cut
