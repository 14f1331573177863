SELECT *,
       left(coalesce(body, ''), 500000) AS page,
       CASE WHEN NOT regexp_matches(lower(url), '^https?://([^/?#]*@)?[^/?#:@\s]*\.example(:[0-9]*)?($|[/?#])')
                THEN 'HostNotAllowed'
            WHEN http_status IS NULL THEN 'NoResponse'
            WHEN http_status >= 400 THEN 'HTTPError'
            ELSE 'OK' END AS outcome,
       CASE WHEN url IS NULL OR url = '' OR scrape_method = 'MODEL_ONLY' THEN 'MARKER'
            WHEN outcome <> 'OK' THEN 'ERROR'
            WHEN scrape_method = 'API' AND json_valid(page) THEN 'STORE'
            ELSE 'RAW' END AS row_kind
FROM locator_pages
