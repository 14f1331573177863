-- needs: routed_fetches
WITH outcomes AS (
    SELECT url, page,
           coalesce(outcome,
                    if(regexp_matches(lower(url), '^https?://([^/?#]*@)?[^/?#:@\s]*\.example(:[0-9]*)?($|[/?#])'),
                       'NotCaptured', 'HostNotAllowed')) AS outcome
    FROM (SELECT url FROM locator_pages UNION SELECT source_url FROM country_units)
    LEFT JOIN (SELECT DISTINCT ON (url) * FROM routed_fetches ORDER BY url, fetched_at DESC, capture_id DESC)
        USING (url)
    WHERE url <> ''
)
SELECT url, outcome, if(outcome = 'OK', page, 'ERROR: ' || outcome || ': ' || left(url, 200)) AS content FROM outcomes
