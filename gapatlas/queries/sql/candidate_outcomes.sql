-- needs: refreshed_evidence
WITH steps AS (
    SELECT kind, key, candidate_id,
           row_number() OVER (PARTITION BY kind, key ORDER BY candidate_id NULLS FIRST) AS step,
           [merchant, source_name, source_url, as_of_period] || CASE kind
               WHEN 'country_units' THEN [country, external_units, granularity, source_id, source_tier]
               WHEN 'brand_totals'
                   THEN [unit_type, brand_total_units, brand_total_countries, operating_model, source_tier]
               ELSE [country, operator_name, operator_role, existing_relationship, evidence] END AS cells
    FROM refresh_steps
    WHERE slot = 1
), edits AS (
    SELECT candidate_id, value IS DISTINCT FROM lag(value) OVER (PARTITION BY kind, key, cell ORDER BY step) AS alters
    FROM (SELECT *, unnest(cells) AS value, generate_subscripts(cells, 1) AS cell FROM steps)
    WHERE value IS NOT NULL
)
SELECT c.kind, batch_id, candidate_id,
       CASE WHEN step IS NULL THEN 'rejected'
            WHEN step = 1 THEN 'added'
            WHEN candidate_id IN (SELECT candidate_id FROM edits WHERE alters) THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM evidence_candidates c LEFT JOIN steps USING (candidate_id)
