-- needs: validate_candidates
-- The base rows and accepted candidates of all three kinds, as text. Steps with the same kind, key and
-- slot make up one row of the merged table; candidates go to slot 1, the key's last base row.
WITH steps AS (
    SELECT 'country_units' AS kind, entry_id, COLUMNS(* EXCLUDE (entry_id))::VARCHAR FROM country_units
    UNION ALL BY NAME
    SELECT 'brand_totals' AS kind, COLUMNS(*)::VARCHAR FROM brand_totals
    UNION ALL BY NAME
    SELECT 'franchisees' AS kind, entry_id, COLUMNS(* EXCLUDE (entry_id))::VARCHAR FROM franchisees
    UNION ALL BY NAME
    SELECT * EXCLUDE (batch_id, submitted_at) FROM evidence_candidates
    WHERE batch_id NOT IN (SELECT batch_id FROM validate_candidates)
), keyed AS (
    SELECT kind, entry_id, candidate_id,
           [upper(regexp_replace(coalesce(part, ''), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'))
            FOR part IN [merchant, if(kind = 'brand_totals', '', country), if(kind = 'franchisees', operator_name, '')]]
               AS key,
           nullif(COLUMNS(* EXCLUDE (kind, entry_id, candidate_id)), '')
    FROM steps
)
SELECT *, if(candidate_id IS NULL,
             row_number() OVER (PARTITION BY kind, key, candidate_id ORDER BY entry_id DESC, merchant DESC), 1) AS slot
FROM keyed
