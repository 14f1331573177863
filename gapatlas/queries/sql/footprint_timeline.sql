-- needs: text_hits
WITH seen AS (
    SELECT * FROM staged_outlets
    JOIN (SELECT TIMESTAMPTZ '2026-07-06 00:00:00+00' - to_hours(168 * range) AS run_at FROM range(52))
        ON loaded_at < run_at
), hits AS (
    SELECT DISTINCT run_at, row_id, merchant, rule_type
    FROM seen s JOIN text_hits h ON h.match_text = s.match_text AND h.country = s.country
), survivors AS (
    SELECT DISTINCT run_at, row_id, merchant
    FROM hits claim
    WHERE rule_type IN ('include', 'subbrand')
      AND NOT EXISTS (SELECT 1 FROM hits veto
                      WHERE veto.run_at = claim.run_at AND veto.row_id = claim.row_id
                        AND veto.rule_type = 'exclude' AND veto.merchant IN (claim.merchant, '*'))
)
SELECT run_at, merchant, country, count(DISTINCT uid) FILTER (NOT is_decommissioned) AS internal_stores,
       count(DISTINCT uid) FILTER (is_decommissioned) AS former_stores
FROM seen JOIN survivors USING (run_at, row_id)
GROUP BY ALL
