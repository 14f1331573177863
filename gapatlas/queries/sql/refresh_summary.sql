-- needs: candidate_outcomes
SELECT kind, count(*) FILTER (outcome = 'rejected') AS rejected, count(*) FILTER (outcome = 'added') AS added,
       count(*) FILTER (outcome = 'updated') AS updated, count(*) FILTER (outcome = 'unchanged') AS unchanged,
       (SELECT count(*) FROM refreshed_evidence merged WHERE merged.kind = kinds.kind) AS total_rows
FROM (VALUES ('country_units'), ('brand_totals'), ('franchisees')) AS kinds(kind)
LEFT JOIN candidate_outcomes USING (kind)
GROUP BY kind
