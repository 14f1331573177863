-- needs: validate_candidates
SELECT batch_id, count(DISTINCT candidate_id) AS candidates, count(issue) AS issue_count,
       string_agg(DISTINCT issue, ', ' ORDER BY issue) AS issues, count(issue) = 0 AS passed
FROM evidence_candidates LEFT JOIN validate_candidates USING (batch_id, candidate_id)
GROUP BY batch_id
