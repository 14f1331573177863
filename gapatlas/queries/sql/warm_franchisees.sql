-- needs: evidence_franchisees
SELECT operator_name, string_agg(DISTINCT country, ', ' ORDER BY country) AS served_in
FROM evidence_franchisees
WHERE existing_relationship
GROUP BY operator_name
