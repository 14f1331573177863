-- needs: refreshed_evidence
SELECT entry_id, merchant, country, operator_name, operator_role, existing_relationship, evidence,
       source_name, source_url, as_of_period
FROM refreshed_evidence
WHERE kind = 'franchisees'
