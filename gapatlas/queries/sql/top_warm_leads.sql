-- needs: leads_in_core_regions
SELECT priority_rank, merchant, country, operator_name, served_in, gap_units, est_gap_value_25pct
FROM leads_in_core_regions
WHERE is_warm AND gap_status = 'OPEN_GAP'
ORDER BY priority_rank
LIMIT 12
