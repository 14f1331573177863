-- needs: leads_in_core_regions
SELECT count(*) FILTER (is_warm) AS leads_shown,
       count(*) FILTER (is_warm AND gap_status = 'OPEN_GAP') AS warm_open_leads,
       count(*) FILTER (gap_status = 'UNSIZED') AS unsized_leads,
       coalesce(sum(est_gap_value_25pct) FILTER (is_warm), 0)::BIGINT AS value_shown
FROM leads_in_core_regions
