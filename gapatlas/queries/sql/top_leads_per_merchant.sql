-- needs: franchisee_leads
SELECT merchant,
       string_agg(format('{} ({}) [{}]{}', operator_name, coalesce(country, '?'),
                         if(existing_relationship, 'existing client',
                            if(is_warm, 'warm: served in ' || coalesce(served_in, '?'), 'new relationship')),
                         if(gap_status = 'UNSIZED', ' [unsized]', '')), '; ' ORDER BY priority_rank) AS top_operators
FROM (SELECT * FROM franchisee_leads WHERE gap_status IN ('OPEN_GAP', 'UNSIZED')
      QUALIFY row_number() OVER (PARTITION BY merchant ORDER BY priority_rank) <= 5)
GROUP BY merchant
