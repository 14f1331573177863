-- needs: franchisee_leads merchant_coverage
SELECT opportunity_type, sum(est_gap_value_25pct)::BIGINT AS value_25pct
FROM franchisee_leads
WHERE merchant IN (SELECT merchant FROM merchant_coverage) AND est_gap_value_25pct > 0
GROUP BY opportunity_type
