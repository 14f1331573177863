-- needs: rule_hits
WITH survivors AS (
    SELECT row_id, merchant, bool_or(rule_type = 'include') AS is_direct
    FROM rule_hits claim
    WHERE rule_type IN ('include', 'subbrand')
      AND NOT EXISTS (SELECT 1 FROM rule_hits veto
                      WHERE veto.row_id = claim.row_id AND veto.rule_type = 'exclude'
                        AND veto.merchant IN (claim.merchant, '*'))
    GROUP BY ALL
)
SELECT s.row_id, account_id, account_name, brand, customer_name, data_source, acquirer, uid, country_raw, country,
       city, store, address, account_vertical, opportunity_id, dcc_provider, v.merchant,
       (SELECT max(vertical) FROM brand_rules r
        WHERE r.merchant = v.merchant AND r.rule_type IN ('include', 'subbrand')) AS vertical,
       if(is_direct, 'DIRECT', 'SUBBRAND') AS resolution_method,
       (SELECT count(*) > 1 FROM survivors o WHERE o.row_id = v.row_id) AS is_shared_location,
       (SELECT string_agg(o.merchant, ' + ' ORDER BY o.merchant) FROM survivors o WHERE o.row_id = v.row_id)
           AS merchants_at_location,
       is_decommissioned
FROM staged_outlets s
JOIN survivors v ON v.row_id = s.row_id
