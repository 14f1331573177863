-- needs: rule_hits
SELECT DISTINCT veto.row_id, veto.uid, veto.merchant AS rule_merchant, veto.match_mode, veto.pattern,
       veto.country_scope, claim.merchant
FROM rule_hits veto
JOIN rule_hits claim ON claim.row_id = veto.row_id AND veto.merchant IN (claim.merchant, '*')
WHERE veto.rule_type = 'exclude' AND claim.rule_type IN ('include', 'subbrand')
