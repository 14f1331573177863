-- needs: rule_hits
SELECT r.*, count(h.row_id) AS hit_records, count(DISTINCT h.uid) AS hit_outlets
FROM (SELECT DISTINCT merchant, rule_type, match_mode, pattern, country_scope FROM brand_rules) r
LEFT JOIN rule_hits h
    ON h.merchant = r.merchant AND h.pattern = r.pattern AND h.match_mode = r.match_mode
   AND h.rule_type IS NOT DISTINCT FROM r.rule_type AND h.country_scope IS NOT DISTINCT FROM r.country_scope
GROUP BY ALL
