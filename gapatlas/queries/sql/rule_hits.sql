-- needs: text_hits
SELECT s.row_id, s.uid, h.merchant, h.rule_type, h.match_mode, h.pattern, h.country_scope
FROM staged_outlets s
JOIN (SELECT DISTINCT * FROM text_hits) h ON h.match_text = s.match_text AND h.country IS NOT DISTINCT FROM s.country
