-- needs: rule_hits
SELECT DISTINCT * FROM rule_hits
