-- needs: franchisee_leads merchant_coverage
SELECT * FROM franchisee_leads WHERE merchant IN (SELECT merchant FROM merchant_coverage) AND region IN ('WEST', 'EAST')
