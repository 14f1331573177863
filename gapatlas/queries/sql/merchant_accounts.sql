-- needs: brand_resolution
SELECT DISTINCT merchant, vertical, account_id, account_vertical FROM brand_resolution
