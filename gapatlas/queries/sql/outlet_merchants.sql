-- needs: brand_resolution
SELECT DISTINCT uid, merchant, vertical FROM brand_resolution WHERE uid IS NOT NULL
