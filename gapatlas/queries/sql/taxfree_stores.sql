-- needs: brand_resolution
SELECT replace(store_ref, '-TRS', '') AS uid, brand, country, store, customer_name
FROM store_master
WHERE feed = 'taxfree' AND replace(store_ref, '-TRS', '') IN (SELECT uid FROM brand_resolution)
