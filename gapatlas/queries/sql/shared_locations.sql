-- needs: brand_resolution
SELECT merchants_at_location, count(DISTINCT merchant) AS merchant_count, count(DISTINCT uid) AS outlet_count
FROM brand_resolution
GROUP BY merchants_at_location
HAVING merchant_count > 1
