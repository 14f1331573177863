-- needs: country_names
SELECT uid, brand, canonical AS country, product, datemonth, total_revenue, count_transactions
FROM outlet_revenue
LEFT JOIN country_names ON raw = country
WHERE uid IS NOT NULL AND total_revenue IS NOT NULL
  AND datemonth > (SELECT max(datemonth) - INTERVAL 12 MONTH FROM outlet_revenue WHERE uid IS NOT NULL)
