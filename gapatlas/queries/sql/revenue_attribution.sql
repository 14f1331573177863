-- needs: trailing_revenue outlet_merchants
SELECT uid, merchant, vertical, country, sum(total_revenue) AS revenue
FROM trailing_revenue JOIN outlet_merchants USING (uid)
WHERE country IS NOT NULL
GROUP BY ALL
