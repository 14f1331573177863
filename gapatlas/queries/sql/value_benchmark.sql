-- needs: revenue_attribution
SELECT merchant, vertical, country, sum(revenue) AS ttm_revenue, count(DISTINCT uid) AS revenue_stores,
       ttm_revenue / revenue_stores AS revenue_per_store
FROM revenue_attribution
GROUP BY merchant, vertical, country
