-- needs: trailing_revenue outlet_merchants
WITH credited AS (SELECT * FROM trailing_revenue JOIN outlet_merchants USING (uid))
SELECT merchant, product, sum(total_revenue) AS ttm_revenue, count(DISTINCT uid) AS revenue_stores,
       ttm_revenue / nullif(all_revenue, 0) AS revenue_share, revenue_stores / all_stores AS store_share
FROM credited
JOIN (SELECT merchant, sum(total_revenue) AS all_revenue, count(DISTINCT uid) AS all_stores
      FROM credited GROUP BY merchant) USING (merchant)
GROUP BY merchant, product, all_revenue, all_stores
