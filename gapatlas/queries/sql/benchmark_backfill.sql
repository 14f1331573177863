-- needs: outlet_merchants
SELECT anchor_month, merchant, canonical AS country, sum(total_revenue) AS ttm_revenue,
       count(DISTINCT uid) AS revenue_stores, ttm_revenue / revenue_stores AS revenue_per_store
FROM outlet_revenue
JOIN outlet_merchants USING (uid)
JOIN country_names ON raw = country
JOIN (SELECT DISTINCT date_trunc('month', datemonth)::DATE AS anchor_month FROM outlet_revenue WHERE uid IS NOT NULL)
    ON date_diff('month', datemonth, anchor_month) BETWEEN 0 AND 11
WHERE total_revenue IS NOT NULL AND canonical IS NOT NULL
GROUP BY anchor_month, merchant, canonical
