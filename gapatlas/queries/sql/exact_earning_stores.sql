-- needs: outlet_merchants
WITH earning AS (
    SELECT DISTINCT unnest([merchant, NULL]) AS merchant, uid, date_trunc('month', datemonth)::DATE AS earned
    FROM outlet_revenue JOIN outlet_merchants USING (uid)
    WHERE total_revenue IS NOT NULL
)
SELECT merchant, anchor AS month, count(*) FILTER (earned = anchor) AS month_stores,
       count(DISTINCT uid) AS trailing_stores
FROM earning
JOIN (SELECT DISTINCT earned AS anchor FROM earning) ON date_diff('month', earned, anchor) BETWEEN 0 AND 11
GROUP BY merchant, anchor
HAVING month_stores > 0
