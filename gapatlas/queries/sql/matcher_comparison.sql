-- needs: outlet_merchants pattern_tagging revenue_by_outlet
SELECT merchant,
       count(*) FILTER (ruled AND tagged) AS both_outlets,
       count(*) FILTER (tagged IS NULL) AS gained_outlets,
       count(*) FILTER (ruled IS NULL) AS dropped_outlets,
       coalesce(sum(revenue) FILTER (ruled AND tagged), 0) AS both_revenue,
       coalesce(sum(revenue) FILTER (tagged IS NULL), 0) AS gained_revenue,
       coalesce(sum(revenue) FILTER (ruled IS NULL), 0) AS dropped_revenue
FROM (SELECT merchant, uid, true AS ruled FROM outlet_merchants)
FULL JOIN (SELECT DISTINCT merchant, uid, true AS tagged FROM pattern_tagging WHERE uid IS NOT NULL)
    USING (merchant, uid)
LEFT JOIN revenue_by_outlet USING (uid)
GROUP BY merchant
