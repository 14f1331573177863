-- needs: brand_resolution revenue_by_outlet
SELECT merchant, uid, if(last_earned IS NULL, 'NEVER_EARNED', 'DORMANT') AS status, last_earned,
       coalesce(revenue, 0) AS ttm_revenue
FROM (SELECT merchant, uid FROM brand_resolution WHERE uid IS NOT NULL
      EXCEPT SELECT merchant, uid FROM brand_resolution WHERE is_decommissioned)
LEFT JOIN (SELECT uid, max(datemonth) AS last_earned FROM outlet_revenue WHERE total_revenue > 0 GROUP BY uid)
    USING (uid)
LEFT JOIN revenue_by_outlet USING (uid)
WHERE last_earned IS NULL
   OR last_earned <= (SELECT max(datemonth) - INTERVAL 3 MONTH FROM outlet_revenue WHERE uid IS NOT NULL)
