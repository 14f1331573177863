-- needs: outlet_merchants
SELECT CASE WHEN uid IS NULL THEN 'NO_UID'
            WHEN datemonth IS NULL OR datemonth <= (SELECT max(datemonth) - INTERVAL 12 MONTH
                                                    FROM outlet_revenue WHERE uid IS NOT NULL) THEN 'OUTSIDE_WINDOW'
            WHEN total_revenue IS NULL THEN 'NO_AMOUNT'
            WHEN uid NOT IN (SELECT uid FROM outlets WHERE uid IS NOT NULL) THEN 'UNKNOWN_OUTLET'
            WHEN merchants IS NULL THEN 'UNRESOLVED'
            WHEN canonical IS NULL THEN 'NO_COUNTRY'
            WHEN merchants > 1 THEN 'SHARED'
            ELSE 'SINGLE' END AS bucket,
       count(*) AS row_count,
       coalesce(sum(total_revenue), 0) AS revenue,
       if(bucket IN ('SHARED', 'SINGLE'), sum(total_revenue * merchants), 0) AS credited_revenue
FROM outlet_revenue
LEFT JOIN (SELECT uid, count(*) AS merchants FROM outlet_merchants GROUP BY uid) USING (uid)
LEFT JOIN country_names ON raw = country
GROUP BY 1
