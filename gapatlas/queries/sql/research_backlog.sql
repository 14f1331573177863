-- needs: franchisee_leads
SELECT merchant, country, reason,
       (SELECT count(*) FROM franchisee_leads l WHERE l.merchant = m.merchant AND l.country = m.country) AS leads,
       (SELECT count(*) FROM franchisee_leads l WHERE l.merchant = m.merchant AND l.country = m.country AND is_warm)
           AS warm_leads,
       value_25pct
FROM (SELECT merchant, country, 'UNSIZED' AS reason FROM franchisee_leads WHERE gap_status = 'UNSIZED'
      UNION SELECT merchant, country, 'WEAK_SOURCE' FROM country_whitespace
            WHERE coalesce(source_tier, '') NOT IN ('A', 'B')
      UNION SELECT merchant, country, 'STALE' FROM country_whitespace WHERE as_of_period < '2025') m
LEFT JOIN country_whitespace USING (merchant, country)
WHERE country IS NOT NULL
