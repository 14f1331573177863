-- needs: evidence_franchisees brand_resolution
SELECT entry_id, f.merchant, f.country, operator_name, existing_relationship,
       count(DISTINCT uid) FILTER (r.merchant = f.merchant AND f.country IN (r.country, 'GLOBAL')) AS outlets_in_market,
       count(DISTINCT uid) AS outlets_anywhere,
       CASE WHEN outlets_in_market > 0 THEN if(existing_relationship, 'CONFIRMED', 'UNFLAGGED_CLIENT')
            WHEN existing_relationship THEN 'UNSUPPORTED'
            WHEN outlets_anywhere > 0 THEN 'CLIENT_ELSEWHERE'
            ELSE 'NO_RELATIONSHIP' END AS finding
FROM evidence_franchisees f
LEFT JOIN (SELECT * FROM brand_resolution WHERE NOT is_decommissioned) r
    ON lower(trim(account_name, ' ')) = nullif(lower(trim(operator_name, ' ')), '')
GROUP BY entry_id, f.merchant, f.country, operator_name, existing_relationship
