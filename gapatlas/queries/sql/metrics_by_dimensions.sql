-- needs: franchisee_leads merchant_coverage
SELECT c.vertical, w.region, sum(gap_units)::BIGINT AS total_gap_units, sum(value_25pct)::BIGINT AS total_value_25,
       sum(lead_value)::BIGINT AS lead_value_25
FROM country_whitespace w
FULL JOIN (SELECT merchant, country, sum(est_gap_value_25pct) AS lead_value FROM franchisee_leads GROUP BY ALL) l
    ON l.merchant = w.merchant AND l.country = w.country
LEFT JOIN merchant_coverage c ON c.merchant = w.merchant
GROUP BY ALL
