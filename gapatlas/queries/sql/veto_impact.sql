-- needs: rule_vetoes outlet_merchants revenue_by_outlet
WITH per_outlet AS (
    SELECT rule_vetoes.* EXCLUDE (row_id), count(*) AS records
    FROM rule_vetoes JOIN staged_outlets USING (row_id)
    GROUP BY ALL
), judged AS (
    SELECT *, uid IS NOT NULL AND NOT EXISTS (
                  SELECT 1 FROM outlet_merchants m WHERE m.uid = p.uid AND m.merchant = p.merchant) AS is_lost
    FROM per_outlet p
)
SELECT rule_merchant, match_mode, pattern, country_scope, merchant,
       sum(records)::BIGINT AS vetoed_records, count(uid) AS vetoed_outlets,
       count(*) FILTER (is_lost) AS lost_outlets, coalesce(sum(revenue) FILTER (is_lost), 0) AS lost_revenue
FROM judged LEFT JOIN revenue_by_outlet USING (uid)
GROUP BY ALL
