-- needs: brand_resolution
WITH trading AS (
    SELECT feed, if(feed = 'gateway', location_no, merchant_id) AS id,
           CASE WHEN feed = 'acquiring' THEN date_trunc('month', transaction_date)::DATE
                WHEN regexp_full_match(transaction_month, '[0-9]{6}')
                    THEN TRY_CAST(left(transaction_month, 4) || '-' || right(transaction_month, 2) || '-01' AS DATE)
           END AS month,
           sum(amount) AS amount
    FROM payment_volumes
    GROUP BY ALL
), booked AS (
    SELECT *, (SELECT sum(total_revenue) FROM outlet_revenue
               WHERE if(feed = 'gateway', uid, replace(uid, '''', '')) = id AND date_trunc('month', datemonth) = month
              ) AS billed
    FROM trading
    WHERE amount > 0 AND month BETWEEN DATE '2025-07-01' AND DATE '2026-06-01'
)
SELECT merchant, feed, month, count(*) AS trading_outlets, sum(amount) AS volume,
       count(*) FILTER (billed IS NULL) AS unbilled_outlets,
       coalesce(sum(amount) FILTER (billed IS NULL), 0) AS unbilled_volume, coalesce(sum(billed), 0) AS revenue
FROM booked
JOIN (SELECT DISTINCT merchant, data_source AS feed, if(feed = 'acquiring', replace(uid, '''', ''), uid) AS id
      FROM brand_resolution WHERE data_source IN ('gateway', 'acquiring')) USING (feed, id)
GROUP BY merchant, feed, month
