-- needs: gateway_volume acquiring_volume
WITH sums AS (
    SELECT merchant, feed, count(DISTINCT id) AS outlet_count,
           coalesce(sum(COLUMNS(['volume', 'dcc_eligible_amount', 'dcc_converted_amount'])), 0)
    FROM (SELECT 'gateway' AS feed, location_no AS id, gateway_volume AS volume,
                 dcc_eligible_amount, dcc_converted_amount
          FROM gateway_volume
          UNION ALL
          SELECT 'acquiring', merchant_id, acquiring_volume, dcc_eligible_amount, dcc_converted_amount
          FROM acquiring_volume)
    JOIN (SELECT DISTINCT merchant, data_source AS feed, if(feed = 'acquiring', replace(uid, '''', ''), uid) AS id
          FROM brand_resolution) USING (feed, id)
    GROUP BY merchant, feed
)
SELECT *, greatest(dcc_eligible_amount - dcc_converted_amount, 0) AS unconverted_amount,
       if(dcc_eligible_amount > 0, dcc_converted_amount / dcc_eligible_amount, NULL) AS uptake
FROM sums
