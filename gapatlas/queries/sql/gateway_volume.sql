-- needs: brand_resolution
SELECT location_no, terminal_type_name, sum(amount) AS gateway_volume, sum(txn_count)::BIGINT AS txn_count,
       min(booked) AS first_seen, max(booked) AS last_seen,
       sum(if(is_dcc_eligible, amount, 0)) AS dcc_eligible_amount, sum(if(is_dcc, amount, 0)) AS dcc_converted_amount
FROM (SELECT *, TRY_CAST(left(transaction_month, 4) || '-' || right(transaction_month, 2) || '-01' AS DATE) AS booked
      FROM payment_volumes
      WHERE feed = 'gateway' AND regexp_full_match(transaction_month, '[0-9]{6}'))
WHERE booked >= DATE '2025-07-01' AND location_no IN (SELECT uid FROM brand_resolution WHERE data_source = 'gateway')
GROUP BY ALL
