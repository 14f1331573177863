SELECT merchant_id, sum(amount) AS acquiring_volume, sum(txn_count)::BIGINT AS txn_count,
       sum(dcc_eligible_amount) AS dcc_eligible_amount, sum(dcc_amount) AS dcc_converted_amount,
       max(country) AS country, max(direct_vs_indirect) AS direct_vs_indirect
FROM payment_volumes
WHERE feed = 'acquiring' AND transaction_date >= DATE '2025-07-01'
GROUP BY merchant_id
