-- needs: gateway_volume
SELECT merchant, vertical, account_id, uid AS location_no, r.country, r.city, r.store,
       operating_environment, is_dcc AS location_is_dcc, totals.*,
       coalesce(last_seen >= DATE '2025-07-01', false) AS is_active
FROM brand_resolution r
LEFT JOIN store_master ON feed = 'gateway' AND store_ref = uid,
LATERAL (SELECT coalesce(sum(v.gateway_volume), 0) AS gateway_volume, coalesce(sum(txn_count), 0)::BIGINT AS txn_count,
                min(first_seen) AS first_seen, max(last_seen) AS last_seen,
                coalesce(sum(dcc_eligible_amount), 0) AS dcc_eligible_amount,
                coalesce(sum(dcc_converted_amount), 0) AS dcc_converted_amount
         FROM gateway_volume v WHERE v.location_no = r.uid) AS totals
WHERE data_source = 'gateway'
