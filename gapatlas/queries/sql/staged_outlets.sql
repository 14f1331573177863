-- needs: named_outlets country_names
SELECT md5(array_to_string(
           [coalesce(strlen(part) || ':' || part, '-')
            FOR part IN [account_id, uid, data_source, country, city, store]],
           '')) AS row_id,
       account_id, account_name, brand, customer_name, brand_id, acquirer, data_source, uid,
       country AS country_raw, canonical AS country, city, store, address, account_vertical, new_vertical,
       opportunity_id, dcc_provider, match_text, outlet_name, is_decommissioned, loaded_at
FROM named_outlets
LEFT JOIN country_names ON raw = country
