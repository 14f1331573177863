SELECT *,
       lower(coalesce(brand, '') || ' | ' || coalesce(customer_name, '') || ' | ' || coalesce(account_name, ''))
           AS match_text,
       lower(coalesce(customer_name, brand, '')) AS outlet_name,
       left(outlet_name, 1) IN ('#', '*')
           OR contains(outlet_name, 'decom') OR contains(outlet_name, 'dnu*') OR contains(outlet_name, 'do not use')
           OR list_has_any(regexp_extract_all(outlet_name, '[a-z]+'), ['test', 'closed']) AS is_decommissioned
FROM outlets
WHERE coalesce(brand, customer_name, account_name) IS NOT NULL
