-- needs: internal_estate
WITH pairs AS (
    SELECT merchant, country, v.gateway_volume, lower(coalesce(terminal_type_name, '')) AS kind,
           regexp_matches(kind, 'ecom|e-com|online|web|internet|virtual|moto') AS online,
           regexp_matches(kind, 'pos|terminal|chip|contactless|countertop|portable|mobile|unattended') AS in_store
    FROM internal_estate JOIN gateway_volume v USING (location_no)
)
SELECT merchant, country, bool_or(in_store AND NOT online) AS has_card_present, bool_or(online) AS has_ecom,
       if(has_ecom, if(has_card_present, 'BOTH', 'ECOM_ONLY'), if(has_card_present, 'CP_ONLY', 'UNKNOWN'))
           AS channel_position,
       sum(gateway_volume) AS volume
FROM pairs
GROUP BY merchant, country
