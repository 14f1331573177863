SELECT account_id, entry.*
FROM (SELECT account_id, unnest(opportunities) AS entry FROM crm_accounts)
WHERE entry IS NOT NULL AND entry.is_closed IS NOT TRUE
