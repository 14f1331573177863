WITH RECURSIVE links AS (
    SELECT a.account_id AS here, b.account_id AS there FROM outlets a JOIN outlets b USING (uid)
    UNION
    SELECT a.account_id, b.account_id
    FROM crm_accounts a
    JOIN crm_accounts b ON lower(trim(a.website_domain, ' ')) = nullif(lower(trim(b.website_domain, ' ')), '')
), reach(account_id, here) AS (
    SELECT account_id, account_id
    FROM (SELECT account_id FROM outlets UNION SELECT account_id FROM crm_accounts)
    WHERE account_id IS NOT NULL
    UNION
    SELECT account_id, there FROM reach JOIN links USING (here) WHERE there IS NOT NULL
)
SELECT reach.account_id, min(here) AS group_id, count(DISTINCT here) AS group_accounts,
       count(DISTINCT uid) AS group_outlets
FROM reach LEFT JOIN outlets ON outlets.account_id = here
GROUP BY reach.account_id
