-- needs: brand_resolution
WITH RECURSIVE records AS (
    SELECT DISTINCT merchant, country, uid, account_id,
           nullif(regexp_replace(lower(city), '[^\pL\pN]', '', 'g'), '') AS city,
           nullif(regexp_replace(lower(address), '[^\pL\pN]', '', 'g'), '') AS address,
           nullif(regexp_replace(lower(store), '[^\pL\pN]', '', 'g'), '') AS store
    FROM brand_resolution
    WHERE NOT is_decommissioned AND uid IS NOT NULL AND country IS NOT NULL
), links AS (
    SELECT merchant, country, a.uid AS here, b.uid AS there
    FROM records a JOIN records b USING (merchant, country, city, address)
    UNION
    SELECT merchant, country, a.uid, b.uid FROM records a JOIN records b USING (merchant, country, account_id, store)
), reach(merchant, country, uid, here) AS (
    SELECT merchant, country, uid, uid FROM records
    UNION
    SELECT merchant, country, uid, there FROM reach JOIN links USING (merchant, country, here)
)
SELECT merchant, country, uid, min(here) AS site_id, count(*) AS site_terminals FROM reach GROUP BY ALL
