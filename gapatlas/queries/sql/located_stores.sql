-- needs: locator_stores
SELECT * EXCLUDE (text) REPLACE (
    CASE WHEN text NOT IN ('', 'NONE', 'NULL', 'N/A', 'NA', 'OTHER', 'VARIOUS', 'MARKETING REBATES',
                           'EUROPEAN UNION', 'UNKNOWN')
         THEN coalesce((SELECT min(r.country) FROM country_regions r WHERE list_contains(aliases, text)), text)
    END AS country)
FROM (SELECT *, upper(trim(regexp_replace(country, ' *\([^)]*\)', '', 'g'), ' ')) AS text FROM locator_stores)
