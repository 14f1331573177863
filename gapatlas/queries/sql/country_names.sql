WITH spellings AS (
    SELECT country AS raw FROM outlets
    UNION SELECT country FROM outlet_revenue
    UNION SELECT country FROM country_units
    UNION SELECT country FROM franchisees
    UNION SELECT country FROM evidence_candidates
), cleaned AS (
    SELECT raw, upper(trim(regexp_replace(raw, ' *\([^)]*\)', '', 'g'), ' ')) AS text FROM spellings
)
SELECT raw,
       CASE WHEN text NOT IN ('', 'NONE', 'NULL', 'N/A', 'NA', 'OTHER', 'VARIOUS', 'MARKETING REBATES',
                              'EUROPEAN UNION', 'UNKNOWN')
            THEN coalesce((SELECT min(country) FROM country_regions WHERE list_contains(aliases, text)), text)
       END AS canonical
FROM cleaned
