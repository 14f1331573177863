-- needs: country_names
SELECT country_units.* REPLACE (canonical AS country)
FROM country_units LEFT JOIN country_names ON raw = country
WHERE source_id IN ('filings', 'registers', 'directories')
