-- needs: country_whitespace
SELECT merchant,
       string_agg(format('{} ({} former terminals)', country, former_stores), '; ' ORDER BY former_stores DESC, country)
           AS winback_countries
FROM country_whitespace
WHERE gap_kind = 'WIN_BACK'
GROUP BY merchant
