-- needs: country_whitespace
SELECT merchant,
       string_agg(format('{} [{}] {} units, EUR {} at 25% (ceiling EUR {})', country,
                         MAP {'NEW_COUNTRY': 'new country', 'WIN_BACK': 'win-back', 'DEPTH': 'depth'}[gap_kind],
                         gap_units, value_25pct, value_full), '; ' ORDER BY place) AS top_gaps
FROM (SELECT *, row_number() OVER (PARTITION BY merchant ORDER BY value_25pct DESC NULLS LAST, country) AS place
      FROM country_whitespace WHERE gap_units > 0)
WHERE place <= 5
GROUP BY merchant
