-- needs: country_names
SELECT raw AS country_raw, canonical AS country, region, count(*) AS row_count
FROM (SELECT country AS raw FROM outlets
      UNION ALL SELECT country FROM outlet_revenue
      UNION ALL SELECT country FROM country_units
      UNION ALL SELECT country FROM franchisees)
JOIN country_names USING (raw)
LEFT JOIN country_regions ON country_regions.country = canonical
GROUP BY raw, canonical, region
