-- needs: country_names
SELECT franchisees.* REPLACE (canonical AS country, existing_relationship IS TRUE AS existing_relationship),
       'registers' AS source_id
FROM franchisees LEFT JOIN country_names ON raw = country
