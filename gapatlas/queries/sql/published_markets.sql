-- needs: external_footprint
SELECT merchant, country, sum(external_units)::BIGINT AS external_units, count(*) AS evidence_rows,
       max(COLUMNS(['source_name', 'source_url', 'as_of_period', 'source_tier']))
FROM external_footprint
WHERE granularity = 'country' AND country IS NOT NULL
GROUP BY merchant, country
