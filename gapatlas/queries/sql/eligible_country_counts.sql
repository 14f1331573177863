-- needs: internal_estate
SELECT merchant,
       count(DISTINCT country) FILTER (EXISTS (
           SELECT 1 FROM country_regions r WHERE tax_refund AND upper(e.country) IN (upper(iso2), upper(r.country))
       )) AS refund_country_count,
       count(DISTINCT country) AS total_country_count
FROM internal_estate e
GROUP BY merchant
