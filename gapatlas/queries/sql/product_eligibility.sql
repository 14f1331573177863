-- needs: product_presence
SELECT merchant, vertical, product_family,
       location_count IS NOT NULL AS currently_uses, location_count IS NULL AS is_gap
FROM (SELECT DISTINCT merchant, vertical, unnest(['Gateway', 'Acquiring', 'DCC', 'Tax Free', 'PMS']) AS product_family
      FROM brand_resolution)
LEFT JOIN product_presence USING (merchant, product_family)
WHERE vertical = 'Hospitality' OR (vertical IN ('F&B', 'Retail') AND product_family <> 'PMS')
