-- needs: product_presence eligible_crosssell
SELECT merchant, r.vertical, product_family,
       CASE WHEN product_family = 'PMS' AND r.vertical <> 'Hospitality' THEN 'NOT_ELIGIBLE'
            WHEN location_count IS NOT NULL THEN 'IN_USE'
            ELSE 'GAP' END AS status,
       r.vertical || ': ' || if(status = 'NOT_ELIGIBLE', 'has no rooms', need) AS rationale,
       coalesce(location_count, 0) AS location_count, opportunity_size
FROM (SELECT DISTINCT merchant, vertical FROM brand_resolution WHERE vertical IN ('F&B', 'Hospitality', 'Retail')) r
CROSS JOIN (VALUES ('Gateway', 'takes card payments'), ('Acquiring', 'needs an acquirer'),
                   ('DCC', 'serves foreign cardholders'), ('Tax Free', 'sells to tourists'),
                   ('PMS', 'manages rooms')) AS needs(product_family, need)
LEFT JOIN product_presence USING (merchant, product_family)
LEFT JOIN (SELECT merchant, missing_product AS product_family, opportunity_size FROM eligible_crosssell)
    USING (merchant, product_family)
