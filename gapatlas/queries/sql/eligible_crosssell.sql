-- needs: product_eligibility eligible_country_counts
SELECT p.merchant, vertical, product_family AS missing_product, coalesce(volume, 0) AS annual_gateway_volume,
       refund_country_count, total_country_count,
       if(volume >= 100000000, 'HIGH', if(volume >= 10000000, 'MEDIUM', 'LOW')) AS opportunity_size
FROM product_eligibility p
LEFT JOIN (SELECT merchant, sum(gateway_volume) AS volume FROM internal_estate GROUP BY merchant) USING (merchant)
LEFT JOIN eligible_country_counts c ON c.merchant = p.merchant AND product_family = 'Tax Free'
WHERE is_gap
