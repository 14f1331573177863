-- needs: value_benchmark
SELECT merchant, sum(ttm_revenue) AS ttm_revenue, sum(revenue_stores)::BIGINT AS revenue_stores,
       sum(ttm_revenue)::DOUBLE / sum(revenue_stores) AS revenue_per_store
FROM value_benchmark
GROUP BY merchant
