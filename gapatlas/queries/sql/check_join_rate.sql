-- needs: brand_resolution
SELECT count(*) AS total_rows,
       count(listed) AS matched_rows,
       100 * matched_rows / nullif(total_rows, 0) AS match_pct,
       100 * matched_rows >= 99 * total_rows AS passed
FROM brand_resolution
LEFT JOIN (SELECT DISTINCT store_ref AS listed FROM store_master WHERE feed = 'gateway') ON listed = uid
WHERE data_source = 'gateway'
