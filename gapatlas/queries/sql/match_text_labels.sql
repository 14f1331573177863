-- needs: brand_resolution
SELECT match_text, if(count(DISTINCT merchant) = 1, min(merchant), NULL) AS label
FROM staged_outlets LEFT JOIN brand_resolution USING (row_id)
GROUP BY match_text
