WITH names AS (
    SELECT lower(trim(brand, ' ')) AS name, count(*) AS records FROM outlets GROUP BY ALL
), grams AS (
    SELECT name, records, len(trigrams) AS size, unnest(trigrams) AS gram
    FROM (SELECT *, list_distinct([substr(name, i, 3) FOR i IN range(1, length(name) - 1)]) AS trigrams FROM names)
)
SELECT a.name AS name_a, b.name AS name_b, count(*) / (a.size + b.size - count(*)) AS similarity,
       a.records AS records_a, b.records AS records_b
FROM grams a JOIN grams b ON a.gram = b.gram AND a.name < b.name
GROUP BY a.name, b.name, a.size, b.size, a.records, b.records
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
