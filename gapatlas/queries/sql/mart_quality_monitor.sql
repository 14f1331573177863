-- needs: franchisee_leads merchant_coverage
SELECT table_name, TIMESTAMPTZ '2026-07-06 01:00:00+00' AS measured_at, count(link) AS row_count,
       count(*) FILTER (trim(link, ' ') = '') AS missing_provenance
FROM (VALUES ('merchant_coverage'), ('country_whitespace'), ('franchisee_leads')) AS marts(table_name)
LEFT JOIN (SELECT 'merchant_coverage' AS table_name, coalesce(source_url, '') AS link FROM merchant_coverage
           UNION ALL SELECT 'country_whitespace', coalesce(source_url, '') FROM country_whitespace
           UNION ALL SELECT 'franchisee_leads', coalesce(source_url, '') FROM franchisee_leads) USING (table_name)
GROUP BY table_name
