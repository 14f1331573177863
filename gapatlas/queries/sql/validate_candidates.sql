WITH cells AS (
    SELECT candidate_id, batch_id, kind,
           regexp_replace(
               coalesce(COLUMNS(['merchant', 'source_url', 'as_of_period', 'source_tier', 'external_units']), ''),
               '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
    FROM evidence_candidates
)
SELECT candidate_id, batch_id, kind, issue
FROM cells, LATERAL (VALUES
    ('unknown_kind', kind NOT IN ('country_units', 'brand_totals', 'franchisees')),
    ('unknown_merchant', merchant = '*' OR merchant NOT IN (SELECT merchant FROM brand_rules)),
    ('bad_url', NOT regexp_matches(source_url, '^[hH][tT][tT][pP][sS]?://[^\t-\r\x{85}\pZ]+\.[^\t-\r\x{85}\pZ]')),
    ('bad_period', regexp_replace(as_of_period, '[0-9]', '9', 'g') NOT IN ('9999', '9999-99', '9999-99-99')),
    ('bad_tier', kind IN ('country_units', 'brand_totals') AND source_tier NOT IN ('A', 'B', 'C')),
    ('bad_units', kind = 'country_units' AND NOT regexp_full_match(external_units, '[0-9]+'))
) AS verdicts(issue, applies)
WHERE applies
