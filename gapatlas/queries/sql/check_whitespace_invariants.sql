-- needs: country_whitespace
SELECT failure, merchant, country
FROM country_whitespace, LATERAL (VALUES
    ('whitespace_row_has_internal_stores', is_whitespace AND internal_stores > 0),
    ('capture_tiers_not_monotonic', value_25pct NOT BETWEEN value_10pct AND value_full),
    ('positive_gap_missing_benchmark', gap_units > 0 AND benchmark_per_store IS NULL)
) AS verdicts(failure, applies)
WHERE applies
