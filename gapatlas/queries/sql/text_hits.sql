-- needs: staged_outlets
-- Every rule row against every distinct text and country. Splitting a text at an occurrence of the
-- pattern shows what stands before and after it.
WITH texts AS (SELECT DISTINCT match_text, country FROM staged_outlets),
pairs AS (
    SELECT *, lower(pattern) AS wanted
    FROM texts, brand_rules
    WHERE (country_scope IS NULL OR list_contains(string_split(upper(country_scope), '|'), country))
      AND if(match_mode = 'ilike', match_text LIKE lower(pattern), contains(match_text, lower(pattern)))
), occurrences AS (
    SELECT *, [{'before': left(match_text, start - 1), 'after': substr(match_text, start + length(wanted))}
               FOR start IN range(1, length(match_text) + 2) IF substr(match_text, start, length(wanted)) = wanted]
              AS found
    FROM pairs
)
SELECT match_text, country, merchant, rule_type, match_mode, pattern, country_scope
FROM occurrences
WHERE match_mode = 'ilike' OR list_bool_or([
    CASE match_mode
        WHEN 'word' THEN NOT regexp_matches(right(place.before, 1) || left(place.after, 1), '[a-z0-9]')
        WHEN 'prefix' THEN NOT regexp_matches(right(place.before, 1), '[a-z0-9]')
        WHEN 'leading' THEN place.before = '' OR right(place.before, 2) = '| '
    END FOR place IN found])
