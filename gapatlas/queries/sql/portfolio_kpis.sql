-- needs: leads_in_core_regions
SELECT coalesce(COLUMNS(*), 0)::BIGINT
FROM (SELECT count(*) AS merchants, sum(served_stores) AS served_stores,
             sum(country_whitespace_count) AS unserved_countries
      FROM merchant_coverage),
     (SELECT sum(value_25pct) AS gap_value, sum(gap_units) AS gap_units, count(*) AS gap_markets
      FROM country_whitespace
      WHERE merchant IN (SELECT merchant FROM merchant_coverage) AND region IN ('WEST', 'EAST') AND gap_units > 0),
     (SELECT count_if(gap_status = 'OPEN_GAP') AS warm_open_leads,
             count_if(gap_status = 'UNSIZED') AS warm_unsized_leads
      FROM leads_in_core_regions
      WHERE is_warm)
