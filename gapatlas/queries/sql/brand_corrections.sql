SELECT uid, account_id, data_source, brand AS raw_brand, coalesce(correct, brand) AS brand,
       correct IS NOT NULL AS is_corrected
FROM outlets
LEFT JOIN (VALUES ('Brevano Coffee', 'Brelvano Coffee'), ('Brellvano Coffee', 'Brelvano Coffee'),
                  ('Ostilwane Hotels', 'Ostrilwane Hotels'), ('Kazmmarel Optics', 'Kazmarel Optics'))
    AS overrides(wrong, correct) ON wrong = brand
