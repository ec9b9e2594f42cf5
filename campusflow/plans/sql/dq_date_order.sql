SELECT file_name, row_number, batch_id, offer_id, offer_line_id, offer_date, expected_join_date FROM l_offers
WHERE regexp_full_match(offer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND regexp_full_match(expected_join_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND TRY_CAST(expected_join_date AS DATE) < TRY_CAST(offer_date AS DATE)
