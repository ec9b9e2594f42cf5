SELECT file_name, row_number, batch_id, offer_id FROM stg_offers WHERE offer_date IS NULL
