SELECT file_name, row_number, batch_id, offer_id, offer_line_id, offer_status FROM l_offers
WHERE offer_status IS NOT NULL AND upper(offer_status) NOT IN ('OFFERED', 'ACCEPTED', 'JOINED', 'REJECTED', 'WITHDRAWN')
