SELECT o.file_name, o.row_number, o.batch_id, o.offer_id, o.offer_line_id, o.college_id FROM l_offers o
WHERE NOT EXISTS (SELECT 1 FROM l_colleges p WHERE p.college_id = o.college_id)
