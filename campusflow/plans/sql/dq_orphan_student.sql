SELECT o.file_name, o.row_number, o.batch_id, o.offer_id, o.offer_line_id, o.student_id FROM l_offers o
WHERE NOT EXISTS (SELECT 1 FROM l_students p WHERE p.student_id = o.student_id)
