SELECT batch_id, check_name, count(*) AS violations FROM (
  SELECT batch_id, 'dq_duplicate_students' AS check_name FROM (SELECT batch_id, student_id, count(*) AS n_rows FROM l_students GROUP BY batch_id, student_id HAVING count(*) > 1)
  UNION ALL
  SELECT batch_id, 'dq_duplicate_colleges' AS check_name FROM (SELECT batch_id, college_id, count(*) AS n_rows FROM l_colleges GROUP BY batch_id, college_id HAVING count(*) > 1)
  UNION ALL
  SELECT batch_id, 'dq_duplicate_companies' AS check_name FROM (SELECT batch_id, company_id, count(*) AS n_rows FROM l_companies GROUP BY batch_id, company_id HAVING count(*) > 1)
  UNION ALL
  SELECT batch_id, 'dq_duplicate_offers' AS check_name FROM (SELECT batch_id, offer_id, offer_line_id, count(*) AS n_rows FROM l_offers GROUP BY batch_id, offer_id, offer_line_id HAVING count(*) > 1)
  UNION ALL
  SELECT batch_id, 'dq_null_student_fields' AS check_name FROM (SELECT file_name, row_number, batch_id, student_id FROM l_students
WHERE student_id IS NULL OR college_id IS NULL OR grad_year IS NULL OR cgpa IS NULL)
  UNION ALL
  SELECT batch_id, 'dq_cgpa_range' AS check_name FROM (SELECT file_name, row_number, batch_id, student_id, cgpa FROM l_students WHERE cgpa < 0 OR cgpa > 10)
  UNION ALL
  SELECT batch_id, 'dq_ctc_positive' AS check_name FROM (SELECT file_name, row_number, batch_id, offer_id, offer_line_id, ctc_lpa FROM l_offers WHERE ctc_lpa IS NULL OR ctc_lpa <= 0)
  UNION ALL
  SELECT batch_id, 'dq_offer_status' AS check_name FROM (SELECT file_name, row_number, batch_id, offer_id, offer_line_id, offer_status FROM l_offers
WHERE offer_status IS NOT NULL AND upper(offer_status) NOT IN ('OFFERED', 'ACCEPTED', 'JOINED', 'REJECTED', 'WITHDRAWN'))
  UNION ALL
  SELECT batch_id, 'dq_orphan_student' AS check_name FROM (SELECT o.file_name, o.row_number, o.batch_id, o.offer_id, o.offer_line_id, o.student_id FROM l_offers o
WHERE NOT EXISTS (SELECT 1 FROM l_students p WHERE p.student_id = o.student_id))
  UNION ALL
  SELECT batch_id, 'dq_orphan_college' AS check_name FROM (SELECT o.file_name, o.row_number, o.batch_id, o.offer_id, o.offer_line_id, o.college_id FROM l_offers o
WHERE NOT EXISTS (SELECT 1 FROM l_colleges p WHERE p.college_id = o.college_id))
  UNION ALL
  SELECT batch_id, 'dq_orphan_company' AS check_name FROM (SELECT o.file_name, o.row_number, o.batch_id, o.offer_id, o.offer_line_id, o.company_id FROM l_offers o
WHERE NOT EXISTS (SELECT 1 FROM l_companies p WHERE p.company_id = o.company_id))
  UNION ALL
  SELECT batch_id, 'dq_date_order' AS check_name FROM (SELECT file_name, row_number, batch_id, offer_id, offer_line_id, offer_date, expected_join_date FROM l_offers
WHERE regexp_full_match(offer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND regexp_full_match(expected_join_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND TRY_CAST(expected_join_date AS DATE) < TRY_CAST(offer_date AS DATE))
) GROUP BY batch_id, check_name ORDER BY batch_id, check_name
