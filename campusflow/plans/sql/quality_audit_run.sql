SELECT check_no, check_name, entity, violations, CASE WHEN violations = 0 THEN 'PASSED' ELSE 'FAILED' END AS status
FROM (
  SELECT 1 AS check_no, 'dq_duplicate_students' AS check_name, 'RAW_STUDENTS' AS entity, (SELECT count(*) FROM (SELECT batch_id, student_id, count(*) AS n_rows FROM l_students GROUP BY batch_id, student_id HAVING count(*) > 1)) AS violations
  UNION ALL
  SELECT 2 AS check_no, 'dq_duplicate_colleges' AS check_name, 'RAW_COLLEGES' AS entity, (SELECT count(*) FROM (SELECT batch_id, college_id, count(*) AS n_rows FROM l_colleges GROUP BY batch_id, college_id HAVING count(*) > 1)) AS violations
  UNION ALL
  SELECT 3 AS check_no, 'dq_duplicate_companies' AS check_name, 'RAW_COMPANIES' AS entity, (SELECT count(*) FROM (SELECT batch_id, company_id, count(*) AS n_rows FROM l_companies GROUP BY batch_id, company_id HAVING count(*) > 1)) AS violations
  UNION ALL
  SELECT 4 AS check_no, 'dq_duplicate_offers' AS check_name, 'RAW_OFFERS' AS entity, (SELECT count(*) FROM (SELECT batch_id, offer_id, offer_line_id, count(*) AS n_rows FROM l_offers GROUP BY batch_id, offer_id, offer_line_id HAVING count(*) > 1)) AS violations
  UNION ALL
  SELECT 5 AS check_no, 'dq_null_student_fields' AS check_name, 'RAW_STUDENTS' AS entity, (SELECT count(*) FROM (SELECT file_name, row_number, batch_id, student_id FROM l_students
WHERE student_id IS NULL OR college_id IS NULL OR grad_year IS NULL OR cgpa IS NULL)) AS violations
  UNION ALL
  SELECT 6 AS check_no, 'dq_cgpa_range' AS check_name, 'RAW_STUDENTS' AS entity, (SELECT count(*) FROM (SELECT file_name, row_number, batch_id, student_id, cgpa FROM l_students WHERE cgpa < 0 OR cgpa > 10)) AS violations
  UNION ALL
  SELECT 7 AS check_no, 'dq_ctc_positive' AS check_name, 'RAW_OFFERS' AS entity, (SELECT count(*) FROM (SELECT file_name, row_number, batch_id, offer_id, offer_line_id, ctc_lpa FROM l_offers WHERE ctc_lpa IS NULL OR ctc_lpa <= 0)) AS violations
  UNION ALL
  SELECT 8 AS check_no, 'dq_offer_status' AS check_name, 'RAW_OFFERS' AS entity, (SELECT count(*) FROM (SELECT file_name, row_number, batch_id, offer_id, offer_line_id, offer_status FROM l_offers
WHERE offer_status IS NOT NULL AND upper(offer_status) NOT IN ('OFFERED', 'ACCEPTED', 'JOINED', 'REJECTED', 'WITHDRAWN'))) AS violations
  UNION ALL
  SELECT 9 AS check_no, 'dq_orphan_student' AS check_name, 'RAW_OFFERS' AS entity, (SELECT count(*) FROM (SELECT o.file_name, o.row_number, o.batch_id, o.offer_id, o.offer_line_id, o.student_id FROM l_offers o
WHERE NOT EXISTS (SELECT 1 FROM l_students p WHERE p.student_id = o.student_id))) AS violations
  UNION ALL
  SELECT 10 AS check_no, 'dq_orphan_college' AS check_name, 'RAW_OFFERS' AS entity, (SELECT count(*) FROM (SELECT o.file_name, o.row_number, o.batch_id, o.offer_id, o.offer_line_id, o.college_id FROM l_offers o
WHERE NOT EXISTS (SELECT 1 FROM l_colleges p WHERE p.college_id = o.college_id))) AS violations
  UNION ALL
  SELECT 11 AS check_no, 'dq_orphan_company' AS check_name, 'RAW_OFFERS' AS entity, (SELECT count(*) FROM (SELECT o.file_name, o.row_number, o.batch_id, o.offer_id, o.offer_line_id, o.company_id FROM l_offers o
WHERE NOT EXISTS (SELECT 1 FROM l_companies p WHERE p.company_id = o.company_id))) AS violations
  UNION ALL
  SELECT 12 AS check_no, 'dq_date_order' AS check_name, 'RAW_OFFERS' AS entity, (SELECT count(*) FROM (SELECT file_name, row_number, batch_id, offer_id, offer_line_id, offer_date, expected_join_date FROM l_offers
WHERE regexp_full_match(offer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND regexp_full_match(expected_join_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND TRY_CAST(expected_join_date AS DATE) < TRY_CAST(offer_date AS DATE))) AS violations
  UNION ALL
  SELECT 13 AS check_no, 'dq_star_integrity' AS check_name, 'FACT_PLACEMENT' AS entity, (SELECT count(*) FROM (SELECT sk_fact_placement, offer_id, offer_line_id FROM fact_t f
WHERE f.sk_student IS NULL OR f.sk_student NOT IN (SELECT sk_student FROM dim_student_t)
   OR f.sk_company IS NULL OR f.sk_company NOT IN (SELECT sk_company FROM dim_company_t)
   OR f.sk_college IS NULL OR f.sk_college NOT IN (SELECT sk_college FROM dim_college_t)
   OR f.sk_offer_date IS NULL OR f.sk_offer_date NOT IN (SELECT sk_date FROM dim_date_t))) AS violations
  UNION ALL
  SELECT 14 AS check_no, 'dq_scd2_current' AS check_name, 'DIM_STUDENT_AND_COMPANY' AS entity, (SELECT count(*) FROM (SELECT sk_student AS sk, 'student' AS dimension FROM dim_student_t WHERE is_current AND CAST(eff_end_ts AS DATE) <> DATE '9999-12-31'
UNION ALL
SELECT sk_company AS sk, 'company' AS dimension FROM dim_company_t WHERE is_current AND CAST(eff_end_ts AS DATE) <> DATE '9999-12-31')) AS violations
) ORDER BY check_no
