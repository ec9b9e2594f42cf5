SELECT offer_id, offer_line_id, offer_date, expected_join_date, student_id, company_id, college_id,
       role_title, offer_level, ctc_lpa, monthly_stipend, job_city, hiring_mode, offer_status, is_joined,
       updated_at, TIMESTAMP '2025-11-10 06:00:00' AS load_ts, file_name, row_number, batch_id
FROM landed_offers_loaded
