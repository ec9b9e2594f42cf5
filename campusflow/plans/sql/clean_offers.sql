SELECT offer_id, offer_line_id, offer_date, expected_join_date, student_id, company_id, college_id,
       role_title, offer_level, ctc_lpa, monthly_stipend, job_city, hiring_mode, offer_status, is_joined,
       is_accepted, updated_at, load_ts, batch_id
FROM clean_offers_t
