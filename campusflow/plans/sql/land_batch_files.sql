SELECT batch_id,
       NULLIF(NULLIF(NULLIF(trim(offer_id, ' ' || chr(9)), ''), 'NULL'), 'null') AS offer_id,
       NULLIF(NULLIF(NULLIF(trim(offer_line_id, ' ' || chr(9)), ''), 'NULL'), 'null') AS offer_line_id,
       NULLIF(NULLIF(NULLIF(trim(offer_date, ' ' || chr(9)), ''), 'NULL'), 'null') AS offer_date,
       NULLIF(NULLIF(NULLIF(trim(expected_join_date, ' ' || chr(9)), ''), 'NULL'), 'null') AS expected_join_date,
       NULLIF(NULLIF(NULLIF(trim(student_id, ' ' || chr(9)), ''), 'NULL'), 'null') AS student_id,
       NULLIF(NULLIF(NULLIF(trim(company_id, ' ' || chr(9)), ''), 'NULL'), 'null') AS company_id,
       NULLIF(NULLIF(NULLIF(trim(college_id, ' ' || chr(9)), ''), 'NULL'), 'null') AS college_id,
       NULLIF(NULLIF(NULLIF(trim(role_title, ' ' || chr(9)), ''), 'NULL'), 'null') AS role_title,
       NULLIF(NULLIF(NULLIF(trim(offer_level, ' ' || chr(9)), ''), 'NULL'), 'null') AS offer_level,
       NULLIF(NULLIF(NULLIF(trim(ctc_lpa, ' ' || chr(9)), ''), 'NULL'), 'null') AS ctc_lpa,
       NULLIF(NULLIF(NULLIF(trim(monthly_stipend, ' ' || chr(9)), ''), 'NULL'), 'null') AS monthly_stipend,
       NULLIF(NULLIF(NULLIF(trim(job_city, ' ' || chr(9)), ''), 'NULL'), 'null') AS job_city,
       NULLIF(NULLIF(NULLIF(trim(hiring_mode, ' ' || chr(9)), ''), 'NULL'), 'null') AS hiring_mode,
       NULLIF(NULLIF(NULLIF(trim(offer_status, ' ' || chr(9)), ''), 'NULL'), 'null') AS offer_status,
       NULLIF(NULLIF(NULLIF(trim(is_joined, ' ' || chr(9)), ''), 'NULL'), 'null') AS is_joined,
       NULLIF(NULLIF(NULLIF(trim(updated_at, ' ' || chr(9)), ''), 'NULL'), 'null') AS updated_at
FROM offers
