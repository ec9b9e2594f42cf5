SELECT offer_id, offer_date, student_id, program, branch, cgpa_band, college_name, college_tier,
       company_name, industry, role_title, offer_level, ctc_lpa, job_city, offer_status
FROM explorer_t WHERE college_tier IN ('Tier-1', 'Tier-2') AND offer_status IN ('ACCEPTED', 'JOINED')
