SELECT sk_student AS sk, 'student' AS dimension FROM dim_student_t WHERE is_current AND CAST(eff_end_ts AS DATE) <> DATE '9999-12-31'
UNION ALL
SELECT sk_company AS sk, 'company' AS dimension FROM dim_company_t WHERE is_current AND CAST(eff_end_ts AS DATE) <> DATE '9999-12-31'
