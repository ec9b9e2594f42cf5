SELECT sk_fact_placement, offer_id, offer_line_id FROM fact_t f
WHERE f.sk_student IS NULL OR f.sk_student NOT IN (SELECT sk_student FROM dim_student_t)
   OR f.sk_company IS NULL OR f.sk_company NOT IN (SELECT sk_company FROM dim_company_t)
   OR f.sk_college IS NULL OR f.sk_college NOT IN (SELECT sk_college FROM dim_college_t)
   OR f.sk_offer_date IS NULL OR f.sk_offer_date NOT IN (SELECT sk_date FROM dim_date_t)
