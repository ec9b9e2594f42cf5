SELECT e.* FROM explorer_t e
JOIN fact_t f ON f.offer_id = e.offer_id AND f.offer_line_id = e.offer_line_id
JOIN dim_college_t l ON l.sk_college = f.sk_college
JOIN dim_company_t c ON c.sk_company = f.sk_company
WHERE l.status = 'ACTIVE' AND c.status = 'ACTIVE'
