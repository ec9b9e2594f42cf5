SELECT company_id, company_name, industry, hq_country, size_band, hiring_city, hiring_state, status,
       partner_since, updated_at, load_ts, batch_id
FROM clean_companies_t
