SELECT * FROM dim_company_t
