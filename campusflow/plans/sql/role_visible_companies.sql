SELECT * FROM dim_company_t WHERE status = 'ACTIVE'
