SELECT * FROM stg_companies
