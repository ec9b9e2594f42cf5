SELECT * FROM company_history
