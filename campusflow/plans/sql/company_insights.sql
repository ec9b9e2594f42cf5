SELECT * FROM insights_t
