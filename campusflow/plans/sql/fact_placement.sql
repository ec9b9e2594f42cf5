SELECT * FROM fact_t
