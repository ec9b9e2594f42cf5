SELECT * FROM dim_college_t WHERE status = 'ACTIVE'
