SELECT * FROM dim_college_t
