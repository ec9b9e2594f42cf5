SELECT * FROM dim_student_t
