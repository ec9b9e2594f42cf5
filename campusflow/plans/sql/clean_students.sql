SELECT student_id, first_name, last_name, gender, dob, college_id, program, branch, grad_year, cgpa,
       cgpa_band, city, state, country, segment, updated_at, load_ts, batch_id
FROM clean_students_t
