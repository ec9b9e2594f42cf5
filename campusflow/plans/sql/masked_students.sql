SELECT student_id, '***MASKED***' AS first_name, '***MASKED***' AS last_name, gender, '****-**-**' AS dob,
       college_id, program, branch, grad_year, cgpa, city, state, country, segment, updated_at,
       CAST(load_ts AS TIMESTAMP) AS load_ts, file_name, row_number, batch_id
FROM students
