SELECT file_name, row_number, batch_id, student_id FROM l_students
WHERE student_id IS NULL OR college_id IS NULL OR grad_year IS NULL OR cgpa IS NULL
