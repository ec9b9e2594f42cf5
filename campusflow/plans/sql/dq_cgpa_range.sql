SELECT file_name, row_number, batch_id, student_id, cgpa FROM l_students WHERE cgpa < 0 OR cgpa > 10
