SELECT student_id, college_id FROM clean_students_t s
WHERE college_id IS NOT NULL AND college_id NOT IN (SELECT college_id FROM clean_colleges_t)
