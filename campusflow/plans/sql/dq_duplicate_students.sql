SELECT batch_id, student_id, count(*) AS n_rows FROM l_students GROUP BY batch_id, student_id HAVING count(*) > 1
