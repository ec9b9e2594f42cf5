SELECT student_id AS value, count(*) AS n_rows FROM stg_students WHERE student_id IS NOT NULL GROUP BY student_id HAVING count(*) > 1
