SELECT batch_id, college_id, count(*) AS n_rows FROM l_colleges GROUP BY batch_id, college_id HAVING count(*) > 1
