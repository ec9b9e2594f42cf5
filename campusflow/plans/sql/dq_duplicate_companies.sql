SELECT batch_id, company_id, count(*) AS n_rows FROM l_companies GROUP BY batch_id, company_id HAVING count(*) > 1
