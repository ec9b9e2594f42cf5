SELECT batch_id, offer_id, offer_line_id, count(*) AS n_rows FROM l_offers GROUP BY batch_id, offer_id, offer_line_id HAVING count(*) > 1
