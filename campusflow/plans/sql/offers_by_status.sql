SELECT offer_status, count(*) AS cnt FROM explorer_t GROUP BY offer_status ORDER BY cnt DESC
