SELECT offer_date, count(*) AS offers FROM explorer_t GROUP BY offer_date ORDER BY offer_date
