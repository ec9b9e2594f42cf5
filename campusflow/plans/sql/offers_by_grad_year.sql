SELECT grad_year, count(*) AS offers FROM explorer_t GROUP BY grad_year ORDER BY grad_year ASC NULLS LAST
