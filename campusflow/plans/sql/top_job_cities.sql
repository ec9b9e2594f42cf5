SELECT job_city, count(*) AS offers FROM explorer_t GROUP BY job_city ORDER BY offers DESC, job_city ASC NULLS LAST LIMIT 7
