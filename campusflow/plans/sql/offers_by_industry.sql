SELECT industry, sum(total_offers) AS total_offers FROM insights_t
WHERE industry IS NOT NULL GROUP BY industry ORDER BY total_offers DESC
