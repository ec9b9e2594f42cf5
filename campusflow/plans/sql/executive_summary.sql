SELECT total_offers, total_candidates, accepted_offers, joined_offers,
  CASE WHEN total_offers > 0 THEN CAST((accepted_offers * 20000 + total_offers) // (2 * total_offers) AS DECIMAL(38,0)) * 0.01 END AS acceptance_rate_pct,
  CASE WHEN total_candidates > 0 THEN CAST((joined_offers * 20000 + total_candidates) // (2 * total_candidates) AS DECIMAL(38,0)) * 0.01 END AS placement_rate_pct,
  CASE WHEN accepted_offers > 0 THEN CAST((joined_offers * 20000 + accepted_offers) // (2 * accepted_offers) AS DECIMAL(38,0)) * 0.01 END AS join_conversion_rate_pct,
  avg_ctc, median_ctc, min_ctc, max_ctc, avg_monthly_stipend, total_companies, total_colleges
FROM (
  SELECT count(*) AS total_offers, count(DISTINCT student_id) AS total_candidates,
         coalesce(sum(is_accepted), 0) AS accepted_offers, coalesce(sum(is_joined), 0) AS joined_offers,
         CASE WHEN count(ctc_lpa) > 0 THEN CAST(sign(sum(CAST(ctc_lpa * 100 AS BIGINT))) * ((abs(sum(CAST(ctc_lpa * 100 AS BIGINT))) * 2 + count(ctc_lpa)) // (2 * count(ctc_lpa))) AS DECIMAL(38,0)) * 0.01 END AS avg_ctc,
         CAST(floor(quantile_cont(CAST(ctc_lpa * 100 AS BIGINT), 0.5) + 0.5) AS DECIMAL(38,0)) * 0.01 AS median_ctc,
         min(ctc_lpa) AS min_ctc, max(ctc_lpa) AS max_ctc,
         CASE WHEN count(monthly_stipend) > 0 THEN CAST(sign(sum(CAST(monthly_stipend * 100 AS BIGINT))) * ((abs(sum(CAST(monthly_stipend * 100 AS BIGINT))) * 2 + count(monthly_stipend)) // (2 * count(monthly_stipend))) AS DECIMAL(38,0)) * 0.01 END AS avg_monthly_stipend,
         count(DISTINCT company_id) AS total_companies, count(DISTINCT college_id) AS total_colleges
  FROM fact_t)
