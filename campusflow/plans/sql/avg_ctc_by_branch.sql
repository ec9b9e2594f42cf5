SELECT branch, CAST(sign(sum(CAST(ctc_lpa * 100 AS BIGINT))) * ((abs(sum(CAST(ctc_lpa * 100 AS BIGINT))) * 2 + count(ctc_lpa)) // (2 * count(ctc_lpa))) AS DECIMAL(38,0)) * 0.01 AS avg_ctc FROM explorer_t GROUP BY branch ORDER BY avg_ctc DESC
