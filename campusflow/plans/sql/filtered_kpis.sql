SELECT count(*) AS filtered_offers, avg(CAST(ctc_lpa AS DOUBLE)) AS avg_ctc,
       coalesce(sum(is_accepted), 0) AS accepted, coalesce(sum(is_joined), 0) AS joined
FROM explorer_t WHERE college_tier IN ('Tier-1', 'Tier-2') AND offer_status IN ('ACCEPTED', 'JOINED')
