SELECT college_name, college_tier, college_city, program, branch, total_offers, accepted_offers,
       joined_offers, placement_rate_pct, avg_ctc FROM performance_t
