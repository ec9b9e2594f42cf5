SELECT * FROM explorer_t WHERE college_tier IN ('Tier-1', 'Tier-2') AND offer_status IN ('ACCEPTED', 'JOINED')
