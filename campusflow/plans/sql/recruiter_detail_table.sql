SELECT company_name, industry, size_band, role_title, offer_level, total_offers, accepted_offers,
       joined_offers, acceptance_rate_pct, avg_ctc FROM insights_t
