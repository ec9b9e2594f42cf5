SELECT offer_status AS value, count(*) AS n_rows FROM stg_offers
WHERE offer_status IS NOT NULL AND offer_status NOT IN ('OFFERED', 'ACCEPTED', 'JOINED', 'REJECTED', 'WITHDRAWN')
GROUP BY offer_status
