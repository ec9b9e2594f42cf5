, firsts AS (
  SELECT offer_id, offer_line_id,
         min(updated_at) FILTER (WHERE offer_status = 'OFFERED') AS offered_at, min(updated_at) FILTER (WHERE offer_status = 'ACCEPTED') AS accepted_at,
         min(updated_at) FILTER (WHERE offer_status = 'JOINED') AS joined_at, min(updated_at) FILTER (WHERE offer_status = 'REJECTED') AS rejected_at,
         min(updated_at) FILTER (WHERE offer_status = 'WITHDRAWN') AS withdrawn_at
  FROM stg_offers
  WHERE ctc_lpa > 0 AND student_id IN (SELECT student_id FROM clean_students_t)
    AND college_id IN (SELECT college_id FROM clean_colleges_t) AND company_id IN (SELECT company_id FROM clean_companies_t)
  GROUP BY offer_id, offer_line_id
)
SELECT o.offer_id, o.offer_line_id, o.offer_status, offered_at, accepted_at, joined_at, rejected_at, withdrawn_at,
       date_diff('day', CAST(offered_at AS DATE), CAST(accepted_at AS DATE)) AS days_to_accept,
       date_diff('day', CAST(accepted_at AS DATE), CAST(joined_at AS DATE)) AS days_to_join
FROM clean_offers_t o JOIN firsts f ON f.offer_id = o.offer_id AND f.offer_line_id = o.offer_line_id
