, outcomes AS (
  SELECT student_id, count(*) AS offer_lines,
         CASE WHEN max(is_joined) = 1 THEN 'JOINED' WHEN max(is_accepted) = 1 THEN 'ACCEPTED'
              WHEN count(*) FILTER (WHERE offer_status = 'OFFERED') > 0 THEN 'OFFERED' ELSE 'UNPLACED' END AS outcome
  FROM clean_offers_t GROUP BY student_id
),
best AS (
  SELECT o.*, row_number() OVER (PARTITION BY o.student_id ORDER BY ctc_lpa DESC, offer_id, offer_line_id) AS place
  FROM clean_offers_t o JOIN outcomes t ON t.student_id = o.student_id
  WHERE (outcome = 'JOINED' AND is_joined = 1) OR (outcome = 'ACCEPTED' AND is_accepted = 1) OR (outcome = 'OFFERED' AND offer_status = 'OFFERED')
)
SELECT s.student_id, s.college_id, s.program, s.branch, s.grad_year, s.cgpa_band, coalesce(t.offer_lines, 0) AS offer_lines,
       coalesce(t.outcome, 'UNPLACED') AS outcome, b.offer_id, b.offer_line_id, b.company_id, b.ctc_lpa
FROM clean_students_t s LEFT JOIN outcomes t ON t.student_id = s.student_id LEFT JOIN best b ON b.student_id = s.student_id AND b.place = 1
