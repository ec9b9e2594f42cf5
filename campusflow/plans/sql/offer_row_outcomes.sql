, typed AS (
  SELECT DISTINCT o.file_name, o.row_number, o.batch_id, t.offer_id, t.offer_line_id,
         count(*) OVER (PARTITION BY o.file_name, o.row_number) AS n_copies,
         s.file_name IS NOT NULL AS fits, s.student_id, s.college_id, s.company_id, s.ctc_lpa, s.offer_status, s.updated_at, s.load_ts
  FROM offers o
  JOIN (SELECT DISTINCT file_name, row_number,
               nullif(nullif(nullif(trim(offer_id, ' ' || chr(9)), ''), 'NULL'), 'null') AS offer_id,
               TRY_CAST(CASE WHEN regexp_full_match(trim(offer_line_id, ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                             THEN round(TRY_CAST(trim(offer_line_id, ' ' || chr(9)) AS DOUBLE)) END AS INTEGER) AS offer_line_id
        FROM offers) t USING (file_name, row_number)
  LEFT JOIN (SELECT DISTINCT * FROM stg_offers) s ON s.file_name = o.file_name AND s.row_number = o.row_number
),
judged AS (
  SELECT *, CASE WHEN fits THEN concat_ws(',',
    CASE WHEN offer_id IS NULL OR offer_line_id IS NULL THEN 'OFFER_KEY' END,
    CASE WHEN student_id IS NULL OR student_id NOT IN (SELECT student_id FROM clean_students_t) THEN 'STUDENT' END,
    CASE WHEN college_id IS NULL OR college_id NOT IN (SELECT college_id FROM clean_colleges_t) THEN 'COLLEGE' END,
    CASE WHEN company_id IS NULL OR company_id NOT IN (SELECT company_id FROM clean_companies_t) THEN 'COMPANY' END,
    CASE WHEN ctc_lpa IS NULL OR ctc_lpa <= 0 THEN 'PAY' END,
    CASE WHEN offer_status IS NULL OR offer_status NOT IN ('OFFERED', 'ACCEPTED', 'JOINED', 'REJECTED', 'WITHDRAWN') THEN 'STATUS' END) END AS found
  FROM typed
)
SELECT j.file_name, j.row_number, j.batch_id, j.offer_id, j.offer_line_id, j.n_copies,
       CASE WHEN NOT fits THEN 'SKIPPED' WHEN found != '' THEN 'INVALID' WHEN k.file_name IS NOT NULL THEN 'KEPT' ELSE 'SUPERSEDED' END AS outcome,
       nullif(found, '') AS reasons
FROM judged j LEFT JOIN clean_offers_t k ON k.file_name = j.file_name AND k.row_number = j.row_number
