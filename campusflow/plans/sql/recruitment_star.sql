-- Shared definitions for the result SQL of the recruitment queries
-- (DuckDB dialect, over the raw tables students, colleges, companies,
-- offers, landed_lines and file_manifest). Each query file appends its
-- final SELECT to this WITH list.
WITH
-- Raw fields trimmed of spaces and tabs, with '', 'NULL' and 'null' as NULL.
t_students AS (
  SELECT
    NULLIF(NULLIF(NULLIF(trim(student_id, ' ' || chr(9)), ''), 'NULL'), 'null') AS student_id,
    NULLIF(NULLIF(NULLIF(trim(first_name, ' ' || chr(9)), ''), 'NULL'), 'null') AS first_name,
    NULLIF(NULLIF(NULLIF(trim(last_name, ' ' || chr(9)), ''), 'NULL'), 'null') AS last_name,
    NULLIF(NULLIF(NULLIF(trim(gender, ' ' || chr(9)), ''), 'NULL'), 'null') AS gender,
    NULLIF(NULLIF(NULLIF(trim(dob, ' ' || chr(9)), ''), 'NULL'), 'null') AS dob,
    NULLIF(NULLIF(NULLIF(trim(college_id, ' ' || chr(9)), ''), 'NULL'), 'null') AS college_id,
    NULLIF(NULLIF(NULLIF(trim(program, ' ' || chr(9)), ''), 'NULL'), 'null') AS program,
    NULLIF(NULLIF(NULLIF(trim(branch, ' ' || chr(9)), ''), 'NULL'), 'null') AS branch,
    NULLIF(NULLIF(NULLIF(trim(grad_year, ' ' || chr(9)), ''), 'NULL'), 'null') AS grad_year,
    NULLIF(NULLIF(NULLIF(trim(cgpa, ' ' || chr(9)), ''), 'NULL'), 'null') AS cgpa,
    NULLIF(NULLIF(NULLIF(trim(city, ' ' || chr(9)), ''), 'NULL'), 'null') AS city,
    NULLIF(NULLIF(NULLIF(trim(state, ' ' || chr(9)), ''), 'NULL'), 'null') AS state,
    NULLIF(NULLIF(NULLIF(trim(country, ' ' || chr(9)), ''), 'NULL'), 'null') AS country,
    NULLIF(NULLIF(NULLIF(trim(segment, ' ' || chr(9)), ''), 'NULL'), 'null') AS segment,
    NULLIF(NULLIF(NULLIF(trim(updated_at, ' ' || chr(9)), ''), 'NULL'), 'null') AS updated_at,
    CAST(load_ts AS TIMESTAMP) AS load_ts, file_name, row_number, batch_id
  FROM students
  WHERE coalesce(length(trim(student_id, ' ' || chr(9))) <= 100, true)
    AND coalesce(length(trim(first_name, ' ' || chr(9))) <= 100, true)
    AND coalesce(length(trim(last_name, ' ' || chr(9))) <= 100, true)
    AND coalesce(length(trim(gender, ' ' || chr(9))) <= 10, true)
    AND coalesce(length(trim(dob, ' ' || chr(9))) <= 50, true)
    AND coalesce(length(trim(college_id, ' ' || chr(9))) <= 100, true)
    AND coalesce(length(trim(program, ' ' || chr(9))) <= 100, true)
    AND coalesce(length(trim(branch, ' ' || chr(9))) <= 100, true)
    AND coalesce(length(trim(city, ' ' || chr(9))) <= 100, true)
    AND coalesce(length(trim(state, ' ' || chr(9))) <= 100, true)
    AND coalesce(length(trim(country, ' ' || chr(9))) <= 100, true)
    AND coalesce(length(trim(segment, ' ' || chr(9))) <= 50, true)
    AND coalesce(length(trim(updated_at, ' ' || chr(9))) <= 100, true)
),
t_colleges AS (
  SELECT
    NULLIF(NULLIF(NULLIF(trim(college_id, ' ' || chr(9)), ''), 'NULL'), 'null') AS college_id,
    NULLIF(NULLIF(NULLIF(trim(college_name, ' ' || chr(9)), ''), 'NULL'), 'null') AS college_name,
    NULLIF(NULLIF(NULLIF(trim(city, ' ' || chr(9)), ''), 'NULL'), 'null') AS city,
    NULLIF(NULLIF(NULLIF(trim(state, ' ' || chr(9)), ''), 'NULL'), 'null') AS state,
    NULLIF(NULLIF(NULLIF(trim(country, ' ' || chr(9)), ''), 'NULL'), 'null') AS country,
    NULLIF(NULLIF(NULLIF(trim(ownership, ' ' || chr(9)), ''), 'NULL'), 'null') AS ownership,
    NULLIF(NULLIF(NULLIF(trim(tier, ' ' || chr(9)), ''), 'NULL'), 'null') AS tier,
    NULLIF(NULLIF(NULLIF(trim(category, ' ' || chr(9)), ''), 'NULL'), 'null') AS category,
    NULLIF(NULLIF(NULLIF(trim(established_date, ' ' || chr(9)), ''), 'NULL'), 'null') AS established_date,
    NULLIF(NULLIF(NULLIF(trim(status, ' ' || chr(9)), ''), 'NULL'), 'null') AS status,
    CAST(load_ts AS TIMESTAMP) AS load_ts, file_name, row_number, batch_id
  FROM colleges
  WHERE coalesce(length(trim(college_id, ' ' || chr(9))) <= 100, true)
    AND coalesce(length(trim(college_name, ' ' || chr(9))) <= 255, true)
    AND coalesce(length(trim(city, ' ' || chr(9))) <= 100, true)
    AND coalesce(length(trim(state, ' ' || chr(9))) <= 100, true)
    AND coalesce(length(trim(country, ' ' || chr(9))) <= 100, true)
    AND coalesce(length(trim(ownership, ' ' || chr(9))) <= 50, true)
    AND coalesce(length(trim(tier, ' ' || chr(9))) <= 50, true)
    AND coalesce(length(trim(category, ' ' || chr(9))) <= 100, true)
    AND coalesce(length(trim(established_date, ' ' || chr(9))) <= 50, true)
    AND coalesce(length(trim(status, ' ' || chr(9))) <= 50, true)
),
t_companies AS (
  SELECT
    NULLIF(NULLIF(NULLIF(trim(company_id, ' ' || chr(9)), ''), 'NULL'), 'null') AS company_id,
    NULLIF(NULLIF(NULLIF(trim(company_name, ' ' || chr(9)), ''), 'NULL'), 'null') AS company_name,
    NULLIF(NULLIF(NULLIF(trim(industry, ' ' || chr(9)), ''), 'NULL'), 'null') AS industry,
    NULLIF(NULLIF(NULLIF(trim(hq_country, ' ' || chr(9)), ''), 'NULL'), 'null') AS hq_country,
    NULLIF(NULLIF(NULLIF(trim(size_band, ' ' || chr(9)), ''), 'NULL'), 'null') AS size_band,
    NULLIF(NULLIF(NULLIF(trim(hiring_city, ' ' || chr(9)), ''), 'NULL'), 'null') AS hiring_city,
    NULLIF(NULLIF(NULLIF(trim(hiring_state, ' ' || chr(9)), ''), 'NULL'), 'null') AS hiring_state,
    NULLIF(NULLIF(NULLIF(trim(status, ' ' || chr(9)), ''), 'NULL'), 'null') AS status,
    NULLIF(NULLIF(NULLIF(trim(partner_since, ' ' || chr(9)), ''), 'NULL'), 'null') AS partner_since,
    NULLIF(NULLIF(NULLIF(trim(updated_at, ' ' || chr(9)), ''), 'NULL'), 'null') AS updated_at,
    CAST(load_ts AS TIMESTAMP) AS load_ts, file_name, row_number, batch_id
  FROM companies
  WHERE coalesce(length(trim(company_id, ' ' || chr(9))) <= 100, true)
    AND coalesce(length(trim(company_name, ' ' || chr(9))) <= 255, true)
    AND coalesce(length(trim(industry, ' ' || chr(9))) <= 100, true)
    AND coalesce(length(trim(hq_country, ' ' || chr(9))) <= 100, true)
    AND coalesce(length(trim(size_band, ' ' || chr(9))) <= 50, true)
    AND coalesce(length(trim(hiring_city, ' ' || chr(9))) <= 100, true)
    AND coalesce(length(trim(hiring_state, ' ' || chr(9))) <= 100, true)
    AND coalesce(length(trim(status, ' ' || chr(9))) <= 50, true)
    AND coalesce(length(trim(partner_since, ' ' || chr(9))) <= 50, true)
    AND coalesce(length(trim(updated_at, ' ' || chr(9))) <= 100, true)
),
t_offers AS (
  SELECT
    NULLIF(NULLIF(NULLIF(trim(offer_id, ' ' || chr(9)), ''), 'NULL'), 'null') AS offer_id,
    NULLIF(NULLIF(NULLIF(trim(offer_line_id, ' ' || chr(9)), ''), 'NULL'), 'null') AS offer_line_id,
    NULLIF(NULLIF(NULLIF(trim(offer_date, ' ' || chr(9)), ''), 'NULL'), 'null') AS offer_date,
    NULLIF(NULLIF(NULLIF(trim(expected_join_date, ' ' || chr(9)), ''), 'NULL'), 'null') AS expected_join_date,
    NULLIF(NULLIF(NULLIF(trim(student_id, ' ' || chr(9)), ''), 'NULL'), 'null') AS student_id,
    NULLIF(NULLIF(NULLIF(trim(company_id, ' ' || chr(9)), ''), 'NULL'), 'null') AS company_id,
    NULLIF(NULLIF(NULLIF(trim(college_id, ' ' || chr(9)), ''), 'NULL'), 'null') AS college_id,
    NULLIF(NULLIF(NULLIF(trim(role_title, ' ' || chr(9)), ''), 'NULL'), 'null') AS role_title,
    NULLIF(NULLIF(NULLIF(trim(offer_level, ' ' || chr(9)), ''), 'NULL'), 'null') AS offer_level,
    NULLIF(NULLIF(NULLIF(trim(ctc_lpa, ' ' || chr(9)), ''), 'NULL'), 'null') AS ctc_lpa,
    NULLIF(NULLIF(NULLIF(trim(monthly_stipend, ' ' || chr(9)), ''), 'NULL'), 'null') AS monthly_stipend,
    NULLIF(NULLIF(NULLIF(trim(job_city, ' ' || chr(9)), ''), 'NULL'), 'null') AS job_city,
    NULLIF(NULLIF(NULLIF(trim(hiring_mode, ' ' || chr(9)), ''), 'NULL'), 'null') AS hiring_mode,
    NULLIF(NULLIF(NULLIF(trim(offer_status, ' ' || chr(9)), ''), 'NULL'), 'null') AS offer_status,
    NULLIF(NULLIF(NULLIF(trim(is_joined, ' ' || chr(9)), ''), 'NULL'), 'null') AS is_joined,
    NULLIF(NULLIF(NULLIF(trim(updated_at, ' ' || chr(9)), ''), 'NULL'), 'null') AS updated_at,
    CAST(load_ts AS TIMESTAMP) AS load_ts, file_name, row_number, batch_id
  FROM offers
  WHERE coalesce(length(trim(offer_id, ' ' || chr(9))) <= 100, true)
    AND coalesce(length(trim(offer_date, ' ' || chr(9))) <= 50, true)
    AND coalesce(length(trim(expected_join_date, ' ' || chr(9))) <= 50, true)
    AND coalesce(length(trim(student_id, ' ' || chr(9))) <= 100, true)
    AND coalesce(length(trim(company_id, ' ' || chr(9))) <= 100, true)
    AND coalesce(length(trim(college_id, ' ' || chr(9))) <= 100, true)
    AND coalesce(length(trim(role_title, ' ' || chr(9))) <= 150, true)
    AND coalesce(length(trim(offer_level, ' ' || chr(9))) <= 50, true)
    AND coalesce(length(trim(job_city, ' ' || chr(9))) <= 100, true)
    AND coalesce(length(trim(hiring_mode, ' ' || chr(9))) <= 50, true)
    AND coalesce(length(trim(offer_status, ' ' || chr(9))) <= 50, true)
    AND coalesce(length(trim(updated_at, ' ' || chr(9))) <= 100, true)
),
-- Loaded raw rows: text as above, whole numbers as decimal(38,0), amounts as double.
l_students AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(grad_year, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(grad_year AS DECIMAL(38,0)) END AS grad_year,
    CASE WHEN regexp_full_match(cgpa, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND abs(TRY_CAST(cgpa AS DOUBLE)) < 'inf'::DOUBLE THEN TRY_CAST(cgpa AS DOUBLE) END AS cgpa)
  FROM t_students
),
l_colleges AS (SELECT * FROM t_colleges),
l_companies AS (SELECT * FROM t_companies),
l_offers AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(offer_line_id, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(offer_line_id AS DECIMAL(38,0)) END AS offer_line_id,
    CASE WHEN regexp_full_match(ctc_lpa, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND abs(TRY_CAST(ctc_lpa AS DOUBLE)) < 'inf'::DOUBLE THEN TRY_CAST(ctc_lpa AS DOUBLE) END AS ctc_lpa,
    CASE WHEN regexp_full_match(monthly_stipend, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND abs(TRY_CAST(monthly_stipend AS DOUBLE)) < 'inf'::DOUBLE THEN TRY_CAST(monthly_stipend AS DOUBLE) END AS monthly_stipend,
    CASE WHEN regexp_full_match(is_joined, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(is_joined AS DECIMAL(38,0)) END AS is_joined)
  FROM t_offers
),
-- Staged (typed) rows.
stg_students AS (
  SELECT student_id, first_name, last_name, upper(gender) AS gender,
    CASE WHEN regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(dob AS DATE) END AS dob,
    college_id, program, branch,
    CASE WHEN regexp_full_match(grad_year, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(grad_year AS DECIMAL(38,0)) AS INTEGER) END AS grad_year,
    CASE WHEN regexp_full_match(cgpa, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(cgpa AS DECIMAL(4,2)) END AS cgpa,
    city, upper(state) AS state, country, upper(segment) AS segment,
    CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(updated_at AS TIMESTAMP) END AS updated_at,
    load_ts, file_name, row_number, batch_id
  FROM t_students
),
stg_colleges AS (
  SELECT college_id, college_name, city, upper(state) AS state, country, ownership, tier, category,
    CASE WHEN regexp_full_match(established_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(established_date AS DATE) END AS established_date,
    upper(status) AS status, load_ts, file_name, row_number, batch_id
  FROM t_colleges
),
stg_companies AS (
  SELECT company_id, company_name, industry, hq_country, size_band, hiring_city, upper(hiring_state) AS hiring_state,
    upper(status) AS status,
    CASE WHEN regexp_full_match(partner_since, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(partner_since AS DATE) END AS partner_since,
    CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(updated_at AS TIMESTAMP) END AS updated_at,
    load_ts, file_name, row_number, batch_id
  FROM t_companies
),
stg_offers AS (
  SELECT offer_id,
    CASE WHEN regexp_full_match(offer_line_id, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(offer_line_id AS DECIMAL(38,0)) AS INTEGER) END AS offer_line_id,
    CASE WHEN regexp_full_match(offer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(offer_date AS DATE) END AS offer_date,
    CASE WHEN regexp_full_match(expected_join_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(expected_join_date AS DATE) END AS expected_join_date,
    student_id, company_id, college_id, role_title, upper(offer_level) AS offer_level,
    CASE WHEN regexp_full_match(ctc_lpa, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(ctc_lpa AS DECIMAL(6,2)) END AS ctc_lpa,
    CASE WHEN regexp_full_match(monthly_stipend, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(monthly_stipend AS DECIMAL(10,2)) END AS monthly_stipend,
    job_city, upper(hiring_mode) AS hiring_mode, upper(offer_status) AS offer_status,
    CASE WHEN regexp_full_match(is_joined, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(TRY_CAST(is_joined AS DECIMAL(38,0)) AS INTEGER) END AS is_joined,
    CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(updated_at AS TIMESTAMP) END AS updated_at,
    load_ts, file_name, row_number, batch_id
  FROM t_offers
),
-- Valid rows and cleaned tables.
v_students AS (
  SELECT *, CASE WHEN cgpa >= 9 THEN '9+ Excellent' WHEN cgpa >= 8 THEN '8-9 Very Good'
                 WHEN cgpa >= 7 THEN '7-8 Good' ELSE '6-7 Average' END AS cgpa_band
  FROM stg_students WHERE student_id IS NOT NULL AND cgpa BETWEEN 0 AND 10
),
v_colleges AS (SELECT * FROM stg_colleges WHERE college_id IS NOT NULL),
v_companies AS (
  SELECT * REPLACE (coalesce(industry, 'Other') AS industry, coalesce(hq_country, 'India') AS hq_country,
                    coalesce(size_band, 'Medium') AS size_band, coalesce(status, 'ACTIVE') AS status)
  FROM stg_companies WHERE company_id IS NOT NULL
),
clean_students_t AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY updated_at DESC NULLS LAST, load_ts DESC, file_name DESC, row_number DESC) AS rn
    FROM v_students) WHERE rn = 1
),
clean_colleges_t AS (
  SELECT * EXCLUDE (rn) REPLACE (coalesce(ownership, 'Unknown') AS ownership, coalesce(tier, 'Tier-3') AS tier,
                                 coalesce(category, 'General') AS category, coalesce(status, 'ACTIVE') AS status)
  FROM (SELECT *, row_number() OVER (PARTITION BY college_id ORDER BY load_ts DESC, file_name DESC, row_number DESC) AS rn
        FROM v_colleges) WHERE rn = 1
),
clean_companies_t AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY updated_at DESC NULLS LAST, load_ts DESC, file_name DESC, row_number DESC) AS rn
    FROM v_companies) WHERE rn = 1
),
clean_offers_t AS (
  SELECT * EXCLUDE (rn) REPLACE (
      CASE WHEN offer_status = 'JOINED' OR is_joined = 1 THEN 1 ELSE 0 END AS is_joined),
    CASE WHEN offer_status IN ('ACCEPTED', 'JOINED') THEN 1 ELSE 0 END AS is_accepted
  FROM (
    SELECT o.*, row_number() OVER (PARTITION BY offer_id, offer_line_id ORDER BY updated_at DESC NULLS LAST, load_ts DESC, file_name DESC, row_number DESC) AS rn
    FROM stg_offers o
    WHERE offer_id IS NOT NULL AND offer_line_id IS NOT NULL AND ctc_lpa > 0
      AND offer_status IN ('OFFERED', 'ACCEPTED', 'JOINED', 'REJECTED', 'WITHDRAWN')
      AND student_id IN (SELECT student_id FROM clean_students_t)
      AND college_id IN (SELECT college_id FROM clean_colleges_t)
      AND company_id IN (SELECT company_id FROM clean_companies_t)
  ) WHERE rn = 1
),
-- Type 2 history: the source of a key at batch b is its latest valid row of
-- batches <= b; a version opens where the tracked attributes change.
st_as_of AS (SELECT batch_id, max(CAST(load_ts AS TIMESTAMP)) AS as_of FROM students GROUP BY batch_id),
st_source AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT kb.batch_id AS at_batch, v.* EXCLUDE (batch_id),
           row_number() OVER (PARTITION BY kb.student_id, kb.batch_id ORDER BY v.updated_at DESC NULLS LAST, v.load_ts DESC, v.file_name DESC, v.row_number DESC) AS rn
    FROM (SELECT DISTINCT student_id, batch_id FROM v_students) kb
    JOIN v_students v ON v.student_id = kb.student_id AND v.batch_id <= kb.batch_id) WHERE rn = 1
),
st_versions AS (
  SELECT s.*, a.as_of FROM (
    SELECT *, (lag(at_batch) OVER w IS NULL
              OR program IS DISTINCT FROM lag(program) OVER w OR branch IS DISTINCT FROM lag(branch) OVER w
              OR grad_year IS DISTINCT FROM lag(grad_year) OVER w OR cgpa_band IS DISTINCT FROM lag(cgpa_band) OVER w
              OR segment IS DISTINCT FROM lag(segment) OVER w OR city IS DISTINCT FROM lag(city) OVER w
              OR state IS DISTINCT FROM lag(state) OVER w) AS opens
    FROM st_source WINDOW w AS (PARTITION BY student_id ORDER BY at_batch)) s
  JOIN st_as_of a ON a.batch_id = s.at_batch
  WHERE opens
),
student_history AS (
  SELECT student_id, first_name, last_name, gender, dob, college_id, program, branch, grad_year, cgpa, cgpa_band,
         city, state, country, segment, updated_at, as_of AS valid_from,
         lead(as_of) OVER (PARTITION BY student_id ORDER BY at_batch) AS valid_to
  FROM st_versions
),
co_as_of AS (SELECT batch_id, max(CAST(load_ts AS TIMESTAMP)) AS as_of FROM companies GROUP BY batch_id),
co_source AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT kb.batch_id AS at_batch, v.* EXCLUDE (batch_id),
           row_number() OVER (PARTITION BY kb.company_id, kb.batch_id ORDER BY v.updated_at DESC NULLS LAST, v.load_ts DESC, v.file_name DESC, v.row_number DESC) AS rn
    FROM (SELECT DISTINCT company_id, batch_id FROM v_companies) kb
    JOIN v_companies v ON v.company_id = kb.company_id AND v.batch_id <= kb.batch_id) WHERE rn = 1
),
co_versions AS (
  SELECT s.*, a.as_of FROM (
    SELECT *, (lag(at_batch) OVER w IS NULL
              OR industry IS DISTINCT FROM lag(industry) OVER w OR size_band IS DISTINCT FROM lag(size_band) OVER w
              OR hiring_city IS DISTINCT FROM lag(hiring_city) OVER w OR hiring_state IS DISTINCT FROM lag(hiring_state) OVER w
              OR status IS DISTINCT FROM lag(status) OVER w) AS opens
    FROM co_source WINDOW w AS (PARTITION BY company_id ORDER BY at_batch)) s
  JOIN co_as_of a ON a.batch_id = s.at_batch
  WHERE opens
),
company_history AS (
  SELECT company_id, company_name, industry, hq_country, size_band, hiring_city, hiring_state, status, partner_since,
         updated_at, as_of AS valid_from,
         lead(as_of) OVER (PARTITION BY company_id ORDER BY at_batch) AS valid_to
  FROM co_versions
),
-- Dimensions.
dim_student_t AS (
  SELECT md5(student_id || '||' || strftime(valid_from, '%Y-%m-%d %H:%M:%S.%g')) AS sk_student,
         student_id, first_name, last_name, gender, college_id, program, branch, grad_year, cgpa, cgpa_band,
         segment, city, state, country,
         md5(coalesce(program, '') || '||' || coalesce(branch, '') || '||' || coalesce(CAST(grad_year AS VARCHAR), '') || '||'
             || coalesce(cgpa_band, '') || '||' || coalesce(segment, '') || '||' || coalesce(city, '') || '||' || coalesce(state, '')) AS hash_diff,
         valid_from AS eff_start_ts, coalesce(valid_to, TIMESTAMP '9999-12-31 00:00:00') AS eff_end_ts,
         valid_to IS NULL AS is_current
  FROM student_history
),
dim_company_t AS (
  SELECT md5(company_id || '||' || strftime(valid_from, '%Y-%m-%d %H:%M:%S.%g')) AS sk_company,
         company_id, company_name, industry, hq_country, size_band, hiring_city, hiring_state, status, partner_since,
         md5(coalesce(industry, '') || '||' || coalesce(size_band, '') || '||' || coalesce(hiring_city, '') || '||'
             || coalesce(hiring_state, '') || '||' || coalesce(status, '')) AS hash_diff,
         valid_from AS eff_start_ts, coalesce(valid_to, TIMESTAMP '9999-12-31 00:00:00') AS eff_end_ts,
         valid_to IS NULL AS is_current
  FROM company_history
),
dim_college_t AS (
  SELECT md5(college_id) AS sk_college, college_id, college_name, city, state, country, ownership, tier, category,
         established_date, status
  FROM clean_colleges_t
),
dim_date_t AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS sk_date, d AS date_value, year(d) AS year, quarter(d) AS quarter,
         month(d) AS month, strftime(d, '%b') AS month_name, weekofyear(d) AS week_of_year,
         strftime(d, '%a') AS day_of_week, strftime(d, '%a') IN ('Sat', 'Sun') AS is_weekend
  FROM (SELECT CAST(DATE '2020-01-01' + CAST(i AS INTEGER) AS DATE) AS d FROM range(3653) r(i))
),
-- The fact: versions valid on the offer date, else the current version.
fact_t AS (
  SELECT md5(o.offer_id || '||' || CAST(o.offer_line_id AS VARCHAR)) AS sk_fact_placement,
         CAST(strftime(o.offer_date, '%Y%m%d') AS INTEGER) AS sk_offer_date,
         CAST(strftime(o.expected_join_date, '%Y%m%d') AS INTEGER) AS sk_join_date,
         coalesce(ds.sk_student, dsc.sk_student) AS sk_student,
         coalesce(dc.sk_company, dcc.sk_company) AS sk_company,
         dl.sk_college,
         o.offer_id, o.offer_line_id, o.offer_date, o.expected_join_date, o.student_id, o.company_id, o.college_id,
         o.role_title, o.offer_level, o.ctc_lpa, o.monthly_stipend, o.job_city, o.hiring_mode, o.offer_status,
         o.is_joined, o.updated_at, o.is_accepted, o.load_ts, o.batch_id
  FROM clean_offers_t o
  LEFT JOIN dim_student_t ds ON ds.student_id = o.student_id
       AND CAST(ds.eff_start_ts AS DATE) <= o.offer_date AND o.offer_date < CAST(ds.eff_end_ts AS DATE)
  LEFT JOIN dim_student_t dsc ON dsc.student_id = o.student_id AND dsc.is_current
  LEFT JOIN dim_company_t dc ON dc.company_id = o.company_id
       AND CAST(dc.eff_start_ts AS DATE) <= o.offer_date AND o.offer_date < CAST(dc.eff_end_ts AS DATE)
  LEFT JOIN dim_company_t dcc ON dcc.company_id = o.company_id AND dcc.is_current
  LEFT JOIN dim_college_t dl ON dl.college_id = o.college_id
),
explorer_t AS (
  SELECT f.offer_id, f.offer_line_id, f.offer_date, f.expected_join_date,
         d.year AS offer_year, d.quarter AS offer_quarter, d.month AS offer_month, d.month_name AS offer_month_name,
         f.student_id, s.gender AS student_gender, s.program, s.branch, s.grad_year, s.cgpa, s.cgpa_band,
         s.city AS student_city, s.state AS student_state, s.segment AS student_segment,
         f.college_id, l.college_name, l.tier AS college_tier, l.category AS college_category,
         l.ownership AS college_ownership, l.city AS college_city, l.state AS college_state,
         f.company_id, c.company_name, c.industry, c.size_band, c.hiring_city AS company_hiring_city,
         f.role_title, f.offer_level, f.ctc_lpa, f.monthly_stipend, f.job_city, f.hiring_mode, f.offer_status,
         f.is_joined, f.is_accepted
  FROM fact_t f
  JOIN dim_student_t s ON s.sk_student = f.sk_student
  JOIN dim_company_t c ON c.sk_company = f.sk_company
  JOIN dim_college_t l ON l.sk_college = f.sk_college
  JOIN dim_date_t d ON d.sk_date = f.sk_offer_date
),
performance_t AS (
  SELECT l.college_id, l.college_name, l.tier AS college_tier, l.category AS college_category,
         l.ownership AS college_ownership, l.city AS college_city, l.state AS college_state,
         s.program, s.branch, s.grad_year,
         count(*) AS total_offers, count(DISTINCT f.student_id) AS student_count,
         count(*) FILTER (WHERE f.is_accepted = 1) AS accepted_offers,
         count(*) FILTER (WHERE f.is_joined = 1) AS joined_offers,
         CAST(((count(*) FILTER (WHERE f.is_joined = 1)) * 20000 + count(DISTINCT f.student_id)) // (2 * count(DISTINCT f.student_id)) AS DECIMAL(38,0)) * 0.01 AS placement_rate_pct,
         CAST(sign(sum(CAST(f.ctc_lpa * 100 AS BIGINT))) * ((abs(sum(CAST(f.ctc_lpa * 100 AS BIGINT))) * 2 + count(f.ctc_lpa)) // (2 * count(f.ctc_lpa))) AS DECIMAL(38,0)) * 0.01 AS avg_ctc,
         CAST(floor(quantile_cont(CAST(f.ctc_lpa * 100 AS BIGINT), 0.5) + 0.5) AS DECIMAL(38,0)) * 0.01 AS median_ctc,
         min(f.ctc_lpa) AS min_ctc, max(f.ctc_lpa) AS max_ctc
  FROM fact_t f
  JOIN dim_college_t l ON l.sk_college = f.sk_college
  JOIN dim_student_t s ON s.sk_student = f.sk_student
  GROUP BY ALL
),
insights_t AS (
  SELECT c.company_id, c.company_name, c.industry, c.size_band, c.hiring_city AS company_hiring_city,
         c.hiring_state AS company_hiring_state, f.role_title, f.offer_level, f.hiring_mode,
         count(*) AS total_offers,
         count(*) FILTER (WHERE f.is_accepted = 1) AS accepted_offers,
         count(*) FILTER (WHERE f.is_joined = 1) AS joined_offers,
         CAST(((count(*) FILTER (WHERE f.is_accepted = 1)) * 20000 + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) * 0.01 AS acceptance_rate_pct,
         CASE WHEN count(*) FILTER (WHERE f.is_accepted = 1) > 0 THEN
           CAST(((count(*) FILTER (WHERE f.is_joined = 1)) * 20000 + count(*) FILTER (WHERE f.is_accepted = 1)) // (2 * count(*) FILTER (WHERE f.is_accepted = 1)) AS DECIMAL(38,0)) * 0.01 END AS join_conversion_rate_pct,
         CAST(sign(sum(CAST(f.ctc_lpa * 100 AS BIGINT))) * ((abs(sum(CAST(f.ctc_lpa * 100 AS BIGINT))) * 2 + count(f.ctc_lpa)) // (2 * count(f.ctc_lpa))) AS DECIMAL(38,0)) * 0.01 AS avg_ctc,
         CAST(floor(quantile_cont(CAST(f.ctc_lpa * 100 AS BIGINT), 0.5) + 0.5) AS DECIMAL(38,0)) * 0.01 AS median_ctc,
         CASE WHEN count(f.monthly_stipend) > 0 THEN
           CAST(sign(sum(CAST(f.monthly_stipend * 100 AS BIGINT))) * ((abs(sum(CAST(f.monthly_stipend * 100 AS BIGINT))) * 2 + count(f.monthly_stipend)) // (2 * count(f.monthly_stipend))) AS DECIMAL(38,0)) * 0.01 END AS avg_monthly_stipend
  FROM fact_t f
  JOIN dim_company_t c ON c.sk_company = f.sk_company
  GROUP BY ALL
),
-- Landed lines split into cleaned positional cells.
landed_cells AS (
  SELECT file_name, line_no - 1 AS row_number, entity,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: NULLIF(NULLIF(NULLIF(trim(
             CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                  THEN replace(substring(f, 2, length(f) - 2), '""', '"') ELSE f END, ' ' || chr(9)), ''), 'NULL'), 'null')) AS cells
  FROM landed_lines
  WHERE line_no > 1 AND line <> ''
),
landed_offers AS (
  SELECT file_name, row_number, cells[1] AS offer_id, cells[2] AS offer_line_id, cells[3] AS offer_date,
         cells[4] AS expected_join_date, cells[5] AS student_id, cells[6] AS company_id, cells[7] AS college_id,
         cells[8] AS role_title, cells[9] AS offer_level, cells[10] AS ctc_lpa, cells[11] AS monthly_stipend,
         cells[12] AS job_city, cells[13] AS hiring_mode, cells[14] AS offer_status, cells[15] AS is_joined,
         cells[16] AS updated_at
  FROM landed_cells WHERE entity = 'offers'
),
landed_offers_loaded AS (
  SELECT offer_id,
    CASE WHEN regexp_full_match(offer_line_id, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(offer_line_id AS DECIMAL(38,0)) END AS offer_line_id,
    offer_date, expected_join_date, student_id, company_id, college_id, role_title, offer_level,
    CASE WHEN regexp_full_match(ctc_lpa, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND abs(TRY_CAST(ctc_lpa AS DOUBLE)) < 'inf'::DOUBLE THEN TRY_CAST(ctc_lpa AS DOUBLE) END AS ctc_lpa,
    CASE WHEN regexp_full_match(monthly_stipend, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND abs(TRY_CAST(monthly_stipend AS DOUBLE)) < 'inf'::DOUBLE THEN TRY_CAST(monthly_stipend AS DOUBLE) END AS monthly_stipend,
    job_city, hiring_mode, offer_status,
    CASE WHEN regexp_full_match(is_joined, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(is_joined AS DECIMAL(38,0)) END AS is_joined,
    updated_at, file_name, row_number, split_part(file_name, '/', 2) AS batch_id
  FROM landed_offers
  WHERE coalesce(length(offer_id) <= 100, true) AND coalesce(length(offer_date) <= 50, true)
    AND coalesce(length(expected_join_date) <= 50, true) AND coalesce(length(student_id) <= 100, true)
    AND coalesce(length(company_id) <= 100, true) AND coalesce(length(college_id) <= 100, true)
    AND coalesce(length(role_title) <= 150, true) AND coalesce(length(offer_level) <= 50, true)
    AND coalesce(length(job_city) <= 100, true) AND coalesce(length(hiring_mode) <= 50, true)
    AND coalesce(length(offer_status) <= 50, true) AND coalesce(length(updated_at) <= 100, true)
)
