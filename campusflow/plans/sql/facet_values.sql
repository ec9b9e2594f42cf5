SELECT facet, value FROM (
  SELECT 'college_name' AS facet, CAST(college_name AS VARCHAR) AS value FROM explorer_t WHERE college_name IS NOT NULL
  UNION
  SELECT 'college_tier' AS facet, CAST(college_tier AS VARCHAR) AS value FROM explorer_t WHERE college_tier IS NOT NULL
  UNION
  SELECT 'company_name' AS facet, CAST(company_name AS VARCHAR) AS value FROM explorer_t WHERE company_name IS NOT NULL
  UNION
  SELECT 'industry' AS facet, CAST(industry AS VARCHAR) AS value FROM explorer_t WHERE industry IS NOT NULL
  UNION
  SELECT 'program' AS facet, CAST(program AS VARCHAR) AS value FROM explorer_t WHERE program IS NOT NULL
  UNION
  SELECT 'branch' AS facet, CAST(branch AS VARCHAR) AS value FROM explorer_t WHERE branch IS NOT NULL
  UNION
  SELECT 'offer_status' AS facet, CAST(offer_status AS VARCHAR) AS value FROM explorer_t WHERE offer_status IS NOT NULL
  UNION
  SELECT 'job_city' AS facet, CAST(job_city AS VARCHAR) AS value FROM explorer_t WHERE job_city IS NOT NULL
) ORDER BY facet, value
