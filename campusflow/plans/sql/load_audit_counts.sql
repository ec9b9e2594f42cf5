SELECT m.file_name, m.batch_id, m.entity, m.declared_rows, coalesce(c.row_count, 0) AS row_count,
       CASE WHEN coalesce(c.row_count, 0) = m.declared_rows THEN 'SUCCESS' ELSE 'PARTIAL' END AS status
FROM file_manifest m
LEFT JOIN (
  SELECT 'students' AS entity, file_name, count(*) AS row_count FROM l_students GROUP BY file_name
  UNION ALL SELECT 'colleges', file_name, count(*) FROM l_colleges GROUP BY file_name
  UNION ALL SELECT 'companies', file_name, count(*) FROM l_companies GROUP BY file_name
  UNION ALL SELECT 'offers', file_name, count(*) FROM l_offers GROUP BY file_name
) c ON c.entity = m.entity AND c.file_name = m.file_name
