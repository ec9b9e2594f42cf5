SELECT college_name, joined, students,
       round_even(100.0 * joined / CASE WHEN students = 0 THEN 1 ELSE students END, 1) AS rate
FROM (SELECT college_name, sum(joined_offers) AS joined, sum(student_count) AS students
      FROM performance_t WHERE college_name IS NOT NULL GROUP BY college_name)
ORDER BY rate
