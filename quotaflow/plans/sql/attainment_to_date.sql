-- Year-to-date and fourth-quarter M1 attainment for fiscal year 2024.
WITH p AS (
  SELECT employee_id, m1_fy24_q1_actual + m1_fy24_q2_actual + m1_fy24_q3_actual + m1_fy24_q4_actual AS done,
         m1_fy24_quota AS goal, m1_fy24_q4_quota AS q, m1_fy24_q4_actual AS a
  FROM performance
)
SELECT employee_id, CAST(done AS DECIMAL(20,2)) AS year_actual,
       CASE WHEN goal <> 0 THEN CAST(done AS DOUBLE) / CAST(goal AS DOUBLE) END AS year_attainment,
       q AS quarter_quota, a AS quarter_actual,
       CASE WHEN q <> 0 THEN CAST(a AS DOUBLE) / CAST(q AS DOUBLE) WHEN q = 0 AND a = 0 THEN 0.0 WHEN q = 0 AND a > 0 THEN 1.0 END AS quarter_attainment
FROM p
