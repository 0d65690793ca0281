-- Kind, year text and half of each distinct time label.
WITH l AS (SELECT DISTINCT time_label FROM territory_export WHERE time_label IS NOT NULL),
p AS (SELECT time_label,
  CASE WHEN regexp_matches(trim(time_label), '^Q[1-4] FY[0-9]{2}$') THEN 'Q' || substr(trim(time_label), 2, 1)
       WHEN regexp_matches(trim(time_label), '^FY[0-9]{2}$') THEN 'FY' ELSE 'FM' END AS period,
  right(trim(time_label), 4) AS year_text FROM l)
SELECT *, CASE WHEN period IN ('Q1', 'Q2') THEN '1H' WHEN period IN ('Q3', 'Q4') THEN '2H' END AS half FROM p
