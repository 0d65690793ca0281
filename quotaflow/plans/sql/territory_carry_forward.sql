-- Latest fiscal year's valid nodes copied to the next year with zero quota.
WITH valid AS (
  SELECT *, CASE lower(trim(level)) WHEN 'hierarchy' THEN 'Hierarchy' WHEN 'theater' THEN 'Theater'
              WHEN 'area' THEN 'Area' WHEN 'super-region' THEN 'Area' WHEN 'region' THEN 'Region'
              WHEN 'district' THEN 'District' WHEN 'territory' THEN 'Territory' END AS lvl,
         CASE WHEN regexp_matches(time_label, 'FY[0-9]{2}') THEN 2000 + CAST(regexp_extract(time_label, 'FY([0-9]{2})', 1) AS INTEGER) END AS fy
  FROM territory_export WHERE trim(territory_id) <> ''
), v AS (SELECT *, CASE lvl WHEN 'Hierarchy' THEN 1 WHEN 'Theater' THEN 2 WHEN 'Area' THEN 3 WHEN 'Region' THEN 4
                   WHEN 'District' THEN 5 WHEN 'Territory' THEN 6 END AS lvl_no FROM valid WHERE lvl IS NOT NULL), y AS (SELECT max(fy) AS y FROM v WHERE fy IS NOT NULL),
last AS (SELECT territory_id, arg_max(lvl, ordinal) AS level, max(fy) AS fy FROM v, y WHERE v.fy = y.y GROUP BY territory_id)
SELECT territory_id, level, fy + 1 AS fiscal_year, q AS fiscal_quarter, CAST(0 AS DECIMAL(20,2)) AS m1_quota
FROM last, (VALUES (1), (2), (3), (4)) t(q)
