-- Each valid node per fiscal year with its ancestors' names at the six levels.
WITH valid AS (
  SELECT *, CASE lower(trim(level)) WHEN 'hierarchy' THEN 'Hierarchy' WHEN 'theater' THEN 'Theater'
              WHEN 'area' THEN 'Area' WHEN 'super-region' THEN 'Area' WHEN 'region' THEN 'Region'
              WHEN 'district' THEN 'District' WHEN 'territory' THEN 'Territory' END AS lvl,
         CASE WHEN regexp_matches(time_label, 'FY[0-9]{2}') THEN 2000 + CAST(regexp_extract(time_label, 'FY([0-9]{2})', 1) AS INTEGER) END AS fy
  FROM territory_export WHERE trim(territory_id) <> ''
), v AS (SELECT *, CASE lvl WHEN 'Hierarchy' THEN 1 WHEN 'Theater' THEN 2 WHEN 'Area' THEN 3 WHEN 'Region' THEN 4
                   WHEN 'District' THEN 5 WHEN 'Territory' THEN 6 END AS lvl_no FROM valid WHERE lvl IS NOT NULL), nodes AS (
  SELECT territory_id, fy, lvl, lvl_no, description FROM v WHERE fy IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY territory_id, fy ORDER BY ordinal DESC) = 1
)
SELECT n.territory_id, n.fy AS fiscal_year, n.lvl AS level,
  CASE WHEN n.lvl_no = 1 THEN n.description WHEN n.lvl_no > 1 THEN a1.description END AS hierarchy_name,
  CASE WHEN n.lvl_no = 2 THEN n.description WHEN n.lvl_no > 2 THEN a2.description END AS theater_name,
  CASE WHEN n.lvl_no = 3 THEN n.description WHEN n.lvl_no > 3 THEN a3.description END AS area_name,
  CASE WHEN n.lvl_no = 4 THEN n.description WHEN n.lvl_no > 4 THEN a4.description END AS region_name,
  CASE WHEN n.lvl_no = 5 THEN n.description WHEN n.lvl_no > 5 THEN a5.description END AS district_name,
  CASE WHEN n.lvl_no = 6 THEN n.description END AS territory_name
FROM nodes n
LEFT JOIN nodes a1 ON a1.territory_id = left(n.territory_id, 2) AND a1.fy = n.fy
LEFT JOIN nodes a2 ON a2.territory_id = left(n.territory_id, 6) AND a2.fy = n.fy
LEFT JOIN nodes a3 ON a3.territory_id = left(n.territory_id, 10) AND a3.fy = n.fy
LEFT JOIN nodes a4 ON a4.territory_id = left(n.territory_id, 14) AND a4.fy = n.fy
LEFT JOIN nodes a5 ON a5.territory_id = left(n.territory_id, 18) AND a5.fy = n.fy
