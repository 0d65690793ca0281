-- Node quarters with each ancestor's stated M1 quota.
WITH valid AS (
  SELECT *, CASE lower(trim(level)) WHEN 'hierarchy' THEN 'Hierarchy' WHEN 'theater' THEN 'Theater'
              WHEN 'area' THEN 'Area' WHEN 'super-region' THEN 'Area' WHEN 'region' THEN 'Region'
              WHEN 'district' THEN 'District' WHEN 'territory' THEN 'Territory' END AS lvl,
         CASE WHEN regexp_matches(time_label, 'FY[0-9]{2}') THEN 2000 + CAST(regexp_extract(time_label, 'FY([0-9]{2})', 1) AS INTEGER) END AS fy
  FROM territory_export WHERE trim(territory_id) <> ''
), v AS (SELECT *, CASE lvl WHEN 'Hierarchy' THEN 1 WHEN 'Theater' THEN 2 WHEN 'Area' THEN 3 WHEN 'Region' THEN 4
                   WHEN 'District' THEN 5 WHEN 'Territory' THEN 6 END AS lvl_no FROM valid WHERE lvl IS NOT NULL), surv AS (
  SELECT territory_id, time_label, fy, lvl, lvl_no, ordinal,
    CASE WHEN regexp_matches(trim(time_label), '^Q[1-4] FY[0-9]{2}$') THEN 'Q' || substr(trim(time_label), 2, 1)
         WHEN regexp_matches(trim(time_label), '^FY[0-9]{2}$') THEN 'FY' ELSE 'FM' END AS period,
    CASE WHEN regexp_matches(regexp_replace(trim(m1_quota), '[$,]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
         THEN CAST(regexp_replace(trim(m1_quota), '[$,]', '', 'g') AS DECIMAL(20,2)) END AS m1,
    CASE WHEN regexp_matches(regexp_replace(trim(overlay_quota), '[$,]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
         THEN CAST(regexp_replace(trim(overlay_quota), '[$,]', '', 'g') AS DECIMAL(20,2)) END AS ov,
    CASE WHEN regexp_matches(regexp_replace(trim(partner_quota), '[$,]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
         THEN CAST(regexp_replace(trim(partner_quota), '[$,]', '', 'g') AS DECIMAL(20,2)) END AS pa
  FROM v
  QUALIFY row_number() OVER (PARTITION BY territory_id, time_label ORDER BY ordinal DESC) = 1
), q AS (
  SELECT territory_id, fy, CAST(substr(period, 2, 1) AS INTEGER) AS qn, lvl_no, m1 FROM surv
  WHERE period IN ('Q1', 'Q2', 'Q3', 'Q4') AND fy IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY territory_id, fy, period ORDER BY ordinal DESC) = 1
)
SELECT n.territory_id, n.fy AS fiscal_year, n.qn AS fiscal_quarter, CAST(n.m1 AS DECIMAL(20,2)) AS own_quota,
  CAST(CASE WHEN n.lvl_no > 2 THEN a2.m1 END AS DECIMAL(20,2)) AS theater_quota,
  CAST(CASE WHEN n.lvl_no > 3 THEN a3.m1 END AS DECIMAL(20,2)) AS area_quota,
  CAST(CASE WHEN n.lvl_no > 4 THEN a4.m1 END AS DECIMAL(20,2)) AS region_quota,
  CAST(CASE WHEN n.lvl_no > 5 THEN a5.m1 END AS DECIMAL(20,2)) AS district_quota
FROM q n
LEFT JOIN q a2 ON a2.territory_id = left(n.territory_id, 6) AND a2.fy = n.fy AND a2.qn = n.qn
LEFT JOIN q a3 ON a3.territory_id = left(n.territory_id, 10) AND a3.fy = n.fy AND a3.qn = n.qn
LEFT JOIN q a4 ON a4.territory_id = left(n.territory_id, 14) AND a4.fy = n.fy AND a4.qn = n.qn
LEFT JOIN q a5 ON a5.territory_id = left(n.territory_id, 18) AND a5.fy = n.fy AND a5.qn = n.qn
