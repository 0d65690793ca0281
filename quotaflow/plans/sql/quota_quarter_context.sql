-- Quarter quota with half-year and annual quota per node, year and measure.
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
), longq AS (
  SELECT territory_id, fy, period, ordinal, 'M1' AS measure, m1 AS q FROM surv WHERE fy IS NOT NULL
  UNION ALL SELECT territory_id, fy, period, ordinal, 'OVERLAY', ov FROM surv WHERE fy IS NOT NULL
  UNION ALL SELECT territory_id, fy, period, ordinal, 'PARTNER', pa FROM surv WHERE fy IS NOT NULL
), w AS (
  SELECT territory_id, fy, measure,
    arg_max(q, ordinal) FILTER (WHERE period = 'Q1') AS q1, arg_max(q, ordinal) FILTER (WHERE period = 'Q2') AS q2,
    arg_max(q, ordinal) FILTER (WHERE period = 'Q3') AS q3, arg_max(q, ordinal) FILTER (WHERE period = 'Q4') AS q4,
    arg_max(q, ordinal) FILTER (WHERE period = 'FY') AS fyq
  FROM longq GROUP BY ALL
), r AS (
  SELECT territory_id, fy, 1 AS qn, measure, q1 AS qq, q1 + q2 AS hq, fyq FROM w
  UNION ALL SELECT territory_id, fy, 2, measure, q2, q1 + q2, fyq FROM w
  UNION ALL SELECT territory_id, fy, 3, measure, q3, q3 + q4, fyq FROM w
  UNION ALL SELECT territory_id, fy, 4, measure, q4, q3 + q4, fyq FROM w
)
SELECT territory_id, fy AS fiscal_year, qn AS fiscal_quarter, measure,
  CAST(qq AS DECIMAL(20,2)) AS quarter_quota, CAST(hq AS DECIMAL(20,2)) AS half_quota, CAST(fyq AS DECIMAL(20,2)) AS annual_quota
FROM r WHERE qq IS NOT NULL
