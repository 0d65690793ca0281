-- One surviving row per node and time label.
SELECT territory_id, time_label,
  CASE WHEN regexp_matches(time_label, 'FY[0-9]{2}') THEN 2000 + CAST(regexp_extract(time_label, 'FY([0-9]{2})', 1) AS INTEGER) END AS fiscal_year,
  ordinal,
  CASE WHEN lower(trim(level)) = 'super-region' THEN 'Area' ELSE trim(level) END AS level,
  description, segment, role_type, m1_quota, overlay_quota, partner_quota
FROM territory_export
WHERE trim(territory_id) <> ''
QUALIFY row_number() OVER (PARTITION BY territory_id, time_label ORDER BY ordinal DESC) = 1
