-- Rows of the territory export whose quotas are plain amounts, typed and stamped.
SELECT ordinal, territory_id, time_label, level, description, segment, role_type,
  CAST(nullif(trim(m1_quota), '') AS DECIMAL(20,2)) AS m1_quota,
  CAST(nullif(trim(overlay_quota), '') AS DECIMAL(20,2)) AS overlay_quota,
  CAST(nullif(trim(partner_quota), '') AS DECIMAL(20,2)) AS partner_quota,
  DATE '2023-12-15' AS report_date
FROM territory_export
WHERE regexp_matches(coalesce(trim(m1_quota), ''), '^(-?[0-9]{1,18}(\.[0-9]{1,2})?)?$')
  AND regexp_matches(coalesce(trim(overlay_quota), ''), '^(-?[0-9]{1,18}(\.[0-9]{1,2})?)?$')
  AND regexp_matches(coalesce(trim(partner_quota), ''), '^(-?[0-9]{1,18}(\.[0-9]{1,2})?)?$')
