-- Use cases mapped to groups, de-duplicated, sorted and rejoined.
WITH items AS (
  SELECT deal_id, trim(u) AS item FROM deals, unnest(string_split(use_cases, ';')) AS t(u)
  WHERE use_cases IS NOT NULL
), mapped AS (
  SELECT DISTINCT deal_id,
    CASE lower(item) WHEN 'backup' THEN 'Data Protection' WHEN 'analytics' THEN 'Analytics'
      WHEN 'ai training' THEN 'Analytics' WHEN 'database' THEN 'Database'
      WHEN 'virtualization' THEN 'Infrastructure' WHEN 'containers' THEN 'Infrastructure'
      WHEN 'file services' THEN 'Infrastructure' ELSE 'Other' END AS grp
  FROM items WHERE item <> ''
)
SELECT deal_id, string_agg(grp, ';' ORDER BY grp) AS use_case_groups, CAST(count(*) AS INTEGER) AS group_count
FROM mapped GROUP BY deal_id
