-- Temp-coverage owners per deal in order of first appearance.
WITH t AS (
  SELECT deal_id, owner_id, min(created_at) AS first_at,
         arg_min(split_id, (created_at, split_id)) AS first_split
  FROM splits
  WHERE lower(trim(split_type)) = 'temp coverage' AND NOT coalesce(deleted, false) AND owner_id IS NOT NULL
  GROUP BY deal_id, owner_id
)
SELECT deal_id, string_agg(owner_id, ';' ORDER BY first_at, first_split) AS owner_ids,
       CAST(count(*) AS INTEGER) AS owner_count
FROM t GROUP BY deal_id
