-- Keys occurring more than once in the raw feeds.
WITH k AS (
  SELECT 'splits' AS table_name, CAST(split_id AS VARCHAR) AS key_value, count(*) AS occurrences, count(DISTINCT s) AS distinct_rows FROM splits s WHERE split_id IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'deal_history', CAST(version_id AS VARCHAR), count(*), count(DISTINCT h) FROM deal_history h WHERE version_id IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'tool_usage', CAST(event_id AS VARCHAR), count(*), count(DISTINCT u) FROM tool_usage u WHERE event_id IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'exams', CAST(event_id AS VARCHAR), count(*), count(DISTINCT e) FROM exams e WHERE event_id IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'territory_export', territory_id || '|' || time_label, count(*), count(DISTINCT t) FROM territory_export t WHERE territory_id || '|' || time_label IS NOT NULL GROUP BY 2
)
SELECT * FROM k WHERE occurrences > 1
