-- Stage number, outcome and open band of every deal.
WITH s AS (SELECT deal_id, CASE WHEN regexp_matches(substr(trim(stage), 7, 1), '^[0-9]$') THEN CAST(substr(trim(stage), 7, 1) AS INTEGER) END AS stage_number,
           CASE WHEN lower(trim(stage)) LIKE '%closed/won' OR lower(trim(stage)) LIKE '%credit' THEN 'Won'
                WHEN lower(trim(stage)) LIKE '%closed/lost' OR lower(trim(stage)) LIKE '%disqualified'
                  OR lower(trim(stage)) LIKE '%no decision' OR lower(trim(stage)) LIKE '%low capacity' THEN 'Lost'
                WHEN regexp_matches(substr(trim(stage), 7, 1), '^[0-7]$') THEN 'Open' END AS stage_outcome FROM deals)
SELECT deal_id, stage_number, stage_outcome AS outcome,
       CASE WHEN stage_outcome = 'Open' AND stage_number BETWEEN 0 AND 3 THEN 'Early'
            WHEN stage_outcome = 'Open' AND stage_number BETWEEN 4 AND 5 THEN 'Advanced'
            WHEN stage_outcome = 'Open' AND stage_number BETWEEN 6 AND 7 THEN 'Commit' END AS band
FROM s
