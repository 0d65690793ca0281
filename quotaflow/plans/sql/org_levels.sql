-- Top six management levels per roster employee; levels below the employee repeat the employee.
WITH RECURSIVE up(employee_id, cur, path) AS (
    SELECT employee_id, employee_id, [employee_id] FROM org_roster
    UNION ALL
    SELECT up.employee_id, r.manager_id, list_prepend(r.manager_id, up.path)
    FROM up
    JOIN org_roster r ON r.employee_id = up.cur
    JOIN org_roster m ON m.employee_id = r.manager_id
),
full_path AS (
    SELECT employee_id, arg_max(path, len(path)) AS path FROM up GROUP BY employee_id
),
lv AS (
    SELECT employee_id,
        CASE WHEN len(path) >= 1 THEN path[1] ELSE employee_id END AS l1,
        CASE WHEN len(path) >= 2 THEN path[2] ELSE employee_id END AS l2,
        CASE WHEN len(path) >= 3 THEN path[3] ELSE employee_id END AS l3,
        CASE WHEN len(path) >= 4 THEN path[4] ELSE employee_id END AS l4,
        CASE WHEN len(path) >= 5 THEN path[5] ELSE employee_id END AS l5,
        CASE WHEN len(path) >= 6 THEN path[6] ELSE employee_id END AS l6
    FROM full_path
)
SELECT lv.employee_id,
       lv.l1 AS level1_id, n1.name AS level1_name,
       lv.l2 AS level2_id, n2.name AS level2_name,
       lv.l3 AS level3_id, n3.name AS level3_name,
       lv.l4 AS level4_id, n4.name AS level4_name,
       lv.l5 AS level5_id, n5.name AS level5_name,
       lv.l6 AS level6_id, n6.name AS level6_name
FROM lv
LEFT JOIN org_roster n1 ON n1.employee_id = lv.l1
LEFT JOIN org_roster n2 ON n2.employee_id = lv.l2
LEFT JOIN org_roster n3 ON n3.employee_id = lv.l3
LEFT JOIN org_roster n4 ON n4.employee_id = lv.l4
LEFT JOIN org_roster n5 ON n5.employee_id = lv.l5
LEFT JOIN org_roster n6 ON n6.employee_id = lv.l6
