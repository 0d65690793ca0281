-- Root-to-self management path per roster employee, walking up while the manager is on the roster.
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
)
SELECT employee_id, path, CAST(len(path) AS INTEGER) AS level,
       employee_id IN (SELECT manager_id FROM org_roster WHERE manager_id IS NOT NULL) AS is_manager
FROM full_path
