-- Every manager on an employee's root-to-self path paired with the employee, self included.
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
pos AS (
    SELECT employee_id, path, unnest(generate_series(1, len(path))) AS i FROM full_path
)
SELECT path[i] AS manager_id, employee_id, CAST(i AS INTEGER) AS manager_level,
       CAST(len(path) - i AS INTEGER) AS depth
FROM pos
