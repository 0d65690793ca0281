-- Longest value (characters, trailing spaces counted) and NULL count per text column of each raw table.
SELECT 'deals' AS table_name, 'deal_id' AS column_name, CAST(coalesce(max(length(deal_id)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(deal_id) AS BIGINT) AS null_count FROM deals
UNION ALL
SELECT 'deals' AS table_name, 'name' AS column_name, CAST(coalesce(max(length(name)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(name) AS BIGINT) AS null_count FROM deals
UNION ALL
SELECT 'deals' AS table_name, 'record_type' AS column_name, CAST(coalesce(max(length(record_type)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(record_type) AS BIGINT) AS null_count FROM deals
UNION ALL
SELECT 'deals' AS table_name, 'transaction_type' AS column_name, CAST(coalesce(max(length(transaction_type)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(transaction_type) AS BIGINT) AS null_count FROM deals
UNION ALL
SELECT 'deals' AS table_name, 'account_id' AS column_name, CAST(coalesce(max(length(account_id)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(account_id) AS BIGINT) AS null_count FROM deals
UNION ALL
SELECT 'deals' AS table_name, 'owner_id' AS column_name, CAST(coalesce(max(length(owner_id)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(owner_id) AS BIGINT) AS null_count FROM deals
UNION ALL
SELECT 'deals' AS table_name, 'se_owner_id' AS column_name, CAST(coalesce(max(length(se_owner_id)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(se_owner_id) AS BIGINT) AS null_count FROM deals
UNION ALL
SELECT 'deals' AS table_name, 'stage' AS column_name, CAST(coalesce(max(length(stage)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(stage) AS BIGINT) AS null_count FROM deals
UNION ALL
SELECT 'deals' AS table_name, 'stage_before_close' AS column_name, CAST(coalesce(max(length(stage_before_close)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(stage_before_close) AS BIGINT) AS null_count FROM deals
UNION ALL
SELECT 'deals' AS table_name, 'forecast_category' AS column_name, CAST(coalesce(max(length(forecast_category)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(forecast_category) AS BIGINT) AS null_count FROM deals
UNION ALL
SELECT 'deals' AS table_name, 'currency' AS column_name, CAST(coalesce(max(length(currency)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(currency) AS BIGINT) AS null_count FROM deals
UNION ALL
SELECT 'deals' AS table_name, 'territory_id' AS column_name, CAST(coalesce(max(length(territory_id)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(territory_id) AS BIGINT) AS null_count FROM deals
UNION ALL
SELECT 'deals' AS table_name, 'theater' AS column_name, CAST(coalesce(max(length(theater)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(theater) AS BIGINT) AS null_count FROM deals
UNION ALL
SELECT 'deals' AS table_name, 'division' AS column_name, CAST(coalesce(max(length(division)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(division) AS BIGINT) AS null_count FROM deals
UNION ALL
SELECT 'deals' AS table_name, 'sub_division' AS column_name, CAST(coalesce(max(length(sub_division)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(sub_division) AS BIGINT) AS null_count FROM deals
UNION ALL
SELECT 'deals' AS table_name, 'partner_id' AS column_name, CAST(coalesce(max(length(partner_id)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(partner_id) AS BIGINT) AS null_count FROM deals
UNION ALL
SELECT 'deals' AS table_name, 'distributor_id' AS column_name, CAST(coalesce(max(length(distributor_id)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(distributor_id) AS BIGINT) AS null_count FROM deals
UNION ALL
SELECT 'deals' AS table_name, 'partner_sourced' AS column_name, CAST(coalesce(max(length(partner_sourced)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(partner_sourced) AS BIGINT) AS null_count FROM deals
UNION ALL
SELECT 'deals' AS table_name, 'technical_win_state' AS column_name, CAST(coalesce(max(length(technical_win_state)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(technical_win_state) AS BIGINT) AS null_count FROM deals
UNION ALL
SELECT 'deals' AS table_name, 'partner_engagement' AS column_name, CAST(coalesce(max(length(partner_engagement)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(partner_engagement) AS BIGINT) AS null_count FROM deals
UNION ALL
SELECT 'deals' AS table_name, 'competitor' AS column_name, CAST(coalesce(max(length(competitor)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(competitor) AS BIGINT) AS null_count FROM deals
UNION ALL
SELECT 'deals' AS table_name, 'use_cases' AS column_name, CAST(coalesce(max(length(use_cases)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(use_cases) AS BIGINT) AS null_count FROM deals
UNION ALL
SELECT 'splits' AS table_name, 'split_id' AS column_name, CAST(coalesce(max(length(split_id)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(split_id) AS BIGINT) AS null_count FROM splits
UNION ALL
SELECT 'splits' AS table_name, 'deal_id' AS column_name, CAST(coalesce(max(length(deal_id)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(deal_id) AS BIGINT) AS null_count FROM splits
UNION ALL
SELECT 'splits' AS table_name, 'split_type' AS column_name, CAST(coalesce(max(length(split_type)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(split_type) AS BIGINT) AS null_count FROM splits
UNION ALL
SELECT 'splits' AS table_name, 'owner_id' AS column_name, CAST(coalesce(max(length(owner_id)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(owner_id) AS BIGINT) AS null_count FROM splits
UNION ALL
SELECT 'splits' AS table_name, 'territory_id' AS column_name, CAST(coalesce(max(length(territory_id)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(territory_id) AS BIGINT) AS null_count FROM splits
UNION ALL
SELECT 'splits' AS table_name, 'override_territory_id' AS column_name, CAST(coalesce(max(length(override_territory_id)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(override_territory_id) AS BIGINT) AS null_count FROM splits
UNION ALL
SELECT 'deal_history' AS table_name, 'deal_id' AS column_name, CAST(coalesce(max(length(deal_id)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(deal_id) AS BIGINT) AS null_count FROM deal_history
UNION ALL
SELECT 'deal_history' AS table_name, 'stage' AS column_name, CAST(coalesce(max(length(stage)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(stage) AS BIGINT) AS null_count FROM deal_history
UNION ALL
SELECT 'deal_history' AS table_name, 'forecast_category' AS column_name, CAST(coalesce(max(length(forecast_category)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(forecast_category) AS BIGINT) AS null_count FROM deal_history
UNION ALL
SELECT 'deal_history' AS table_name, 'currency' AS column_name, CAST(coalesce(max(length(currency)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(currency) AS BIGINT) AS null_count FROM deal_history
UNION ALL
SELECT 'deal_lines' AS table_name, 'line_id' AS column_name, CAST(coalesce(max(length(line_id)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(line_id) AS BIGINT) AS null_count FROM deal_lines
UNION ALL
SELECT 'deal_lines' AS table_name, 'deal_id' AS column_name, CAST(coalesce(max(length(deal_id)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(deal_id) AS BIGINT) AS null_count FROM deal_lines
UNION ALL
SELECT 'deal_lines' AS table_name, 'product_id' AS column_name, CAST(coalesce(max(length(product_id)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(product_id) AS BIGINT) AS null_count FROM deal_lines
UNION ALL
SELECT 'employee_plan' AS table_name, 'employee_id' AS column_name, CAST(coalesce(max(length(employee_id)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(employee_id) AS BIGINT) AS null_count FROM employee_plan
UNION ALL
SELECT 'employee_plan' AS table_name, 'name' AS column_name, CAST(coalesce(max(length(name)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(name) AS BIGINT) AS null_count FROM employee_plan
UNION ALL
SELECT 'employee_plan' AS table_name, 'email' AS column_name, CAST(coalesce(max(length(email)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(email) AS BIGINT) AS null_count FROM employee_plan
UNION ALL
SELECT 'employee_plan' AS table_name, 'user_id' AS column_name, CAST(coalesce(max(length(user_id)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(user_id) AS BIGINT) AS null_count FROM employee_plan
UNION ALL
SELECT 'employee_plan' AS table_name, 'manager_id' AS column_name, CAST(coalesce(max(length(manager_id)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(manager_id) AS BIGINT) AS null_count FROM employee_plan
UNION ALL
SELECT 'employee_plan' AS table_name, 'sales_group' AS column_name, CAST(coalesce(max(length(sales_group)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(sales_group) AS BIGINT) AS null_count FROM employee_plan
UNION ALL
SELECT 'employee_plan' AS table_name, 'plan_name' AS column_name, CAST(coalesce(max(length(plan_name)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(plan_name) AS BIGINT) AS null_count FROM employee_plan
UNION ALL
SELECT 'employee_plan' AS table_name, 'termination_date' AS column_name, CAST(coalesce(max(length(termination_date)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(termination_date) AS BIGINT) AS null_count FROM employee_plan
UNION ALL
SELECT 'employee_plan' AS table_name, 'm1_territory_ids' AS column_name, CAST(coalesce(max(length(m1_territory_ids)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(m1_territory_ids) AS BIGINT) AS null_count FROM employee_plan
UNION ALL
SELECT 'employee_plan' AS table_name, 'm2_territory_ids' AS column_name, CAST(coalesce(max(length(m2_territory_ids)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(m2_territory_ids) AS BIGINT) AS null_count FROM employee_plan
UNION ALL
SELECT 'org_roster' AS table_name, 'name' AS column_name, CAST(coalesce(max(length(name)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(name) AS BIGINT) AS null_count FROM org_roster
UNION ALL
SELECT 'org_roster' AS table_name, 'email' AS column_name, CAST(coalesce(max(length(email)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(email) AS BIGINT) AS null_count FROM org_roster
UNION ALL
SELECT 'org_roster' AS table_name, 'role' AS column_name, CAST(coalesce(max(length(role)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(role) AS BIGINT) AS null_count FROM org_roster
UNION ALL
SELECT 'org_roster' AS table_name, 'role_level' AS column_name, CAST(coalesce(max(length(role_level)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(role_level) AS BIGINT) AS null_count FROM org_roster
UNION ALL
SELECT 'territory_export' AS table_name, 'territory_id' AS column_name, CAST(coalesce(max(length(territory_id)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(territory_id) AS BIGINT) AS null_count FROM territory_export
UNION ALL
SELECT 'territory_export' AS table_name, 'time_label' AS column_name, CAST(coalesce(max(length(time_label)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(time_label) AS BIGINT) AS null_count FROM territory_export
UNION ALL
SELECT 'territory_export' AS table_name, 'level' AS column_name, CAST(coalesce(max(length(level)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(level) AS BIGINT) AS null_count FROM territory_export
UNION ALL
SELECT 'territory_export' AS table_name, 'description' AS column_name, CAST(coalesce(max(length(description)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(description) AS BIGINT) AS null_count FROM territory_export
UNION ALL
SELECT 'territory_export' AS table_name, 'segment' AS column_name, CAST(coalesce(max(length(segment)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(segment) AS BIGINT) AS null_count FROM territory_export
UNION ALL
SELECT 'territory_export' AS table_name, 'role_type' AS column_name, CAST(coalesce(max(length(role_type)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(role_type) AS BIGINT) AS null_count FROM territory_export
UNION ALL
SELECT 'territory_export' AS table_name, 'm1_quota' AS column_name, CAST(coalesce(max(length(m1_quota)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(m1_quota) AS BIGINT) AS null_count FROM territory_export
UNION ALL
SELECT 'territory_export' AS table_name, 'overlay_quota' AS column_name, CAST(coalesce(max(length(overlay_quota)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(overlay_quota) AS BIGINT) AS null_count FROM territory_export
UNION ALL
SELECT 'territory_export' AS table_name, 'partner_quota' AS column_name, CAST(coalesce(max(length(partner_quota)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(partner_quota) AS BIGINT) AS null_count FROM territory_export
UNION ALL
SELECT 'exams' AS table_name, 'person_email' AS column_name, CAST(coalesce(max(length(person_email)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(person_email) AS BIGINT) AS null_count FROM exams
UNION ALL
SELECT 'exams' AS table_name, 'exam_code' AS column_name, CAST(coalesce(max(length(exam_code)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(exam_code) AS BIGINT) AS null_count FROM exams
UNION ALL
SELECT 'exams' AS table_name, 'grade' AS column_name, CAST(coalesce(max(length(grade)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(grade) AS BIGINT) AS null_count FROM exams
UNION ALL
SELECT 'tool_usage' AS table_name, 'tool' AS column_name, CAST(coalesce(max(length(tool)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(tool) AS BIGINT) AS null_count FROM tool_usage
UNION ALL
SELECT 'tool_usage' AS table_name, 'login' AS column_name, CAST(coalesce(max(length(login)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(login) AS BIGINT) AS null_count FROM tool_usage
UNION ALL
SELECT 'tool_usage' AS table_name, 'company_type' AS column_name, CAST(coalesce(max(length(company_type)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(company_type) AS BIGINT) AS null_count FROM tool_usage
UNION ALL
SELECT 'tool_usage' AS table_name, 'action' AS column_name, CAST(coalesce(max(length(action)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(action) AS BIGINT) AS null_count FROM tool_usage
UNION ALL
SELECT 'tool_usage' AS table_name, 'created_at' AS column_name, CAST(coalesce(max(length(created_at)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(created_at) AS BIGINT) AS null_count FROM tool_usage
UNION ALL
SELECT 'tool_usage' AS table_name, 'deleted_at' AS column_name, CAST(coalesce(max(length(deleted_at)), 0) AS INTEGER) AS max_length, CAST(count(*) - count(deleted_at) AS BIGINT) AS null_count FROM tool_usage
