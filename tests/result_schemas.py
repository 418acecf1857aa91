"""The output schema each job guarantees to downstream consumers."""

RESULT_SCHEMAS = {
    "active_split_load": (
        "route string, emp_id bigint, emp_name string, dept_id bigint, active_flg string"
    ),
    "aggregate_global": (
        "n_rows bigint, n_tx bigint, n_customers bigint, n_amounts bigint, "
        "total_amount decimal(24,2), min_amount decimal(14,2), max_amount decimal(14,2)"
    ),
    "aggregate_grouped": (
        "customer_id bigint, currency string, n_rows bigint, n_tx bigint, n_depts bigint, "
        "total_amount decimal(24,2), avg_amount double, last_ts timestamp_ntz"
    ),
    "approx_amount_quantiles": (
        "currency string, pct int, n_amounts bigint, approx_amount decimal(14,2)"
    ),
    "approx_hot_keys": "column_name string, key_value string, approx_rows bigint",
    "approx_key_counts": (
        "batch_no int, column_name string, n_filled bigint, approx_distinct bigint, "
        "approx_distinct_to_date bigint"
    ),
    "candidate_vote": (
        "doc_id bigint, n_candidates bigint, output_id bigint, attempt int, model_name string, "
        "py_code string, ddl string, dml string, n_findings int, score int, rules string"
    ),
    "check_constraints": "constraint_name string, n_false bigint, n_unknown bigint, passed boolean",
    "check_lookup_intervals": (
        "customer_id bigint, min_ref_no bigint, max_ref_no bigint, problem string, reach bigint"
    ),
    "check_not_null": "column_name string, code string, n_violations bigint",
    "check_orphan_keys": "table_name string, column_name string, key_value bigint, n_rows bigint",
    "check_surrogate_key": "table_name string, code string, n_violations bigint",
    "check_unique": "table_name string, code string, n_keys bigint, n_rows bigint, max_rows bigint",
    "clean_text_columns": "customer_id bigint, customer_name string, email string, segment string",
    "configured_load_run": (
        "source_name string, rows_read bigint, rows_rejected bigint, rows_repeated bigint, "
        "rows_loaded bigint, max_sk bigint"
    ),
    "conform_schema": (
        "status string, order_id string, amount decimal(16,1), order_date timestamp_ntz, "
        "batch_no bigint, discount decimal(5,2)"
    ),
    "conversion_handover": (
        "doc_id bigint, mapping_name string, status string, pass_no int, py_code string, "
        "ddl string, dml string, n_findings bigint, review_id bigint, n_review_issues bigint"
    ),
    "converted_revenue_monthly": (
        "tx_month date, segment string, n_tx bigint, n_current bigint, n_default bigint, "
        "revenue double"
    ),
    "csv_ingest_quarantine": (
        "line_id bigint, status string, emp_id bigint, emp_name string, dept_id bigint, "
        "gross_sal double, tax_rate double, active_flg string, hire_date string"
    ),
    "derive_columns_ordered": (
        "emp_id bigint, emp_name string, gross_sal double, tax_amt double, net_sal double, "
        "is_active boolean, load_ts timestamp"
    ),
    "employee_history_load": (
        "emp_id bigint, version_no bigint, dept_id bigint, gross_sal double, active_flg string, "
        "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
    ),
    "evaluation_accuracy": (
        "row_kind string, n_cases bigint, n_passed bigint, accuracy double, output_id bigint, "
        "doc_id bigint, model_name string, code_source string, n_findings int, score int, "
        "rules string"
    ),
    "extract_code_blocks": "output_id bigint, py_code string, sql_code string",
    "fact_enriched_load": (
        "fact_sk bigint, fact_id bigint, dept_id bigint, metric decimal(14,2), dept_name string"
    ),
    "field_lineage_paths": (
        "doc_id bigint, source_table string, source_field string, target_table string, "
        "target_field string, hops int"
    ),
    "fix_pass_scores": (
        "doc_id bigint, pass_no int, output_id bigint, draft_findings int, n_findings int, "
        "score int, rules string, is_clean boolean"
    ),
    "join_full_outer": (
        "customer_id bigint, tx_id bigint, amount decimal(14,2), customer_name string, "
        "side string"
    ),
    "join_semi_anti": "list_name string, customer_id bigint, customer_name string",
    "lint_findings": (
        "output_id bigint, doc_id bigint, stage string, rule string, severity string, "
        "message string, detail string"
    ),
    "lint_io_rules": "output_id bigint, rule string, severity string",
    "lint_mapping_coverage": "output_id bigint, rule string",
    "lint_merge_rules": "output_id bigint, rule string, hint string",
    "lint_partition_rules": "output_id bigint, rule string, missing string",
    "lint_payroll_rules": "output_id bigint, rule string, severity string",
    "lookup_asof_next": (
        "tx_id bigint, currency string, tx_date date, rate_id bigint, eff_start date, rate double"
    ),
    "lookup_asof_prior": (
        "tx_id bigint, customer_id bigint, tx_date date, order_id bigint, order_date date, "
        "order_amount decimal(14,2)"
    ),
    "lookup_point_coverage": (
        "currency string, rows_in bigint, rows_out bigint, rows_defaulted bigint, "
        "converted_total double"
    ),
    "lookup_range_bounds": (
        "bounds string, emp_id bigint, gross_sal double, slab_min double, tax_rate double"
    ),
    "lookup_range_large": "tx_id bigint, ref_no bigint, owner_id bigint, owner_name string",
    "mapping_attributes": (
        "doc_id bigint, transformation_pos int, transformation string, attr_name string, "
        "attr_value string"
    ),
    "mapping_catalog_build": (
        "doc_id bigint, status string, mapping_name string, n_sources bigint, n_targets bigint, "
        "n_fields bigint, n_transformations bigint, n_ports bigint, n_connectors bigint"
    ),
    "mapping_connector_check": (
        "doc_id bigint, edge_pos int, problem string, from_type string, to_type string"
    ),
    "mapping_fields": (
        "doc_id bigint, mapping_name string, role string, table_pos int, table_name string, "
        "field_pos int, field_name string, datatype string, field_precision string, "
        "field_scale string"
    ),
    "mapping_intents": "doc_id bigint, intents string, target_name string",
    "mapping_lineage_edges": (
        "doc_id bigint, edge_pos int, from_instance string, from_field string, "
        "to_instance string, to_field string"
    ),
    "mapping_logic": (
        "doc_id bigint, transformation string, category string, origin string, item string, "
        "detail string"
    ),
    "mapping_migration_groups": "doc_id bigint, group_id bigint, group_size bigint",
    "mapping_pattern_groups": (
        "n_sources bigint, n_targets bigint, pattern string, n_docs bigint, first_doc_id bigint"
    ),
    "mapping_ports": (
        "doc_id bigint, transformation_pos int, transformation string, "
        "transformation_type string, port_pos int, port_name string, datatype string, "
        "port_precision string, port_scale string, expression string"
    ),
    "mapping_run_waves": "doc_id bigint, n_predecessors bigint, wave int, blocked boolean",
    "mapping_schema_drift": (
        "doc_id bigint, previous_doc_id bigint, mapping_name string, field_name string, "
        "change string, old_type string, new_type string"
    ),
    "mapping_summary": (
        "doc_id bigint, mapping_name string, sources string, targets string, "
        "transformations string, source_fields bigint, target_fields bigint"
    ),
    "mapping_target_schemas": (
        "doc_id bigint, target_pos int, target_name string, n_fields int, schema_ddl string, "
        "untyped_fields string, repeated_fields string"
    ),
    "model_scoreboard": (
        "model_name string, n_responses bigint, n_clean bigint, n_without_issues bigint, "
        "mean_score double"
    ),
    "month_end_payroll": "month_end date, dept_id bigint, headcount bigint, total_gross double",
    "net_pay_staging": (
        "emp_sk bigint, emp_id bigint, emp_name string, dept_id bigint, dept_name string, "
        "range_dept_id bigint, range_dept_name string, tax_amt double, net_sal double, "
        "bucket string"
    ),
    "orders_enriched_load": (
        "order_sk bigint, order_id bigint, customer_id bigint, order_date date, "
        "amount decimal(14,2), customer_name string"
    ),
    "payment_rate_history_load": (
        "tx_id bigint, tx_date date, currency string, amount decimal(14,2), rate_id bigint, "
        "rate double"
    ),
    "payment_rate_load": (
        "tx_sk bigint, tx_id bigint, tx_ts timestamp_ntz, currency string, amount decimal(14,2), "
        "rate double"
    ),
    "payment_star_load": (
        "customer_sk bigint, customer_id bigint, customer_name string, added_in_batch int, "
        "n_payments bigint, total_amount decimal(24,2)"
    ),
    "payroll_department_totals": (
        "dept_id bigint, dept_name string, headcount bigint, n_no_slab bigint, "
        "total_gross double, total_net double"
    ),
    "payroll_incremental_merge": (
        "emp_sk bigint, emp_id bigint, emp_name string, dept_id bigint, dept_name string, "
        "gross_sal double, tax_rate double, net_sal double, dw_op string"
    ),
    "payroll_load": (
        "emp_sk bigint, emp_id bigint, emp_name string, dept_id bigint, dept_name string, "
        "gross_sal double, tax_rate double, tax_amt double, net_sal double, hire_date date, "
        "active_flg string, load_ts timestamp, dw_op string"
    ),
    "profile_stages": "stage_no int, stage string, n_rows bigint, schema_text string",
    "rank_global": (
        "tx_id bigint, amount decimal(14,2), amount_rank bigint, amount_dense_rank bigint"
    ),
    "rank_within_department": (
        "emp_id bigint, dept_id bigint, gross_sal double, row_no bigint, sal_rank bigint, "
        "sal_dense_rank bigint"
    ),
    "reconcile_source_target": "emp_id bigint, difference string, changed_columns string",
    "review_issues": (
        "output_id bigint, doc_id bigint, issue_pos int, issue_type string, msg string"
    ),
    "route_counts": "route string, n_rows bigint",
    "route_overlapping_groups": (
        "route string, tx_id bigint, customer_id bigint, amount decimal(14,2)"
    ),
    "salary_bucket_load": (
        "bucket string, emp_id bigint, emp_name string, dept_id bigint, gross_sal double"
    ),
    "sequence_across_loads": (
        "tx_sk bigint, tx_id bigint, batch_no int, block_start bigint, block_end bigint"
    ),
    "sequence_from_start": (
        "order_id bigint, batch_no int, order_date date, order_sk bigint, batch_sk bigint"
    ),
    "sequence_per_group": "tx_id bigint, customer_id bigint, tx_ts timestamp_ntz, seq_no bigint",
    "sequence_sparse": "row_sk bigint, tx_id bigint, batch_no int, amount decimal(14,2)",
    "sorted_export": "row_no bigint, tx_id bigint, currency string, amount decimal(14,2)",
    "split_ddl_dml": "output_id bigint, ddl string, dml string",
    "stream_daily_totals": "tx_date date, currency string, n_tx bigint, total_amount decimal(24,2)",
    "stream_employee_upsert": (
        "emp_id bigint, emp_name string, dept_id bigint, gross_sal double, active_flg string, "
        "change_id bigint, changed_at timestamp_ntz"
    ),
    "stream_mapping_catalog": (
        "mapping_name string, doc_id bigint, exported_at timestamp_ntz, n_exports bigint, "
        "n_transformations bigint, n_connectors bigint"
    ),
    "stream_order_routing": (
        "route string, order_id bigint, batch_no int, amount decimal(14,2), reason string"
    ),
    "stream_payment_rates": (
        "tx_id bigint, currency string, amount decimal(14,2), rate_id bigint, rate double, "
        "home_amount double"
    ),
    "table_impact": "upstream_table string, downstream_table string, hops int",
    "top_payments": (
        "row_no bigint, tx_id bigint, customer_id bigint, currency string, amount decimal(14,2)"
    ),
    "tracked_orders_load": (
        "order_sk bigint, order_id bigint, first_batch int, last_batch int, times_merged bigint, "
        "customer_id bigint, amount decimal(14,2), status string"
    ),
    "transformation_type_model": (
        "doc_id bigint, transformation_pos int, declared_type string, held_out boolean, "
        "predicted_type string"
    ),
    "union_by_name": (
        "branch string, emp_id bigint, dept_id bigint, emp_name string, active_flg string"
    ),
    "update_strategy_load": (
        "emp_id bigint, emp_name string, dept_id bigint, gross_sal double, tax_rate double, "
        "active_flg string, hire_date string, dw_op string, change_id bigint"
    ),
    "update_strategy_rejects": "change_id bigint, emp_id bigint, op_code string, reason string",
    "upsert_all_columns": (
        "emp_id bigint, emp_name string, dept_id bigint, gross_sal double, tax_rate double, "
        "active_flg string, hire_date string"
    ),
    "upsert_partition_moves": (
        "order_id bigint, order_month string, order_date date, amount decimal(14,2), "
        "status string, n_moves bigint"
    ),
    "upsert_running_totals": (
        "customer_id bigint, currency string, n_tx bigint, total_amount decimal(24,2), "
        "first_batch int, last_batch int"
    ),
    "upsert_selected_columns": (
        "emp_id bigint, emp_name string, dept_id bigint, gross_sal double, tax_rate double, "
        "active_flg string, hire_date string, outcome string"
    ),
    "upsert_update_only": (
        "emp_id bigint, emp_name string, gross_sal double, tax_rate double, active_flg string, "
        "updated boolean"
    ),
    "upsert_with_fallback": (
        "scenario string, ok boolean, code string, target_rows bigint, active_rows bigint"
    ),
    "write_overwrite_append": (
        "batch_no int, n_rows bigint, n_orders bigint, n_customers bigint, "
        "total_amount decimal(24,2)"
    ),
    "write_partitioned": (
        "dept_id bigint, n_rows bigint, total_amount decimal(24,2), first_ts timestamp_ntz, "
        "last_ts timestamp_ntz"
    ),
}
