"""Declared schemas of the source tables that the jobs read."""

EMPLOYEE_RECORD = (
    "emp_id bigint, emp_name string, dept_id bigint, gross_sal double, tax_rate double, "
    "active_flg string, hire_date string"
)

SOURCE_SCHEMAS = {
    "employees": EMPLOYEE_RECORD,
    "employee_changes": (
        "change_id bigint, batch_no int, changed_at timestamp_ntz, op_code string, "
        + EMPLOYEE_RECORD
    ),
    "employee_lines": "line_id bigint, file_name string, line string",
    "departments": "dept_id bigint, dept_name string, min_emp_id bigint, max_emp_id bigint",
    "tax_slabs": "slab_min double, slab_max double, tax_rate double",
    "customer_master": (
        "customer_id bigint, customer_name string, email string, segment string, "
        "min_ref_no bigint, max_ref_no bigint"
    ),
    "order_feed": (
        "order_id bigint, batch_no int, customer_id bigint, order_date date, "
        "amount decimal(14,2), status string"
    ),
    "payments": (
        "tx_id bigint, batch_no int, tx_ts timestamp_ntz, customer_id bigint, dept_id bigint, "
        "ref_no bigint, currency string, amount decimal(14,2), memo string"
    ),
    "rates": "ccy string, rate double",
    "rates_hist": "rate_id bigint, ccy string, eff_start date, eff_end date, rate double",
    "mapping_exports": "doc_id bigint, folder string, exported_at timestamp_ntz, xml_text string",
    "model_outputs": (
        "output_id bigint, doc_id bigint, stage string, attempt int, model_name string, "
        "intended_logic string, response string, py_file string, sql_file string"
    ),
}
