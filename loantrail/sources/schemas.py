"""Input table schemas, as mappings from column name to Spark type."""

from __future__ import annotations

from collections.abc import Mapping

Columns = Mapping[str, str]

AMOUNT_TYPE = "decimal(18,2)"

# Column order matches the text extract. Names keep the source system's spelling.
LOAN_COLUMNS = {
    "snapshot_date": "date",
    "customer_id": "bigint",
    "instr_nbr": "bigint",
    "instr_disburse_date": "date",
    "loan_maturity_date": "date",
    "instr_maturity_date": "date",
    "instr_withdraw_date": "date",
    "instr_disburse_original_amt": AMOUNT_TYPE,
    "instr_disbur_lcy_amt": AMOUNT_TYPE,
    "instr_auth_lcy_amt": AMOUNT_TYPE,
    "instr_oustanding_lcy_amt": AMOUNT_TYPE,
    "instr_avg_oustanding_lcy_amt": AMOUNT_TYPE,
    "instr_payment_lcy_amt": AMOUNT_TYPE,
    "instr_dpd_no": "bigint",
    "instr_dpd_max_no": "bigint",
    "instr_credit_code_cic": "bigint",
    "instr_credit_code_bf_cic": "bigint",
    "ltv_ratio": "decimal(9,4)",
}

LINE_ORIGIN_COLUMNS = {"line_id": "bigint", "file_name": "string", "line_no": "bigint"}

INPUT_TABLES: Mapping[str, Columns] = {
    "loan_snapshots": {**LOAN_COLUMNS, "loaded_at": "timestamp_ntz"},
    "loan_corrections": {
        "correction_id": "bigint",
        "issued_at": "timestamp_ntz",
        "change_type": "string",
        **LOAN_COLUMNS,
        "reason_text": "string",
    },
    "loan_extract_lines": {**LINE_ORIGIN_COLUMNS, "line_text": "string"},
    "borrowers": {
        "customer_id": "bigint",
        "segment_code": "string",
        "region_code": "string",
    },
    "credit_reviews": {
        "review_id": "bigint",
        "customer_id": "bigint",
        "review_date": "date",
        "defaulted": "int",
    },
    "run_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "root_date": "date",
    },
    "run_log": {
        "log_id": "bigint",
        "logged_at": "timestamp_ntz",
        "job_name": "string",
        "step_name": "string",
        "root_date": "date",
        "step_mark": "string",
    },
}


def to_ddl(columns: Columns) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
