"""Generate a small synthetic loan book with far more edge cases than real data.

Values are sampled from short lists, so ties, zeros, nulls and boundary values are common.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from loantrail.sources.schemas import LOAN_COLUMNS
from tests.support import make_correction, make_loan, month

CUSTOMERS = range(-2, 23)
FIRST_MONTH, LAST_MONTH, EXTRACT_MONTH = -24, 3, 5
MONTH_WITHOUT_ROWS = -7

_AMOUNTS = [
    None,
    0,
    0,
    "0.50",
    1,
    "80.08",
    "100.10",
    "100.10",
    1000,
    1250,
    "-25.00",
    "73421.19",
]
_LIMITS = [None, 0, "100.10", 1250, 90000, -500, "9999999999999999.99"]
_DISBURSED_AMOUNTS = [None, 0, 1000, "2500.50", 80000]
_DAYS_PAST_DUE = [None, -1, 0, 0, 0, 0, 0, 0, 0, 1, 10, 11, 30, 31, 60, 61, 90, 91, 400]
_CLASSES = [None, 0, 1, 1, 1, 2, 2, 3, 5, 9]
_CODES = [None, "", "  ", "RETAIL", "RETAIL", " retail ", "SME", "all", "unknown"]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    loans = _generate_snapshots(rng)
    return {
        "loan_snapshots": loans,
        "loan_corrections": _generate_corrections(rng, loans),
        "loan_extract_lines": _generate_extract_lines(rng),
        "borrowers": [
            {
                "customer_id": customer,
                "segment_code": rng.choice(_CODES),
                "region_code": rng.choice(_CODES),
            }
            for customer in [*CUSTOMERS[3:], 999]
        ],
        "credit_reviews": [
            {
                "review_id": review_id,
                "customer_id": rng.choice([*CUSTOMERS, 0, 0, None, 999]),
                "review_date": month(rng.randint(-26, 8))
                + timedelta(rng.choice([-9, -1, 0, 1])),
                "defaulted": rng.choice([None, 0, 0, 0, 1, 1, 2]),
            }
            for review_id in range(300)
        ],
        "run_requests": [
            {
                "request_id": n,
                "requested_at": datetime(2024, 1, 1),
                "root_date": _generate_root_date(rng, 12),
            }
            for n in rng.sample(range(-20, 100), 40)
        ],
        "run_log": [
            _generate_log_entry(rng, log_id) for log_id in rng.sample(range(1000), 250)
        ],
    }


def _generate_loan_values(rng: random.Random, month_offset: int) -> dict:
    month_end = month(month_offset)
    prev_month_end = month(month_offset - 1)
    end_dates = [None] * 12 + [
        date(2099, 12, 31),
        month_end,
        prev_month_end + timedelta(1),
        prev_month_end,
    ]
    return {
        "paid_out": rng.choice(
            [
                None,
                date(2022, 1, 30),
                date(2022, 1, 31),
                date(2023, 2, 28),
                month(month_offset + 2),
            ]
        ),
        "matures": rng.choice(
            [*end_dates, *[date(2030, 4, 29)] * 6, date(2030, 4, 30)]
        ),
        "drawdown_matures": rng.choice(end_dates),
        "withdrawn": rng.choice(end_dates),
        "original": rng.choice(_DISBURSED_AMOUNTS),
        "disbursed": rng.choice(_DISBURSED_AMOUNTS),
        "limit": rng.choice(_LIMITS),
        **{name: rng.choice(_AMOUNTS) for name in ("balance", "average", "payment")},
        **{name: rng.choice(_DAYS_PAST_DUE) for name in ("dpd", "peak_dpd")},
        **{name: rng.choice(_CLASSES) for name in ("bureau_class", "own_class")},
        "ltv": rng.choice([None, 0, "0.5", "0.7333", 85]),
    }


def _generate_snapshots(rng: random.Random) -> list[dict]:
    rows = []
    for contract in range(50):
        customer = 0 if contract % 4 == 0 else rng.choice(CUSTOMERS)
        start_offset = rng.randint(FIRST_MONTH, LAST_MONTH)
        values = _generate_loan_values(rng, start_offset)
        for month_offset in range(
            start_offset, min(start_offset + rng.randint(1, 40), LAST_MONTH + 1)
        ):
            if month_offset == MONTH_WITHOUT_ROWS or rng.random() < 0.1:
                continue
            if rng.random() < 0.02:
                customer = rng.choice(CUSTOMERS)
            for _ in range(rng.choice([1, 1, 1, 2])):
                values |= {
                    n: v
                    for n, v in _generate_loan_values(rng, month_offset).items()
                    if rng.random() < 0.6
                }
                snapshot_date = month(month_offset) - timedelta(
                    days=rng.random() < 0.02
                )
                row = make_loan(
                    snapshot_date,
                    None if rng.random() < 0.03 else customer,
                    contract,
                    **values,
                )
                for _ in range(rng.choice([1] * 8 + [2, 3])):
                    delay = timedelta(days=rng.choice([0, 0, 0, 0, -3, 4, 5, 70]))
                    rows.append(row | {"loaded_at": row["loaded_at"] + delay})
    rows.append(make_loan(0, 22, 77, paid_out=date(1900, 1, 1)))
    rng.shuffle(rows)
    return rows


def _generate_corrections(rng: random.Random, loans: list[dict]) -> list[dict]:
    targets = [
        (row["snapshot_date"], row["instr_nbr"], row["customer_id"])
        for row in loans[:50]
    ]
    targets += [
        (month(0), contract, rng.choice(CUSTOMERS)) for contract in range(30, 55)
    ]
    targets += [(month(MONTH_WITHOUT_ROWS), 3, 0), (month(LAST_MONTH + 1), 4, 1)]
    corrections = []
    for correction_id in rng.sample(range(500), 140):
        snapshot_date, contract, customer = rng.choice(targets)
        change_type = rng.choice(["U"] * 8 + ["D"] * 4 + [None, "", "u", "U ", "X"])
        corrected_customer = rng.choice(
            [customer] * 4 + [rng.choice(CUSTOMERS), None, 555]
        )
        row = make_loan(
            snapshot_date,
            corrected_customer,
            contract,
            **_generate_loan_values(rng, rng.randint(-3, 3)),
        )
        row = make_loan(snapshot_date, None, contract) if change_type == "D" else row
        corrections += [
            make_correction(correction_id, change_type, row, rng.randint(1, 3))
        ] * rng.choice([1, 1, 2])
    rng.shuffle(corrections)
    return corrections


def format_extract_line(row: dict) -> str:
    return "|".join(
        "" if row.get(name) is None else str(row[name]) for name in LOAN_COLUMNS
    )


def _generate_extract_lines(rng: random.Random) -> list[dict]:
    # Synthetic field values that are deliberately malformed.
    malformed_values = ["N/A", "1e3", "1,000", "+5", "5.", ".5", "1.234567"]
    malformed_values += ["٣", "9" * 25, "2024-02-30", "\t1"]
    lines = [
        None,
        "",
        "   ",
        "|".join(LOAN_COLUMNS).upper(),
        " SNAPSHOT_DATE ",
        "snapshot_date|x",
    ]
    for contract in range(90):
        month_offset = rng.choice([EXTRACT_MONTH] * 9 + [LAST_MONTH])
        row = make_loan(
            month_offset,
            rng.choice([*CUSTOMERS, None, 777]),
            contract,
            **_generate_loan_values(rng, month_offset),
        )
        fields = format_extract_line(row).split("|")
        if rng.random() < 0.3:
            fields[rng.randrange(len(fields))] = rng.choice(
                [*malformed_values, "", "007", "1|2"]
            )
        lines += [rng.choice(["|", "|", " | "]).join(fields)] * rng.choice([1, 1, 1, 2])
    rng.shuffle(lines)
    file_names = ["a.psv", "A.psv", "a.psv ", "in/b=c.psv", ""]
    return [
        {
            "line_id": n,
            "file_name": rng.choice(file_names),
            "line_no": n + 1,
            "line_text": text,
        }
        for n, text in enumerate(lines)
    ]


def _generate_root_date(rng: random.Random, months: int) -> date | None:
    return rng.choice(
        [None, date(2024, 2, 28), month(30), *(month(-n) for n in range(months))]
    )


def _generate_log_entry(rng: random.Random, log_id: int) -> dict:
    steps = ["MONTHLY", "WINDOW", "monthly", *(f"FEATURES_{t}M" for t in (3, 6, 9, 12))]
    return {
        "log_id": log_id,
        "logged_at": datetime(2024, 1, rng.randint(1, 28)),
        "job_name": rng.choice(["LOAN_FEATURES"] * 4 + ["DEPOSIT_FEATURES"]),
        "step_name": rng.choice(steps),
        "root_date": _generate_root_date(rng, 9),
        "step_mark": rng.choice(["BEGIN", "END"]),
    }
