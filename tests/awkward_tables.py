"""Generate small versions of all tables, consisting mostly of edge cases.

All applicants, IDs and malformed numbers are synthetic test data. Each table is skewed, with one
hot key holding about a third of the rows.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_IDS = [
    *("", " ", " L1", "L1 ", "l1", "L,2", 'L"3"', '"', "L\\4", "L\\", "#L5", "L-Ø"),
    *("L\n6", "L\r7", "L\r\n8", "\tL9\n", "null", "\N{NBSP}L10"),
]
EDGE_CASE_DOUBLES = [
    *("1e3", "+4200", "004200", " 77 ", "5.", ".5", "1350E-1", "-0", "1e-999"),
    *("", " ", ".", "e3", "1e", "5d", "5f", "0x10", "NaN", "inf", "-Infinity", "1e999"),
    *("4,200", "1_000", "\t5", "5\n", "４２", "1 2", "--1"),
]
EDGE_CASE_INTEGERS = [
    "+1",
    "01",
    " 0 ",
    "-1",
    "2",
    "1.0",
    "1.",
    "1e0",
    "",
    "2147483648",
    "true",
    "1\n",
]
EDGE_CASE_MODEL_NAMES = ["", "Plain", "a/b", "a b+c%41", "mödel", "_hidden", "x=*[1]"]
EDGE_CASE_ITEMS = [
    *("milk\tbread", "milk\N{NBSP}tea", "café", "cafe\N{COMBINING ACUTE ACCENT}"),
    *("ｔea", "🍵", "[a,b]", "Milk"),
]

INT_COLUMNS = {
    "bank_risk": ["loan_amount", "term_months", "credit_history"],
    "scored_loans": ["gender", "married", "education", "credit_history", "outcome"],
    "basket_scans": ["quantity"],
}


def write_all_tables(output_dir: Path) -> None:
    """Write every table as one Parquet file."""
    generators = (
        bank_risk,
        loan_intake,
        scored_loans,
        branches,
        basket_lines,
        basket_scans,
    )
    for generator in (*generators, product_tree, lineitem, part):
        table = pa.Table.from_pylist(generator(random.Random(generator.__name__)))
        for name in INT_COLUMNS.get(generator.__name__, []):
            column_index = table.column_names.index(name)
            table = table.set_column(column_index, name, table[name].cast(pa.int32()))
        pq.write_table(table, output_dir / f"{generator.__name__}.parquet")


def maybe_inject_edge_case(rng, default, *edge_cases, share=0.08):
    return rng.choice(edge_cases) if rng.random() < share else default


def duplicate_and_shuffle(rng, rows):
    """Add 10% duplicate rows and shuffle to simulate out-of-order arrival."""
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def application(rng, index):
    income = rng.choice([4200, rng.randrange(9000)])
    amount = rng.randrange(-1, 300)
    history = maybe_inject_edge_case(rng, int(rng.random() < 0.7), 2, -1)
    approved = rng.gauss(2 * history + income / 3000 - amount / 100, 1) > 1
    return {
        "loan_id": (
            "PENDING"
            if index % 3 == 0
            else maybe_inject_edge_case(rng, f"L{index}", None, *EDGE_CASE_IDS)
        ),
        "gender": maybe_inject_edge_case(
            rng, rng.choice(["Male", "Female"]), None, "", " male ", "Male\t", "Ｍale"
        ),
        "married": maybe_inject_edge_case(
            rng, rng.choice(["Yes", "No"]), None, "YES", "Yeſ", "NaN"
        ),
        "dependents": maybe_inject_edge_case(
            rng, rng.choice(["0", "3+"]), None, f"one-off {index}", "rare"
        ),
        "education": maybe_inject_edge_case(
            rng, rng.choice(["Graduate", "Other"]), None, "graduate", "a, b"
        ),
        "self_employed": maybe_inject_edge_case(rng, "No", None, "Yes", "null"),
        "applicant_income": maybe_inject_edge_case(
            rng, income, None, 0, 250_000, share=0.03
        ),
        "coapplicant_income": maybe_inject_edge_case(
            rng, 0.0, None, math.nan, math.inf, -0.0
        ),
        "loan_amount": maybe_inject_edge_case(rng, amount, None, share=0.03),
        "term_months": 360,
        "credit_history": maybe_inject_edge_case(rng, history, None, share=0.03),
        "property_area": rng.choice(["City", "Town"]),
        "loan_status": maybe_inject_edge_case(
            rng, "Y" if approved else "N", None, "y", "", share=0.05
        ),
        "branch_id": rng.choice(
            [
                1,
                1,
                1,
                1,
                2,
                2,
                3,
                4,
                5,
                99,
                maybe_inject_edge_case(rng, 6, None, share=0.5),
            ]
        ),
    }


def bank_risk(rng):
    dates = [
        dt.date(2023, 1, 1),
        dt.date(2023, 3, 31),
        dt.date(2023, 4, 1),
        dt.date(2023, 12, 31),
    ]
    rare_dates = [dt.date(2022, 5, 5), dt.date(2024, 2, 29)]
    rows = [
        application(rng, index)
        | {
            "applied_on": maybe_inject_edge_case(
                rng, rng.choice(dates), None, *rare_dates
            ),
            "remarks": maybe_inject_edge_case(rng, "", None, "two\nlines"),
        }
        for index in range(900)
    ]
    return duplicate_and_shuffle(rng, rows)


def loan_intake(rng):
    rows = []
    for submission_id in range(700):
        row = application(rng, rng.randrange(800, 1000))
        string_fields = {
            name: str(value) for name, value in row.items() if value is not None
        }
        row |= string_fields | {"branch_id": row["branch_id"]}
        row["applicant_income"] = maybe_inject_edge_case(
            rng, row["applicant_income"], *EDGE_CASE_DOUBLES, share=0.2
        )
        row["loan_amount"] = maybe_inject_edge_case(
            rng, row["loan_amount"], *EDGE_CASE_DOUBLES
        )
        row["credit_history"] = maybe_inject_edge_case(
            rng, row["credit_history"], *EDGE_CASE_INTEGERS, share=0.15
        )
        rows.append(
            row
            | {
                "submitted_at": random_midnight_boundary(rng),
                "submission_id": submission_id,
            }
        )
    return duplicate_and_shuffle(rng, rows)


def random_midnight_boundary(rng):
    midnight = dt.datetime(2025, 1, rng.choice([1, 2, 9]))
    return midnight + dt.timedelta(microseconds=rng.choice([-1, 0]))


def scored_loans(rng):
    rows = []
    for score_id in range(700):
        default_model = rng.choice(["plain", "tied"])
        model = maybe_inject_edge_case(
            rng, default_model, "one class", "blind", *EDGE_CASE_MODEL_NAMES, share=0.3
        )
        raw_score = float(rng.randrange(3)) if model == "tied" else rng.gauss(0, 1)
        outcome = maybe_inject_edge_case(
            rng, int(raw_score + rng.gauss(0, 1) > 0), None, 2
        )
        loan_id = maybe_inject_edge_case(
            rng, f"L{rng.randrange(150)}", None, *EDGE_CASE_IDS, share=0.3
        )
        probability = maybe_inject_edge_case(
            rng, rng.random(), None, math.nan, 0.0, 0.3, 1.0, 1.5, share=0.3
        )
        prediction = maybe_inject_edge_case(
            rng, float(raw_score > 0), None, math.nan, 0.5
        )
        rows.append(
            {
                "score_id": score_id,
                "model_name": model,
                "loan_id": "PENDING" if score_id % 3 == 0 else loan_id,
                "gender": maybe_inject_edge_case(rng, rng.randrange(2), None, 7),
                "married": rng.randrange(2),
                "education": 1,
                "applicant_income": 1.0,
                "loan_amount": 1.0,
                "credit_history": 1,
                "outcome": {"one class": 1, "blind": None}.get(model, outcome),
                "raw_score": maybe_inject_edge_case(
                    rng, raw_score, None, math.nan, math.inf, -math.inf
                ),
                "probability": probability,
                "prediction": 1.0 if model == "one class" else prediction,
                "branch_id": rng.choice([1, 1, 1, 2, None]),
                "scored_at": random_midnight_boundary(rng),
            }
        )
    return duplicate_and_shuffle(rng, rows)


def branches(_):
    districts = ["North", "north", None, "unknown", "Sør", "Tiny"]
    return [
        {"branch_id": i, "branch_name": "", "district": d}
        for i, d in enumerate(districts, 1)
    ]


def basket_lines(rng):
    new_year = dt.datetime(2025, 1, 1)
    months = [dt.datetime(2024, 10, 1), new_year - dt.timedelta(seconds=1), new_year]
    chain = rng.sample([f"link{i}" for i in range(14)], 14)
    lines = [f"{a} {b}" for a, b in zip(chain, chain[1:])] * 6
    lines += [" bag  milk bread"] * 330 + ["", " ", "   ", "tea   tea", "a a b b "] * 3
    lines += [" ".join(["bag", "jam", *(f"bulk{i}" for i in range(50))])] * 2
    dated_lines = [(line, rng.choice(months)) for line in lines]
    for _ in range(600):
        sold_at = rng.choice(months)
        item_probs = {
            "bag": 0.8,
            "milk": 0.6,
            "bread": 0.5,
            "": 0.5,
            "tea": 0.2,
            "jam": 0.1,
        }
        item_probs |= dict.fromkeys(EDGE_CASE_ITEMS, 0.06)
        item_probs |= {
            "pumpkin": 0.05 * (sold_at == months[0]),
            "diary": 0.4 * (sold_at == months[2]),
        }
        items = [item for item, prob in item_probs.items() if rng.random() < prob]
        items += rng.choices([*items, f"w{rng.randrange(200)}"])
        rng.shuffle(items)
        sold_at = maybe_inject_edge_case(
            rng, sold_at, None, dt.datetime(2024, 9, 9), share=0.02
        )
        dated_lines.append((" ".join(items), sold_at))
    return [
        {
            "line_id": line_id,
            "line": line,
            "store_id": maybe_inject_edge_case(
                rng, rng.choice([1, 1, 2, 3]), None, 4, 5, share=0.05
            ),
            "card_id": maybe_inject_edge_case(rng, rng.randrange(300), None, share=0.3),
            "sold_at": sold_at,
        }
        for line_id, (line, sold_at) in enumerate(dated_lines, -5)
    ]


def basket_scans(rng):
    items = ["bag", "milk", "bread", "tea", "jam", "link1", *EDGE_CASE_ITEMS]
    rows = [
        {
            "scan_id": scan_id,
            "receipt_id": 0 if scan_id % 3 == 0 else rng.randrange(120),
            "item": maybe_inject_edge_case(
                rng, rng.choice(items), None, "", "a b", "milk\n", "\rmilk"
            ),
            "quantity": maybe_inject_edge_case(
                rng, rng.choice([1, 1, -1]), None, 0, 2**31 - 1
            ),
            "store_id": maybe_inject_edge_case(rng, 1, None),
            "scanned_at": random_midnight_boundary(rng),
        }
        for scan_id in range(600)
    ]
    voided_scans = [
        row for row in rows if row["receipt_id"] % 7 == 1 and row["quantity"]
    ]
    for row in voided_scans:
        rows.append(
            row | {"scan_id": 1000 + row["scan_id"], "quantity": -row["quantity"]}
        )
    return duplicate_and_shuffle(rng, rows)


def product_tree(_):
    parents = {
        "milk": "dairy",
        "dairy": "food",
        "bread": "food",
        "food": None,
        "bag": "unlisted",
    }
    parents |= {"tea": "hot", "hot": "warm", "warm": "hot", "🍵": "🍵"}
    parents |= {"Milk": "milk", "jam": "level0"}
    parents |= {f"level{i}": f"level{i + 1}" for i in range(10)}
    return [{"code": code, "parent_code": parent} for code, parent in parents.items()]


def lineitem(rng):
    return [
        {
            "l_orderkey": 0 if i % 3 == 0 else rng.randrange(80),
            "l_partkey": maybe_inject_edge_case(rng, rng.randrange(7), None),
        }
        for i in range(600)
    ]


def part(_):
    types = ["LARGE TIN", "LARGE", "large", "", None, "LARGE TIN"]
    return [{"p_partkey": key, "p_type": name} for key, name in enumerate(types)]
