"""Small retail datasets covering edge cases. All values and malformed files are synthetic."""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillwise.schema import SALE_COLUMNS, SALE_TYPES, TILL_COLUMNS

_LONG = pa.int64()
_TEXT = pa.string()
_MONEY = pa.float64()
_DAY = pa.date32()
_MOMENT = pa.timestamp("us")
_ARROW_TYPES = {"bigint": _LONG, "string": _TEXT, "double": _MONEY, "date": _DAY}
_SALE_FIELDS = [(name, _ARROW_TYPES[sql_type]) for name, sql_type in SALE_TYPES.items()]
_SALE_STATE_FIELDS = [*_SALE_FIELDS, ("product_id", _LONG), ("is_refund", pa.bool_())]

SCHEMAS = {
    "retail_sales": pa.schema([*_SALE_STATE_FIELDS, ("received_at", _MOMENT)]),
    "till_sales": pa.schema(_SALE_FIELDS[: len(TILL_COLUMNS)]),
    "sale_corrections": pa.schema(
        [
            ("correction_id", _LONG),
            ("change_kind", _TEXT),
            ("corrected_at", _MOMENT),
            *_SALE_STATE_FIELDS,
        ]
    ),
    "sales_csv_lines": pa.schema(
        [("file_name", _TEXT), ("line_no", _LONG), ("line_text", _TEXT)]
    ),
    "sales_json_files": pa.schema([("file_name", _TEXT), ("body", _TEXT)]),
    "transaction_ledger": pa.schema(
        [("customer_id", _LONG), ("total_amount", _MONEY), ("transaction_date", _DAY)]
    ),
    "retail_customers": pa.schema(
        [("customer_id", _LONG), ("gender", _TEXT), ("age", _LONG), ("city", _TEXT)]
    ),
    "retail_products": pa.schema(
        [
            ("product_id", _LONG),
            ("product_name", _TEXT),
            ("category", _TEXT),
            ("list_price", _MONEY),
        ]
    ),
    "category_margins": pa.schema([("category", _TEXT), ("margin", _MONEY)]),
}

# The last two sort differently by code point than by UTF-16 code unit.
CATEGORIES = [
    "Tea",
    "tea",
    "Tea ",
    "",
    "Ink, Pens",
    "Ink",
    "Pens",
    '7" Discs',
    "Café",
    "Café",
    "a\\b",
    "null",
    "～",
    "\U0001f375",
]
TIMES = [
    "09:05:07",
    "9:05:07",
    "09:35:07",
    "10:05:08",
    "00:00:00",
    "00:10:00",
    "02:30:00",
    "23:45:00",
    "23:59:59",
    "24:00:00",
    "12:60:00",
    "12:00",
    " 9:05:07",
    "09:05:07\n",
    "n/a",
    "",
]
# Quarter and year boundaries, a leap day, DST transitions, and dates outside the reporting period.
DAYS = [date.fromisoformat(day) for day in """
    2022-11-30 2022-12-31 2023-01-01 2023-03-26 2023-03-31 2023-04-01 2023-10-29 2023-12-31 2024-01-01
    2024-02-29 2024-03-01 2024-03-31 2024-04-01 2024-07-03 2024-07-04 2024-10-01 2024-10-02 2024-11-01
    2024-11-30 2024-12-01 2024-12-02 2024-12-03 2024-12-30 2024-12-31 2025-01-01 2025-02-03
    """.split()]
CUSTOMERS = [-(2**63), -65, -1, 0, *range(1, 120), 2**53 + 1, 2**63 - 1]
WALK_IN_CUSTOMER_ID = 7


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def make_csv_line_records(lines_by_file: dict[str, list[str]]) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for file_name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def format_csv_line(values: list, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
    return buffer.getvalue()


def make_null_tables() -> dict[str, list[dict]]:
    """Build tables in which every nullable column is null."""
    timestamp = datetime(2024, 12, 5)
    return {
        "retail_sales": [
            {"id": sale_id, "received_at": timestamp} for sale_id in (1, 2, 2, 3, 4, 5)
        ],
        "till_sales": [{"id": 1}, {"id": 1}],
        "sale_corrections": [{"correction_id": 1, "corrected_at": timestamp, "id": 1}],
        "sales_csv_lines": make_csv_line_records(
            {"blank.csv": [",".join(SALE_COLUMNS), "," * 10]}
        ),
        "sales_json_files": [{"file_name": "blank.json"}],
        "transaction_ledger": [{}, {}],
        "retail_customers": [{"customer_id": 1}],
        "retail_products": [{"product_id": 1}],
    }


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Build tables with nulls, ties, duplicates, unusual strings, a skewed customer key and some huge baskets."""
    rng = random.Random(seed)
    sales = _make_edge_case_sales(rng)
    till_sales = [{"id": sale_id, **_random_sale(rng)} for sale_id in range(500)]
    change_kinds = ["upsert", "upsert", "delete", "DELETE", "review", None]
    corrections = [
        {
            "correction_id": correction_id,
            "change_kind": (change_kind := rng.choice(change_kinds)),
            "corrected_at": _random_timestamp(rng),
            "id": rng.choice([*range(40), *range(9000, 9010)]),
            **({} if change_kind == "delete" else _random_sale(rng)),
        }
        for correction_id in range(150)
    ]
    return {
        "retail_sales": sales,
        "till_sales": _add_duplicates(rng, till_sales),
        "sale_corrections": _add_duplicates(rng, corrections),
        "sales_csv_lines": _make_edge_case_csv_lines(rng),
        "sales_json_files": _make_edge_case_json_files(rng),
        "transaction_ledger": [
            {
                "customer_id": s["customer_id"],
                "total_amount": s["total_sale"],
                "transaction_date": s["sale_date"],
            }
            for s in rng.sample(sales, len(sales) - 100) + till_sales[:30]
        ],
        "retail_customers": [
            {
                "customer_id": customer_id,
                "gender": _random_choice_or_null(rng, ["Male"]),
                "city": _random_choice_or_null(rng, ["Łuk", "łuk", ""]),
            }
            for customer_id in [*rng.sample(CUSTOMERS, 100), 5000, 5001]
        ],
        "retail_products": [
            {
                "product_id": product_id,
                "product_name": _random_choice_or_null(rng, ["Mug", "Jar"]),
                "category": _random_choice_or_null(rng, CATEGORIES),
                "list_price": _random_choice_or_null(rng, [0.1, 10.0, 50.0]),
            }
            for product_id in range(2, 200, 2)
        ],
        "category_margins": [
            {"category": category, "margin": margin}
            for category, margin in [
                ("Tea", 0.5),
                ("", 0.0),
                ("Café", 0.29),
                ("Ink", 1.0),
                ("Unsold", 0.58),
            ]
        ],
    }


def _random_choice_or_null(rng: random.Random, values: list) -> object:
    return None if rng.random() < 0.08 else rng.choice(values)


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(2024, 12, 1) + timedelta(
        microseconds=rng.choice([-(10**13), -1, 0, 1, 10**12])
    )


def _add_duplicates(rng: random.Random, records: list[dict]) -> list[dict]:
    with_duplicates = records + rng.choices(records, k=len(records) // 10)
    rng.shuffle(with_duplicates)
    return with_duplicates


def _random_sale(rng: random.Random) -> dict:
    quantity = rng.choice([-1, 0, 1, 1, 2, 3, 10])
    price = rng.choice([-0.05, 0.0, 0.05, 0.1, 5.35, 10.0, 20.0, 50.0])
    return {
        "sale_date": _random_choice_or_null(rng, DAYS),
        "sale_time": _random_choice_or_null(rng, TIMES),
        "customer_id": (
            WALK_IN_CUSTOMER_ID
            if rng.random() < 0.33
            else _random_choice_or_null(rng, CUSTOMERS)
        ),
        "gender": _random_choice_or_null(
            rng, ["Male", "Male", "Female", "Female", "F", ""]
        ),
        "age": _random_choice_or_null(rng, [-1, 17, 24, 25, 44, 64, 65, 999]),
        "category": _random_choice_or_null(
            rng, CATEGORIES[:4] if rng.random() < 0.7 else CATEGORIES
        ),
        "quantity": _random_choice_or_null(rng, [quantity]),
        "price_per_unit": _random_choice_or_null(rng, [price]),
        "cogs": _random_choice_or_null(rng, [0.07, 12.0]),
        "total_sale": _random_choice_or_null(
            rng, [round(quantity * price, 2)] * 30 + [0.99, 1.0, 10000.0, 10000.01]
        ),
        "product_id": _random_choice_or_null(rng, [-3, 0, *range(1, 15), 2**62]),
        "is_refund": rng.choice([False, False, False, True, None]),
    }


def _make_edge_case_sales(rng: random.Random) -> list[dict]:
    sales = [_random_sale(rng) for _ in range(700)]
    sales[0] |= {
        "category": "two\nlines\r\nand\rmore",
        "total_sale": 12345678.91,
        "customer_id": 3,
    }
    for customer, products in [
        (1, range(130)),
        (2, range(5, 120)),
        (4, range(100, 215)),
        (5, range(10, 112)),
    ]:
        basket_fields = {
            "customer_id": customer,
            "sale_date": DAYS[5],
            "sale_time": "11:00:00",
            "category": "Tea",
        }
        sales += [
            _random_sale(rng) | basket_fields | {"product_id": product}
            for product in products
        ]
    # Build a chain of products in which each adjacent pair is frequently bought together.
    chain = rng.sample(range(500, 520), 20)
    for i, day in ((i, day) for i in range(19) for day in DAYS[:3]):
        basket_fields = {
            "customer_id": 20 + i,
            "sale_date": day,
            "sale_time": "12:00:00",
            "category": "Ink",
        }
        sales += [
            _random_sale(rng) | basket_fields | {"product_id": product}
            for product in chain[i : i + 2]
        ]
    sale_ids = [*range(len(sales) - 100), *rng.choices(range(60), k=100)]
    sales_by_key = {
        (sale_id, _random_timestamp(rng)): sale
        for sale_id, sale in zip(reversed(sale_ids), sales)
    }
    unique_records = [
        {"id": sale_id, "received_at": received_at, **sale}
        for (sale_id, received_at), sale in sales_by_key.items()
    ]
    return _add_duplicates(rng, unique_records + [unique_records[200]] * 150)


def _random_loadable_sale(rng: random.Random) -> dict:
    """Generate a sale whose values all pass file ingestion validation."""
    sale = {
        "id": rng.randrange(300),
        **_random_sale(rng),
        "sale_time": _random_choice_or_null(rng, TIMES[:9]),
    }
    return {
        name: sale[name].isoformat() if isinstance(sale[name], date) else sale[name]
        for name in SALE_COLUMNS
    }


def _make_edge_case_csv_lines(rng: random.Random) -> list[dict]:
    def make_csv(
        columns: list[str],
        num_rows: int,
        quoting: int = csv.QUOTE_MINIMAL,
        **overrides: str,
    ) -> list[str]:
        records = [
            {"note": 'say "hi", twice', **_random_loadable_sale(rng), **overrides}
            for _ in range(num_rows)
        ]
        return [
            format_csv_line(columns, quoting),
            *(format_csv_line([r.get(n) for n in columns], quoting) for r in records),
        ]

    columns = list(SALE_COLUMNS)
    header, record = make_csv(columns, 1, category="Tea")
    invalid_values = {
        "id": ["9223372036854775808", "1.0", " 1", "١"],
        "sale_date": ["2023-02-29", "2024-1-05", "2024-01-05 ", "0000-01-01"],
        "sale_time": ["24:00:00", "9:5:07", "n/a"],
        "total_sale": ["1e3", "12,50", "NaN", "Infinity", "1.5d", "-", "."],
    }
    malformed_lines = [record + ",", record[:12], '"' + record]
    malformed_lines += [
        record.replace("Tea", field) for field in ('T"ea', '"Tea"s', ' "Tea"')
    ]
    lines = make_csv_line_records(
        {
            "plain.csv": [*make_csv(columns, 150), "", record, record],
            "shuffled.csv": make_csv(
                ["note", *reversed(columns), "ID", "note", ""], 80
            ),
            "quoted.csv": make_csv(columns, 80, csv.QUOTE_ALL),
            "header only.csv": [header],
            "bad header only.csv": ["id"],
            "no cogs.csv": make_csv([name for name in columns if name != "cogs"], 3),
            "id twice.csv": make_csv([*columns, "id"], 3),
            "empty header.csv": ["", header, record],
            "open header.csv": [header + ',"note', record + ",x"],
            "broken.csv": [header, record, *malformed_lines, " ", header],
            "unfit.csv": [
                header,
                *(
                    make_csv(columns, 1, **{n: v})[1]
                    for n, values in invalid_values.items()
                    for v in values
                ),
            ],
            "two unfit.csv": make_csv(columns[::-1], 2, id="x", cogs="y"),
        }
    )
    return [*lines, {"file_name": "headless.csv", "line_no": 2, "line_text": record}]


def _make_edge_case_json_files(rng: random.Random) -> list[dict]:
    invalid_values = {
        "id": [2**63, 1.0, "1", True],
        "sale_date": ["2023-02-29", "2024-1-05", "", 20240105],
        "sale_time": ["24:00:00", "", 9],
        "category": [1, ["Tea"], {"name": "Tea"}, False],
        "cogs": ["1.5", True, []],
    }
    elements = [
        _random_loadable_sale(rng) | {name: value}
        for name, values in invalid_values.items()
        for value in values
    ]
    elements += [
        None,
        3,
        "{}",
        [],
        [{}],
        {},
        {"ID": "x", "till": {"id": "x"}},
        {"id": -(2**63), "cogs": 3},
    ]
    valid_json = json.dumps([_random_loadable_sale(rng) for _ in range(30)])
    bodies = [
        valid_json,
        json.dumps(elements, indent=1, ensure_ascii=False),
        '[{"total_sale": 1e2}, {"age": 1e2}]',
    ]
    bodies += [None, "", "[]", " [ {} ]\n", "{}", "null", "[{'id': 1}]"]
    bodies += [
        valid_json[:-20],
        valid_json + "]",
        valid_json + valid_json,
        valid_json + " x",
    ]
    return [{"file_name": f"{i}.json", "body": body} for i, body in enumerate(bodies)]
