"""Build small test snapshots. All IDs, locations and deliberately corrupted text are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.model.feed import FIELDS, HEADER_LINE

TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
BOOL = pa.bool_()
DAY = pa.date32()
TIME = pa.timestamp("us")
AUDIT_COLUMNS = {"created_at": TIME, "updated_at": TIME}
CAMPAIGN_COLUMNS = {
    "loan_data_id": LONG,
    "age": INT,
    "job": TEXT,
    "marital_id": LONG,
    "education_id": LONG,
    "credit_default": BOOL,
    "balance": TEXT,
    "housing": BOOL,
    "loan": BOOL,
    "contact": TEXT,
    "contact_day": INT,
    "contact_month": TEXT,
    "duration": INT,
    "campaign": INT,
    "pdays": INT,
    "previous": INT,
    "poutcome": TEXT,
    "subscribed_deposit": BOOL,
    **AUDIT_COLUMNS,
}
CUSTOMER_FEED_FIELDS = [
    "customerid",
    "customerdob",
    "custgender",
    "custlocation",
    "custaccountbalance",
]
SCHEMAS = {
    "bank_feed": dict.fromkeys(FIELDS, TEXT) | {"delivery_date": DAY},
    "feed_lines": {"file_name": TEXT, "line_no": INT, "line_text": TEXT},
    "education_status": {"education_id": LONG, "status_value": TEXT, **AUDIT_COLUMNS},
    "marital_status": {"marital_id": LONG, "status_value": TEXT, **AUDIT_COLUMNS},
    "marketing_campaign_deposit": CAMPAIGN_COLUMNS,
    "campaign_changes": {"change_id": LONG, "is_delete": BOOL, **CAMPAIGN_COLUMNS},
    "dw_customers": {
        "customer_id": TEXT,
        "birth_date": DAY,
        "gender": TEXT,
        "location": TEXT,
        "account_balance": pa.float64(),
        **AUDIT_COLUMNS,
    },
    "dw_transactions": {
        "transaction_id": TEXT,
        "customer_id": TEXT,
        "transaction_date": DAY,
        "transaction_time": TEXT,
        "transaction_amount": pa.float64(),
        **AUDIT_COLUMNS,
    },
    "customer_deletions": {"customer_id": TEXT, "requested_at": TIME},
    "counter_slips": {"slip_id": LONG} | dict.fromkeys(CUSTOMER_FEED_FIELDS, TEXT),
}


def table(name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with the named snapshot table's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[name].items()))


def make_table_df(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    arrow_table = table(name, rows)
    return spark.createDataFrame(
        arrow_table, from_arrow_schema(arrow_table.schema, prefer_timestamp_ntz=True)
    )


def write(output_dir: Path, **tables: Sequence[dict]) -> str:
    """Write a snapshot as Parquet files and return its path. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a small DataFrame through Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_feed_row(
    transaction_id: str | None, customer_id: str | None, **overrides
) -> dict:
    """Build a feed row from valid defaults and optional field overrides."""
    defaults = ["21/6/65", "M", "NORTHWICK", "100.50", "2/8/24", "141103", "25"]
    return (
        dict(
            zip(FIELDS, [transaction_id, customer_id, *defaults]),
            delivery_date=date(2024, 8, 3),
        )
        | overrides
    )


CUSTOMER_IDS = [f"C{n}" for n in range(1, 25)] + [
    "c1",
    "C1 ",
    " C2",
    "C3" + " " * 60,
    "C" + "9" * 60,
    "C" + "9" * 60 + "  ",
    "",
    None,
]
LOCATIONS = [
    "NORTHWICK",
    "NORTHWICK ",
    "Northwick",
    "NORTHWICH",
    "NORTH  WICK",
    "ZÖLVÉRN",
    "𠮷霧沢ノ原村",
    'MILL, "OLD" ROAD',
    "",
    None,
]
EDGE_CASE_LOCATIONS = [
    "back\\slash\\",
    "two\nlines\r",
    "#1\t",
    "É" * 255,
    "É" * 256,
    "A" * 250 + " " * 20,
    "nan",
    " ",
]
DATE_STRINGS = [
    "31/2/24",
    "1/1/26",
    "29/2/2400",
    "1/1/0001",
    "1/1/0000",
    "1/1/5",
    " 2/8/24 ",
    "2024-08-02",
    "2/8/24\n",
    "nan",
    "",
    None,
]
TIME_STRINGS = [
    "0",
    "5",
    "235959",
    "240000",
    "126000",
    "1411039",
    "12345x",
    " 1234",
    "٣٣٣",
    "",
    None,
]
NUMBER_STRINGS = [
    "25.00",
    "1.005",
    "-1.005",
    "0",
    "0.004",
    ".5",
    "1e3",
    " 7.5 ",
    "1,000",
    "nan",
    "9999999999999.99",
    "1e17",
    "",
    None,
]
DOUBLES = [
    0.0,
    -0.0,
    1.005,
    -25.0,
    2.675,
    1e-7,
    9e15,
    1e17,
    float("nan"),
    float("inf"),
    None,
]
DOLLAR_STRINGS = [
    "$0",
    "-$40",
    "$-40",
    "$12.99",
    "$1,234",
    "n/a",
    "$",
    "",
    " $5 ",
    "2147483647",
    "-2147483648",
    "2147483648",
    None,
]
INTEGERS = [-1, 0, 364, 365, -366, 2**31 - 1, -(2**31), None]
# The first timestamp falls in a DST gap in the time zone used by the at-scale session config.
TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 4, 1),
    datetime(2024, 4, 1, 0, 0, 0, 1),
    datetime(1800, 1, 1),
    None,
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate tables with nulls, ties, duplicates and extreme values, skewed toward one customer and one row."""
    rng = random.Random(seed)

    def maybe_replace(default, alternatives: Sequence, rate: float = 0.25):
        return rng.choice(alternatives) if rng.random() < rate else default

    def random_customer_id():
        return maybe_replace("C1", CUSTOMER_IDS, 0.65)

    def random_location():
        return maybe_replace(rng.choice(LOCATIONS), EDGE_CASE_LOCATIONS, 0.15)

    def random_time() -> tuple[int, int, int]:
        return (
            rng.choice([0, 2, 23]),
            rng.choice([0, 1, 30, 31, 59]),
            rng.choice([0, 1, 59]),
        )

    def random_audit_fields() -> dict:
        return {
            name: maybe_replace(datetime(2024, rng.randint(2, 6), 1), TIMESTAMPS, 0.5)
            for name in AUDIT_COLUMNS
        }

    def random_feed_row() -> dict:
        day = rng.choice(
            [
                "10/3/24",
                "31/7/24",
                "1/8/24",
                "02/08/2024",
                "8/8/24",
                "30/9/24",
                "1/10/24",
            ]
        )
        return make_feed_row(
            maybe_replace(
                f"T{rng.randint(200, 900)}",
                ["T007", "t5", "T5 ", "T" + "9" * 18, "T" + "9" * 19, "T0", "", None],
                0.1,
            ),
            random_customer_id(),
            customerdob=maybe_replace(
                rng.choice(["21/6/65", "21/06/1965", "3/4/90", "1/1/1800"]),
                DATE_STRINGS,
            ),
            custgender=maybe_replace(rng.choice("MF"), ["m", "F ", "X", "", None]),
            custlocation=random_location(),
            custaccountbalance=maybe_replace(str(rng.randint(1, 40)), NUMBER_STRINGS),
            transactiondate=maybe_replace(day, DATE_STRINGS, 0.15),
            transactiontime=maybe_replace(
                "{}{:02}{:02}".format(*random_time()), TIME_STRINGS, 0.15
            ),
            transactionamount_inr=maybe_replace(
                str(rng.randint(1, 5) * 25), NUMBER_STRINGS
            ),
            delivery_date=rng.choice(
                [
                    date(2024, 8, 1),
                    date(2024, 8, 2),
                    date(2024, 9, 1),
                    date(2024, 9, 30),
                    date(2024, 10, 1),
                ]
            ),
        )

    def random_campaign_row(key: int) -> dict:
        bool_fields = {
            name: rng.choice([True, False, False, None])
            for name, dtype in CAMPAIGN_COLUMNS.items()
            if dtype == BOOL
        }
        int_fields = {
            name: maybe_replace(rng.randint(1, 4), INTEGERS)
            for name, dtype in CAMPAIGN_COLUMNS.items()
            if dtype == INT
        }
        string_fields = {
            "job": maybe_replace(
                rng.choice(["clerk", "carer"]),
                ["Clerk", "𠮷" * 100, "x" * 101, "clerk" + " " * 99, "", None],
            ),
            "contact": maybe_replace("mobile", ["landline", "y" * 51, None]),
            "contact_month": maybe_replace(
                "jan", ["JAN", "jan" + " " * 9, "x" * 11, "", None]
            ),
            "poutcome": maybe_replace("declined", ["accepted", "z" * 51, None], 0.5),
            "balance": maybe_replace(f"${rng.randint(0, 30)}", DOLLAR_STRINGS),
        }
        foreign_keys = {
            name: maybe_replace(1, [2, 3, 4, 5, 6, 7, 8, 99, None], 0.6)
            for name in ("marital_id", "education_id")
        }
        return (
            {"loan_data_id": key}
            | bool_fields
            | int_fields
            | string_fields
            | foreign_keys
            | random_audit_fields()
        )

    def random_lookup_rows(key_column: str) -> list[dict]:
        labels = [
            "one",
            "not stated",
            "one",
            None,
            None,
            "w" * 51,
            "pad" + " " * 50,
            "pad" + " " * 60,
        ]
        return [
            {key_column: number, "status_value": label} | random_audit_fields()
            for number, label in enumerate(rng.sample(labels, 8), start=1)
        ]

    def random_transaction_row(number: int) -> dict:
        return {
            "transaction_id": maybe_replace(
                f"T{number}", [f"t{number}", f'T,"{number}"\\'], 0.1
            ),
            "customer_id": random_customer_id(),
            "transaction_date": maybe_replace(
                date(2024, 3, 9) + timedelta(rng.choice([0, 1, 1, 2, 8, 30, 101])),
                [date(1926, 1, 1), date(2026, 2, 28), None],
                0.1,
            ),
            "transaction_time": maybe_replace(
                "{:02}:{:02}:{:02}".format(*random_time()),
                ["24:00:00", "1:02:03", "10:00:00\n", "", None],
                0.1,
            ),
            "transaction_amount": maybe_replace(
                float(rng.choice([25, 25, 25, 30, 35, 5000])), DOUBLES, 0.15
            ),
        } | random_audit_fields()

    def random_customer_row(customer_id: str) -> dict:
        birth_dates = [
            date(1800, 1, 1),
            date(2000, 2, 29),
            date(2014, 3, 10),
            date(2026, 1, 1),
            None,
        ]
        return {
            "customer_id": customer_id,
            "birth_date": maybe_replace(date(1965, 6, 21), birth_dates, 0.6),
            "gender": maybe_replace("Male", ["Female", "Other", "male", "", None], 0.6),
            "location": random_location(),
            "account_balance": maybe_replace(float(rng.randint(1, 40)), DOUBLES),
        } | random_audit_fields()

    def random_csv_line() -> str:
        fields = [
            (random_feed_row()[name] or "")
            .replace("\n", "")
            .replace("\r", "")
            .replace("\\", "")
            for name in FIELDS
        ]
        fields = [
            '"' + text.replace('"', '\\"') + '"' if "," in text else text
            for text in fields
        ]
        return maybe_replace(
            ",".join(maybe_replace(fields, [fields[:3], [*fields, "web"]])),
            ["", "   ", "\t", HEADER_LINE, 'T1,"",x\ry'],
            0.1,
        )

    files = {
        "a.csv": [HEADER_LINE, *(random_csv_line() for _ in range(80))],
        "late header/é 100%+.csv": [
            "",
            " ",
            HEADER_LINE + ",Channel",
            *(random_csv_line() for _ in range(40)),
            "T1,C1",
            "T1,C1",
        ],
        "only header.csv": [HEADER_LINE],
        "blank.csv": ["", "  "],
        "": ["a,b", "T2,C2"],
    }
    feed_rows = [random_feed_row() for _ in range(400)]
    redelivered_rows = [
        row | {"delivery_date": date(2024, 9, 2)} for row in rng.sample(feed_rows, 40)
    ]
    campaign_rows = [random_campaign_row(key) for key in [-7, 0, 2**62, *range(1, 200)]]
    changes = [
        {"change_id": number - 20}
        | maybe_replace(
            {"is_delete": False} | random_campaign_row(key),
            [{"is_delete": True, "loan_data_id": key}],
        )
        for number, key in enumerate(
            maybe_replace(5, range(150, 230), 0.7) for _ in range(120)
        )
    ]
    tied_transaction = random_transaction_row(1) | {
        "customer_id": "C1",
        "transaction_date": date(2024, 3, 10),
        "transaction_time": "02:30:00",
        "transaction_amount": 30.0,
    }
    deletion_request_times = [
        datetime(2024, 7, 31),
        datetime(2024, 8, 1, 0, 0, 0),
        datetime(2024, 7, 25, 0, 0, 0, 1),
        datetime(2024, 3, 3, 2, 30),
        None,
    ]
    return {
        "bank_feed": feed_rows
        + redelivered_rows
        + rng.sample(feed_rows, 30)
        + [make_feed_row("T300", "C2")] * 150,
        "feed_lines": [
            {"file_name": name, "line_no": number, "line_text": text}
            for name, lines in files.items()
            for number, text in enumerate(lines, start=1)
        ],
        "education_status": random_lookup_rows("education_id"),
        "marital_status": random_lookup_rows("marital_id"),
        "marketing_campaign_deposit": campaign_rows
        + [campaign_rows[5] | {"loan_data_id": key} for key in range(300, 400)],
        "campaign_changes": changes + rng.sample(changes, 30),
        "dw_customers": [
            random_customer_row(key)
            for key in [
                *CUSTOMER_IDS[:18],
                "c1",
                "C1 ",
                "",
                *(f"C{n}" for n in range(70, 120)),
            ]
        ],
        "dw_transactions": [random_transaction_row(n) for n in range(1, 500)]
        + [tied_transaction | {"transaction_id": f"T{n}"} for n in range(1000, 1200)],
        "customer_deletions": [
            {
                "customer_id": rng.choice(["C1", "C2", "C5", "c2", "C23", None]),
                "requested_at": rng.choice(deletion_request_times),
            }
            for _ in range(25)
        ],
        "counter_slips": [random_feed_row() | {"slip_id": key} for key in range(150)],
    }
