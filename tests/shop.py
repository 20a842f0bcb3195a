"""Test data builders. All customers, sales and malformed records are synthetic."""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import zip_longest
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

HOME_COUNTRY = "United Kingdom"
NUM_TREES = 20
CSV_HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)

_TIMESTAMP_TYPE = pa.timestamp("us")
LINE_SCHEMA = pa.schema(
    {
        "invoice_no": pa.int64(),
        "stock_code": pa.string(),
        "description": pa.string(),
        "quantity": pa.int64(),
        "invoice_ts": _TIMESTAMP_TYPE,
        "unit_price": pa.decimal128(18, 4),
        "customer_id": pa.int64(),
        "country": pa.string(),
    }
)
FEED = pa.schema([("line_id", pa.int64()), ("sent_at", _TIMESTAMP_TYPE), *LINE_SCHEMA])
DELIVERIES = pa.schema(
    {
        "file_id": pa.int64(),
        "file_name": pa.string(),
        "delivered_at": _TIMESTAMP_TYPE,
        "content": pa.binary(),
    }
)
WINDOW_SCHEMA = pa.schema(
    [("window_id", pa.int64()), ("task_name", pa.string())]
    + [(bound, _TIMESTAMP_TYPE) for bound in ("start_ts", "cutoff_ts", "end_ts")]
)
TABLE_SCHEMAS = {
    "invoice_lines": LINE_SCHEMA,
    "invoice_feed": FEED,
    "invoice_files": DELIVERIES,
    "study_windows": WINDOW_SCHEMA,
}


def make_line(
    customer_id,
    invoice_ts,
    quantity=1,
    price="10",
    country=HOME_COUNTRY,
    description="MUG",
) -> dict:
    return {
        "invoice_no": 1,
        "stock_code": "A-1",
        "description": description,
        "quantity": quantity,
        "invoice_ts": (
            datetime.fromisoformat(invoice_ts)
            if isinstance(invoice_ts, str)
            else invoice_ts
        ),
        "unit_price": None if price is None else Decimal(price),
        "customer_id": customer_id,
        "country": country,
    }


def make_message(
    line_id: int, line: dict, sent_at: str | datetime = "2012-04-01"
) -> dict:
    sent_at = datetime.fromisoformat(sent_at) if isinstance(sent_at, str) else sent_at
    return {"line_id": line_id, "sent_at": sent_at, **line}


def make_delivery(file_id: int, file_name: str, text: str) -> dict:
    values = (
        file_id,
        file_name,
        datetime(2012, 1, 1) + timedelta(hours=file_id),
        text.encode("latin-1"),
    )
    return dict(zip(DELIVERIES.names, values))


def window(window_id: int, task_name: str, *bounds: str) -> dict:
    return dict(
        zip(
            WINDOW_SCHEMA.names,
            (window_id, task_name, *map(datetime.fromisoformat, bounds)),
        )
    )


def to_csv_text(lines: list[dict], line_terminator: str = "\n") -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_terminator)
    writer.writerows([CSV_HEADER.split(","), *(line.values() for line in lines)])
    return buffer.getvalue().encode("latin-1", "replace").decode("latin-1")


def create_df(spark, rows: list[dict], schema: pa.Schema = LINE_SCHEMA):
    spark_types = {
        _TIMESTAMP_TYPE: "timestamp_ntz",
        pa.int64(): "bigint",
        pa.decimal128(18, 4): "decimal(18,4)",
    }
    ddl_schema = ", ".join(
        f"{field.name} {spark_types.get(field.type, field.type)}" for field in schema
    )
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema), ddl_schema)


def write_table(path: Path, rows: list[dict], schema: pa.Schema = LINE_SCHEMA) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)
    return str(path)


def write_tables(folder: Path, *tables: list[dict]) -> str:
    """Write one Parquet file per table, in TABLE_SCHEMAS order. Omitted tables are written empty."""
    for (name, schema), rows in zip_longest(
        TABLE_SCHEMAS.items(), tables, fillvalue=[]
    ):
        write_table(folder / f"{name}.parquet", rows, schema)
    return str(folder)


def read_table(folder: str, name: str = "invoice_lines") -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def generate_regular_sales(
    num_customers: int, start: str, end: str, seed: int = 7
) -> list[dict]:
    """Generate sales for three customer profiles with stable cadence and spend for models to learn."""
    rng = random.Random(seed)
    sales = []
    for customer_id in range(1000, 1000 + num_customers):
        interval_days, spend = [(8, 900), (33, 700), (20, 10)][customer_id % 3]
        end_ts = datetime.fromisoformat(
            "2011-07-10" if spend == 10 and customer_id % 4 else end
        )
        country = (
            HOME_COUNTRY
            if customer_id % 10
            else rng.choice(["France", "Réunion", "日本"])
        )
        invoice_ts = datetime.fromisoformat(start) + timedelta(
            minutes=rng.randrange(interval_days * 1440)
        )
        while invoice_ts < end_ts:
            price = Decimal(round(spend * rng.uniform(9_000, 11_000))) / 10_000
            sales += [
                make_line(customer_id, invoice_ts, 1, price, country)
            ] * rng.choice([1, 1, 2])
            invoice_ts += timedelta(
                days=interval_days, minutes=rng.randrange(-4000, 4000)
            )
    return sales


def make_edge_case_sales() -> list[dict]:
    """Build sales with nulls, returns, country name variants, and boundary or DST-gap timestamps."""
    bounds = ["2011-03-01", "2011-06-01", "2011-09-01", "2011-12-01"]
    countries = [
        None,
        "",
        "UK",
        "united kingdom",
        " United Kingdom",
        "United\xa0Kingdom",
    ]
    return [
        make_line(1, None, 2, "3.5"),
        make_line(2, "2011-04-02 10:00", None, None, description=None),
        make_line(3, "2011-05-05 09:00", -3, "0.3333"),
        make_line(3, "2011-07-05 09:00", -1, "99.9999"),
        make_line(4, "2010-07-06 10:00", 5),
        make_line(4, "2010-07-07 10:00", -5),
        make_line(5, "2010-09-06 10:00", 1, "-4", "Réunion"),
        make_line(6, "2011-03-27 01:30", 0, "0"),
        make_line(6, "2011-09-27 01:45"),
        make_line(6, None, 7),
        make_line(999, "2011-08-30 23:00"),
        make_line(999, "2011-09-20 01:00"),
        make_line(
            5_000_000_007, "2011-04-01 12:00", 80_000, description='6" LID, ' * 1200
        ),
        make_line(5_000_000_007, "2011-04-01 12:30", -80_000),
        make_line(-8, "2011-05-31 23:59:59"),
        make_line(None, "2011-12-12 18:00"),
        make_line(None, "2010-11-12 18:00", None),
        make_line(None, None, None, None, None),
        make_line(None, None, None, None, None),
        *(make_line(7, bound) for bound in bounds),
        *(make_line(9, "2011-04-04 08:00", country=country) for country in countries),
    ]


def generate_tables() -> tuple[list[dict], ...]:
    """Generate the ledger, feed, deliveries and study windows. One customer has a third of the lines."""
    rng = random.Random(11)
    ledger_cutoff = datetime(2011, 12, 12)
    sales = generate_regular_sales(330, "2010-12-01", "2012-04-03")
    minute_offsets = (rng.randrange(480 * 1440) for _ in range(len(sales) // 2))
    sales += [
        make_line(77, datetime(2010, 12, 1) + timedelta(minutes=m), 3, "40")
        for m in minute_offsets
    ]
    rng.shuffle(sales)
    ledger = [
        sale for sale in sales[200:] if sale["invoice_ts"] < ledger_cutoff
    ] + make_edge_case_sales()

    feed_sales = [sale for sale in sales[200:] if sale["invoice_ts"] >= ledger_cutoff]
    feed_sales += [
        *sales[:200],
        *make_edge_case_sales()[::2],
        make_line(12, "2012-01-01"),
        make_line(13, None),
    ]
    delays = [timedelta(hours=hours) for hours in (-5, 0, 0, 1, 48, 48.01, 900)]
    feed = [
        make_message(
            line_id, sale, (sale["invoice_ts"] or ledger_cutoff) + rng.choice(delays)
        )
        for line_id, sale in enumerate(feed_sales)
    ]
    feed += rng.choices(feed, k=300)
    rng.shuffle(feed)

    malformed_csv = '1,A,too short\n1,A,B,1,2/30/2011 8:05,1,1,X\n1,A,B,six,,1,1,X\n1,A,"open,1,,1,1,X'
    csv_parts = [to_csv_text(ledger[n::4], "\r\n" if n % 2 else "\n") for n in range(4)]
    deliveries = [
        make_delivery(9, "a.csv", csv_parts[0] + "\n" + malformed_csv),
        make_delivery(2, "b.csv", csv_parts[1][:5000]),
        make_delivery(3, "c.csv", csv_parts[2] + CSV_HEADER),
        make_delivery(4, "withdrawn.csv", csv_parts[2]),
        make_delivery(5, "header-only.csv", CSV_HEADER),
        make_delivery(6, "b.csv", csv_parts[1]),
        make_delivery(7, "withdrawn.csv", ""),
        make_delivery(8, "A.csv", csv_parts[3]),
        make_delivery(1, "a.csv", csv_parts[0][:777]),
    ]
    windows = [
        window(1, "ltv", "2011-03-01", "2011-06-01", "2011-12-01"),
        window(2, "ltv", "2011-01-10 12:00", "2011-04-01 12:15", "2011-09-27 01:45"),
        window(3, "ltv", "2015-01-01", "2015-04-01", "2015-10-01"),
        window(4, "LTV", "2011-03-01", "2011-06-01", "2011-12-01"),
        window(9, "ltv", "2011-03-01", "2011-06-01", "2011-04-01"),
        window(7, "next_purchase", "2011-03-01", "2011-09-01", "2011-12-01"),
        window(5, "next_purchase", "2010-12-01", "2011-06-01", "2011-09-01"),
        window(6, "next_purchase", "2011-01-15", "2011-07-15 13:00", "2011-10-15"),
    ]
    return ledger, feed, deliveries, windows
