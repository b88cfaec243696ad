"""Declared schemas and integrity rules of the eleven theatre-network tables.

A company and its home hall share one id. Money is ``decimal(15,2)`` and
stored signed: costs negative, income positive. Budgets are ``decimal(18,2)``
so that they can grow past ten million without overflowing under ANSI mode.
Nothing here is inferred from data: every reader applies these schemas.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)
AMOUNT = T.DecimalType(18, 2)
FACTOR = T.DecimalType(3, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "halls": _struct(
        ("hall_id", T.LongType()),
        ("hall_name", T.StringType()),
        ("capacity", T.IntegerType()),
        ("city", T.StringType()),
    ),
    "companies": _struct(
        ("company_id", T.LongType()),
        ("company_name", T.StringType()),
        ("capacity", T.IntegerType()),
        ("budget", AMOUNT),
        ("budget_date", T.DateType()),
    ),
    "shows": _struct(
        ("show_id", T.LongType()),
        ("show_name", T.StringType()),
        ("company_id", T.LongType()),
    ),
    "customers": _struct(
        ("customer_id", T.LongType()),
        ("customer_name", T.StringType()),
        ("age", T.IntegerType()),
        ("status", T.StringType()),
        ("status_id", T.IntegerType()),
    ),
    "tickets": _struct(
        ("ticket_id", T.LongType()),
        ("tariff", T.StringType()),
        ("price", MONEY),
        ("show_id", T.LongType()),
        ("company_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("status", T.StringType()),
    ),
    "performances": _struct(
        ("perf_date", T.DateType()),
        ("show_id", T.LongType()),
        ("company_id", T.LongType()),
        ("hall_id", T.LongType()),
        ("capacity", T.IntegerType()),
        ("travel", MONEY),
        ("fees", MONEY),
        ("global_price", MONEY),
        ("production", MONEY),
        ("arrival_seq", T.LongType()),
    ),
    "admissions": _struct(
        ("perf_date", T.DateType()),
        ("ticket_id", T.LongType()),
        ("price", MONEY),
        ("show_id", T.LongType()),
        ("company_id", T.LongType()),
        ("hall_id", T.LongType()),
        ("capacity", T.IntegerType()),
        ("recorded_at", T.TimestampType()),
    ),
    "payments": _struct(
        ("paid_date", T.DateType()),
        ("ticket_id", T.LongType()),
        ("price", MONEY),
        ("show_id", T.LongType()),
        ("company_id", T.LongType()),
    ),
    "donors": _struct(
        ("donor_id", T.LongType()),
        ("donor_name", T.StringType()),
    ),
    "donations": _struct(
        ("donor_id", T.LongType()),
        ("company_id", T.LongType()),
        ("amount", MONEY),
        ("duration", T.IntegerType()),
        ("start_date", T.DateType()),
    ),
    "calendar": _struct(("day", T.DateType())),
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)

# The date column that partitions each dated fact table by year when stored.
DATED_FACTS: dict[str, str] = {
    "performances": "perf_date",
    "admissions": "perf_date",
    "payments": "paid_date",
}

# The natural key that links admissions to the performance they belong to.
PERF: list[str] = ["perf_date", "show_id", "company_id", "hall_id"]

# Primary and unique keys, in checking order. The first key of a table is its
# primary key; the others are unique keys or the single-column ids that the
# composite keys imply.
KEYS: list[tuple[str, tuple[str, ...]]] = [
    ("calendar", ("day",)),
    ("donors", ("donor_id",)),
    ("donors", ("donor_name",)),
    ("customers", ("customer_id", "status")),
    ("halls", ("hall_id", "capacity")),
    ("halls", ("hall_name",)),
    ("halls", ("hall_id",)),
    ("companies", ("company_id",)),
    ("companies", ("company_id", "capacity")),
    ("companies", ("company_name",)),
    ("shows", ("show_id", "company_id")),
    ("tickets", ("ticket_id", "price", "show_id", "company_id")),
    ("tickets", ("ticket_id",)),
    ("donations", ("donor_id", "company_id")),
    ("payments", ("paid_date", "ticket_id", "price", "show_id", "company_id")),
    ("performances", ("perf_date", "show_id", "company_id", "hall_id", "capacity")),
    ("admissions", ("perf_date", "ticket_id", "price", "show_id", "company_id", "hall_id", "capacity")),
]

# Foreign keys as (child, child columns, parent, parent columns).
FOREIGN_KEYS: list[tuple[str, tuple[str, ...], str, tuple[str, ...]]] = [
    ("companies", ("company_id", "capacity"), "halls", ("hall_id", "capacity")),
    ("shows", ("company_id",), "companies", ("company_id",)),
    ("tickets", ("show_id", "company_id"), "shows", ("show_id", "company_id")),
    ("tickets", ("customer_id", "status"), "customers", ("customer_id", "status")),
    ("donations", ("donor_id",), "donors", ("donor_id",)),
    ("donations", ("company_id",), "companies", ("company_id",)),
    ("payments", ("paid_date",), "calendar", ("day",)),
    ("payments", ("ticket_id", "price", "show_id", "company_id"), "tickets", ("ticket_id", "price", "show_id", "company_id")),
    ("performances", ("perf_date",), "calendar", ("day",)),
    ("performances", ("show_id", "company_id"), "shows", ("show_id", "company_id")),
    ("performances", ("hall_id", "capacity"), "halls", ("hall_id", "capacity")),
    ("admissions", ("perf_date",), "calendar", ("day",)),
    ("admissions", ("ticket_id", "price", "show_id", "company_id"), "tickets", ("ticket_id", "price", "show_id", "company_id")),
    ("admissions", ("hall_id", "capacity"), "halls", ("hall_id", "capacity")),
]

# Columns declared NOT NULL beyond the primary keys.
REQUIRED: dict[str, tuple[str, ...]] = {
    "shows": ("company_id",),
    "tickets": ("customer_id",),
}

# Text columns are declared as 50 characters wide.
MAX_TEXT = 50


def primary_key(table: str) -> tuple[str, ...]:
    """The first key declared for ``table``."""
    return next(cols for name, cols in KEYS if name == table)


def not_null_columns(table: str) -> tuple[str, ...]:
    """Primary-key columns plus required columns, without repeats, in order."""
    cols = list(primary_key(table))
    for col in REQUIRED.get(table, ()):
        if col not in cols:
            cols.append(col)
    return tuple(cols)


def string_columns(table: str) -> tuple[str, ...]:
    return tuple(f.name for f in SCHEMAS[table].fields if isinstance(f.dataType, T.StringType))


def date_columns(table: str) -> tuple[str, ...]:
    return tuple(f.name for f in SCHEMAS[table].fields if isinstance(f.dataType, T.DateType))
