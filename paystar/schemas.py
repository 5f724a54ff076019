"""Declared schemas: the payment record, its invoice payload, and the four star tables.

One ``TableSpec`` per star table drives column order, stored types, the column contract
(required columns and unsigned ranges) and the storage sort key.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The 16 fields of a payment record, in record order, with their declared types.
RECORD_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", T.IntegerType()),
    ("total_amount", T.FloatType()),
    ("status", T.IntegerType()),
    ("invoices", T.StringType()),
    ("types", T.StringType()),
    ("meta_data", T.StringType()),
    ("types_status", T.StringType()),
    ("payment_type_id", T.IntegerType()),
    ("user_id", T.IntegerType()),
    ("payment_user_id", T.IntegerType()),
    ("payment_email", T.StringType()),
    ("school_id", T.IntegerType()),
    ("semester_id", T.IntegerType()),
    ("payment_order_id", T.IntegerType()),
    ("currency_code", T.StringType()),
    ("created", T.StringType()),
]
RECORD_COLUMNS = [name for name, _ in RECORD_FIELDS]
RECORD_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RECORD_FIELDS])
INTEGER_FIELDS = [n for n, t in RECORD_FIELDS if isinstance(t, T.IntegerType)]

# Columns a payment_records row carries besides the 16 record fields.
LOG_COLUMNS = ["log_file", "logged_at"]
RAW_RECORD_COLUMNS = RECORD_COLUMNS + LOG_COLUMNS


def _line(id_name: str) -> T.StructType:
    return T.StructType([
        T.StructField(id_name, T.StringType(), True),
        T.StructField("amount", T.StringType(), True),
    ])


# The invoice payload. Every leaf is text; undeclared members are ignored.
PAYLOAD_SCHEMA = T.StructType([
    T.StructField("claims", T.ArrayType(_line("claim_id")), True),
    T.StructField("fees_payments", T.ArrayType(_line("fee_id")), True),
    T.StructField("gifts", _line("gift_id"), True),
])
DECLARED_PAYLOAD_MEMBERS = ["fees_payments", "claims", "gifts"]


@dataclass(frozen=True)
class TableSpec:
    """One star table: stored columns and types, contract rules and sort key."""

    name: str
    columns: list[tuple[str, T.DataType]]
    nullable: frozenset[str] = field(default_factory=frozenset)
    # column -> inclusive upper bound for the unsigned range rule (lower bound is 0)
    ranges: dict[str, int] = field(default_factory=dict)
    sort_key: tuple[str, ...] = ()
    # extra columns that split range partitions of a coarse sort key across writers
    cluster_key: tuple[str, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def required(self) -> list[str]:
        return [n for n in self.column_names if n not in self.nullable]

    def ddl(self) -> str:
        return ", ".join(f"{n} {t.simpleString().upper()}" for n, t in self.columns)


_U64 = 2**63 - 1  # values are at most 32-bit here; only the sign matters for UInt64
_U8 = 255
_U16 = 65535

PAYMENTS_FACT = TableSpec(
    name="payments_fact",
    columns=[
        ("id", T.LongType()),
        ("school_id", T.LongType()),
        ("semester_id", T.LongType()),
        ("currency_code", T.StringType()),
        ("total_amount", T.DoubleType()),
        ("status", T.ShortType()),
        ("fee_amount", T.DoubleType()),
        ("claim_amount", T.DoubleType()),
        ("gift_amount", T.DoubleType()),
        ("payment_type_id", T.LongType()),
        ("user_id", T.LongType()),
        ("payment_order_id", T.LongType()),
        ("created", T.StringType()),
    ],
    nullable=frozenset({"fee_amount", "claim_amount", "gift_amount", "payment_order_id"}),
    ranges={
        "id": _U64, "school_id": _U64, "semester_id": _U64, "status": _U8,
        "payment_type_id": _U64, "user_id": _U64, "payment_order_id": _U64,
    },
    sort_key=("id",),
)

# The order in which the fact is built, before conversion to the stored order.
FACT_BUILD_ORDER = [
    "id", "total_amount", "status", "fee_amount", "claim_amount", "gift_amount",
    "payment_type_id", "user_id", "payment_order_id", "school_id", "semester_id",
    "currency_code", "created",
]

USER_DIM = TableSpec(
    name="user_dim",
    columns=[
        ("user_id", T.LongType()),
        ("payment_user_id", T.LongType()),
        ("payment_email", T.StringType()),
        ("created", T.StringType()),
    ],
    ranges={"user_id": _U64, "payment_user_id": _U64},
    sort_key=("user_id",),
)

TIME_DIM = TableSpec(
    name="time_dim",
    columns=[
        ("day", T.DateType()),
        ("month", T.ShortType()),
        ("year", T.IntegerType()),
        ("quarter", T.ShortType()),
        ("created", T.StringType()),
    ],
    ranges={"month": _U8, "year": _U16, "quarter": _U8},
    sort_key=("year",),
    # a year holds many rows; ordering within it by day spreads it over many writers
    cluster_key=("day",),
)

INVOICE_DIM = TableSpec(
    name="invoice_dim",
    columns=[
        ("id", T.LongType()),
        ("type", T.StringType()),
        ("entity_id", T.StringType()),
        ("amount", T.DoubleType()),
    ],
    ranges={"id": _U64},
    sort_key=("id", "type"),
)

STAR_TABLES: dict[str, TableSpec] = {
    t.name: t for t in (PAYMENTS_FACT, USER_DIM, TIME_DIM, INVOICE_DIM)
}
STAR_TABLE_ORDER = ["payments_fact", "user_dim", "time_dim", "invoice_dim"]
