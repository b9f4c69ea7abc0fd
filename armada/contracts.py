"""Declared contracts of the raw tables and marts: keys, required columns and
maximum text lengths (in Unicode characters).

Parquet has no primary keys, NOT NULL or VARCHAR limits, so jobs audit these
rules themselves (see :mod:`armada.operators.constraints`) before publishing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableContract:
    name: str
    schema: T.StructType
    key: tuple[str, ...]
    required: tuple[str, ...]
    max_length: dict[str, int] = field(default_factory=dict)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, L, D, I, TS = T.StringType(), T.LongType(), T.DateType(), T.IntegerType(), T.TimestampNTZType()

# Raw tables as delivered: dates of birth, prices and created_at are text.
CUSTOMERS_RAW = TableContract(
    "customers_raw",
    _schema(("id", L), ("name", S), ("dob", S), ("created_at", S)),
    key=("id",),
    required=("id", "name", "created_at"),
    max_length={"name": 255},
)
SALES_RAW = TableContract(
    "sales_raw",
    _schema(("vin", S), ("customer_id", L), ("model", S), ("invoice_date", D), ("price", S), ("created_at", S)),
    key=("vin",),
    required=("vin", "customer_id", "model", "invoice_date", "price", "created_at"),
    max_length={"vin": 20, "model": 100},
)
AFTER_SALES_RAW = TableContract(
    "after_sales_raw",
    _schema(
        ("service_ticket", S), ("vin", S), ("customer_id", L), ("model", S),
        ("service_date", D), ("service_type", S), ("created_at", S),
    ),
    key=("service_ticket",),
    required=("service_ticket", "vin", "customer_id", "model", "service_date", "service_type", "created_at"),
    max_length={"service_ticket": 20, "vin": 20, "model": 100, "service_type": 10},
)
CUSTOMER_ADDRESS = TableContract(
    "customer_address",
    _schema(
        ("id", L), ("customer_id", L), ("address", S), ("city", S), ("province", S),
        ("created_at", S), ("file_name", S),
    ),
    key=("id",),
    required=("id", "customer_id", "file_name"),
    max_length={"city": 255, "province": 255},
)

# Typed tables after cleaning and seeding.
CUSTOMERS = TableContract(
    "customers_raw",
    _schema(("id", L), ("name", S), ("dob", D), ("created_at", TS)),
    key=("id",),
    required=("id", "name", "created_at"),
    max_length={"name": 255},
)
SALES = TableContract(
    "sales_raw",
    _schema(("vin", S), ("customer_id", L), ("model", S), ("invoice_date", D), ("price", L), ("created_at", TS)),
    key=("vin",),
    required=("vin", "customer_id", "model", "invoice_date", "price", "created_at"),
    max_length={"vin": 20, "model": 100},
)
AFTER_SALES = TableContract(
    "after_sales_raw",
    _schema(
        ("service_ticket", S), ("vin", S), ("customer_id", L), ("model", S),
        ("service_date", D), ("service_type", S), ("created_at", TS),
    ),
    key=("service_ticket",),
    required=AFTER_SALES_RAW.required,
    max_length=AFTER_SALES_RAW.max_length,
)
ADDRESS_TABLE = TableContract(
    "customer_address",
    _schema(("id", L), ("customer_id", L), ("address", S), ("city", S), ("province", S), ("created_at", TS)),
    key=("id",),
    required=("id", "customer_id"),
    max_length={"city": 255, "province": 255},
)

# Marts.
SALES_MONTHLY = TableContract(
    "sales_monthly",
    _schema(("periode", S), ("class", S), ("model", S), ("total_sales", L), ("last_updated", TS)),
    key=("periode", "class", "model"),
    required=("periode", "class", "model", "total_sales", "last_updated"),
    max_length={"periode": 7, "class": 10, "model": 100},
)
CUSTOMER_SERVICE_YEARLY = TableContract(
    "customer_service_yearly",
    _schema(
        ("periode", S), ("vin", S), ("customer_name", S), ("address", S),
        ("count_service", I), ("priority", S), ("last_updated", TS),
    ),
    key=("periode", "vin"),
    required=("periode", "vin", "customer_name", "count_service", "priority", "last_updated"),
    max_length={"periode": 4, "vin": 20, "customer_name": 255, "priority": 10},
)

RAW_CONTRACTS = (CUSTOMERS_RAW, SALES_RAW, AFTER_SALES_RAW, CUSTOMER_ADDRESS)
