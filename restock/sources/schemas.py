"""Declared schemas of the raw feeds and of the tables the jobs produce.

Raw fields that arrive as text stay text, so types never depend on which rows
a reader happened to sample; cleaning casts them explicitly.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, type_, True) for name, type_ in fields])


S, I, L = StringType(), IntegerType(), LongType()
MONEY, REVENUE = DecimalType(10, 2), DecimalType(20, 2)

RAW_SCHEMAS = {
    "product_catalog": _schema(("product_id", S), ("product_name", S), ("category", S), ("price", S)),
    "sales_history": _schema(("order_id", S), ("sold_at", S), ("product_id", S), ("quantity", I),
                             ("amount", S)),
    "trend_feed": _schema(("keyword", S), ("popularity", I), ("collected", S), ("category", S)),
    "click_log": _schema(("session_id", S), ("clicked_at", S), ("action", S), ("user_id", S),
                         ("product_id", S), ("received_at", TimestampNTZType())),
}

CLEAN_SCHEMAS = {
    "catalog": _schema(("product_id", S), ("product_name", S), ("category", S), ("unit_price", MONEY)),
    "sales": _schema(("order_id", S), ("sold_at", TimestampNTZType()), ("product_id", S),
                     ("quantity", I), ("amount", MONEY)),
    "trends": _schema(("keyword", S), ("popularity", I), ("category", S), ("day", DateType())),
    "clicks": _schema(("session_id", S), ("clicked_at", TimestampNTZType()), ("action", S),
                      ("user_id", S), ("product_id", S)),
}

FACT_SCHEMA = _schema(("day", DateType()), ("product_id", S), ("product_name", S), ("category", S),
                      ("unit_price", MONEY), ("units", L), ("revenue", REVENUE), ("views", L),
                      ("cart_adds", L), ("popularity", I))

FORECAST_SCHEMA = _schema(("day", DateType()), ("product_id", S), ("product_name", S), ("category", S),
                          ("unit_price", MONEY), ("demand", L), ("target_stock", L))

GATE_SCHEMA = _schema(("null_amounts", L), ("non_positive_amounts", L), ("passed", BooleanType()))
