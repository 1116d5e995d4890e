"""Profile of raw feeds: the type that fits each text column, and how many values each form has.

Read it before declaring a schema for a new feed, or to see what a type would reject.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.sources.schemas import RAW_SCHEMAS

FORMS = ("integers", "decimals", "dates", "timestamps", "others")
_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"


def text_form(value: Column) -> Column:
    """Which of ``FORMS`` a non-NULL text has, without the spaces around it."""
    text = F.trim(value)
    real_day = F.left(text, F.lit(10)).try_cast("date").isNotNull()
    return (F.when(text.rlike(r"\A[+-]?[0-9]+\z"), "integers").when(text.rlike(r"\A[+-]?[0-9]+\.[0-9]+\z"), "decimals")
            .when(text.rlike(rf"\A{_DATE}\z") & real_day, "dates")
            .when(text.rlike(rf"\A{_DATE}[T ]{_TIME}\z") & real_day, "timestamps").otherwise("others"))


def raw_feed_profile(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows, nulls, distinct values, values of each form and the narrowest fitting type of every text column.

    Equal values are counted together first, so that each distinct one is examined once.
    """
    columns = []
    for feed, rows in feeds.items():
        names = [name for name, kind in rows.dtypes if kind == "string"]
        values = rows.select(F.inline(F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).alias("value")) for n in names])))
        columns.append(values.select(F.lit(feed).alias("feed"), "*"))
    counted = reduce(DataFrame.unionByName, columns).groupBy("feed", "column_name", "value").agg(F.count("*").alias("n"))
    formed = counted.withColumn("form", F.when(F.col("value").isNotNull(), text_form(F.col("value"))))
    totals = formed.groupBy("feed", "column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.count("value").alias("distinct_values"),
        *(F.sum(F.when(F.col("form") == form, F.col("n")).otherwise(0)).alias(form) for form in FORMS))
    filled = F.col("rows") - F.col("nulls")
    fitting = (F.when(filled == 0, "text").when(F.col("integers") == filled, "integer")
               .when(F.col("integers") + F.col("decimals") == filled, "decimal").when(F.col("dates") == filled, "date")
               .when(F.col("dates") + F.col("timestamps") == filled, "timestamp").otherwise("text"))
    return totals.withColumn("inferred_type", fitting)


_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, '{f.name}' AS column_name, {f.name} AS value, trim({f.name}, ' ') AS t FROM {feed}"
    for feed, schema in RAW_SCHEMAS.items() for f in schema.fields if f.dataType.simpleString() == "string")
RAW_FEED_PROFILE_SQL = f"""
WITH formed AS (
  SELECT *, CASE WHEN value IS NULL THEN NULL
    WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN 'integers'
    WHEN regexp_full_match(t, '[+-]?[0-9]+\\.[0-9]+') THEN 'decimals'
    WHEN TRY_CAST(left(t, 10) AS DATE) IS NULL THEN 'others'
    WHEN regexp_full_match(t, '{_DATE}') THEN 'dates'
    WHEN regexp_full_match(t, '{_DATE}[T ]{_TIME}') THEN 'timestamps' ELSE 'others' END AS form
  FROM ({_VALUES_SQL})),
totals AS (
  SELECT feed, column_name, count(*) AS rows, count(*) - count(value) AS nulls, count(DISTINCT value) AS distinct_values,
         {', '.join(f"count(*) FILTER (WHERE form = '{form}') AS {form}" for form in FORMS)}
  FROM formed GROUP BY ALL)
SELECT *, CASE WHEN rows = nulls THEN 'text' WHEN integers = rows - nulls THEN 'integer'
  WHEN integers + decimals = rows - nulls THEN 'decimal' WHEN dates = rows - nulls THEN 'date'
  WHEN dates + timestamps = rows - nulls THEN 'timestamp' ELSE 'text' END AS inferred_type
FROM totals
"""
