"""Incremental maintenance of the clean sales table and of the demand fact.

Neither needs a transactional table format. Both keep idempotent, per-batch
outputs (dynamic partition overwrite keyed by batch id) plus a record of what
is done, so a batch that is redone after a stop, or merged twice, rewrites the
same files and changes nothing.

Fact merge. Sales and clicks of each batch are reduced to daily partial
aggregates, stored per batch and per product bucket. A fact row depends only
on its product's activity (sales and clicks), its catalog rows and the trend
readings of its category and day. So the activity of the buckets a batch touches
is recomputed from their stored partials, and the fact is rewritten in those
buckets and in others only where catalog rows or readings differ from the ones
last used. Buckets are swapped in with a dynamic partition overwrite; the rest are
not written. This inserts new rows, replaces changed ones and deletes rows that no
longer exist (a product's first valid sale removes its click-only days, a product
that leaves the catalog takes its rows with it). ``FactStore.compact`` folds the
partials of merged batches into a per-bucket base, after which rebuilds read the
base and only newer partials; batches must then be merged in increasing id order.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.functions import event_day
from restock.operators import clean, facts
from restock.sources.schemas import RAW_SCHEMAS
from restock.streaming.batches import feed_stream, read_table, run_until_caught_up, write_batch

DEFAULT_BUCKETS = 64
PARTIAL_KEYS = ("bucket", "day", "product_id")
# Declared, since a batch may hold only sales or only clicks and store no file for the other.
PARTIAL_SCHEMAS = {
    "sales": "day date, product_id string, units long, revenue decimal(20,2), quantity_rows long, batch_id int, bucket int",
    "clicks": "day date, product_id string, views long, cart_adds long, batch_id int, bucket int",
}
SALES_SUMS = ("units", "revenue", "quantity_rows")
CLICK_SUMS = ("views", "cart_adds")


def product_bucket(col: str = "product_id", buckets: int = DEFAULT_BUCKETS):
    """Stable bucket of a product id, used to partition the fact and its partials."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def _done_batches(spark: SparkSession, path: str) -> set[int]:
    try:
        return {r[0] for r in spark.read.parquet(path).select("batch_id").distinct().collect()}
    except AnalysisException as exc:  # no batch recorded yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return set()
        raise


def _record_done(spark: SparkSession, path: str, batch_id: int) -> None:
    record = spark.range(1).select(F.lit(True).alias("merged"), F.lit(batch_id).alias("batch_id"))
    record.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def _changed(new: DataFrame, old: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct ``keys`` of the rows that one table holds more often than the other."""
    signed = new.withColumn("sign", F.lit(1)).unionByName(old.select(new.columns).withColumn("sign", F.lit(-1)))
    return signed.groupBy(new.columns).agg(F.sum("sign").alias("more")).where("more != 0").select(keys).distinct()


class FactStore:
    """A demand fact kept current by merging batches of raw sales and clicks and new catalogs and trend readings.

    ``root`` holds ``partials/sales``, ``partials/clicks`` (per batch and bucket),
    ``activity`` and ``fact`` (per bucket), ``reference/catalog`` and
    ``reference/trends`` (the tables that the fact was made with, by step),
    ``merged`` (one record per merged batch) and ``versions`` (one per merged
    version of the reference tables).
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets

    def merged_batches(self) -> set[int]:
        """Batch ids already merged into the stored fact."""
        return _done_batches(self.spark, f"{self.root}/merged")

    def merged_versions(self) -> set[int]:
        """Versions of the catalog and trends already merged by ``merge_reference``."""
        return _done_batches(self.spark, f"{self.root}/versions")

    def merge(self, batch_id: int, raw_sales: DataFrame, raw_clicks: DataFrame, catalog: DataFrame,
              trends: DataFrame) -> None:
        """Merge one batch of raw sales and clicks; ``catalog`` and ``trends`` are the clean tables, whole."""
        base = read_table(self.spark, f"{self.root}/base/sales")
        folded = base.agg(F.max("upto")).first()[0] if base is not None else None
        if folded is not None and batch_id <= folded and batch_id not in self.merged_batches():
            raise ValueError(f"batch {batch_id} is older than the compacted base; merge batches in increasing order")
        sales_partial = (clean.clean_sales(raw_sales).groupBy(event_day("sold_at").alias("day"), "product_id")
                         .agg(F.sum("quantity").alias("units"), F.sum("amount").alias("revenue"),
                              F.count("quantity").alias("quantity_rows")))
        clicks_partial = facts.daily_clicks(clean.clean_clicks(raw_clicks))
        for name, partial in (("sales", sales_partial), ("clicks", clicks_partial)):
            (partial.withColumn("bucket", product_bucket(buckets=self.buckets)).hint("rebalance", "bucket")
             .withColumn("batch_id", F.lit(batch_id))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id", "bucket").parquet(f"{self.root}/partials/{name}"))
        new = F.col("batch_id") == batch_id
        touched = self._listed(self._partials("sales").where(new), self._partials("clicks").where(new))
        self._rebuild_activity(touched, batch_id)
        self._refresh(touched, catalog, trends)
        _record_done(self.spark, f"{self.root}/merged", batch_id)

    def merge_reference(self, version: int, catalog: DataFrame, trends: DataFrame) -> None:
        """Bring the stored fact up to date with new clean ``catalog`` and ``trends`` tables, whole.

        Only buckets with a product or category-day that changed are rewritten, from
        their stored activity. A version that is already merged changes nothing.
        """
        if version not in self.merged_versions():
            self._refresh([], catalog, trends)
            _record_done(self.spark, f"{self.root}/versions", version)

    def _listed(self, *tables: DataFrame) -> list[int]:
        """The buckets in ``tables``, of which there are ``self.buckets`` at most."""
        return sorted({r["bucket"] for t in tables for r in t.select("bucket").distinct().collect()})

    def _partials(self, name: str) -> DataFrame:
        return self.spark.read.schema(PARTIAL_SCHEMAS[name]).parquet(f"{self.root}/partials/{name}")

    def _totals(self, name: str, sums: tuple[str, ...], batch_id: int | None = None) -> DataFrame:
        """Per (bucket, day, product) rows of merged batches and ``batch_id``: the latest base plus newer partials."""
        batches = self.spark.createDataFrame([] if batch_id is None else [(batch_id,)], "batch_id int")
        merged = read_table(self.spark, f"{self.root}/merged")
        if merged is not None:
            batches = batches.unionByName(merged.select("batch_id"))
        # Without the hint a batch's rows would all meet in the one task of their batch id.
        partials = self._partials(name).join(F.broadcast(batches), "batch_id", "left_semi")
        base = read_table(self.spark, f"{self.root}/base/{name}")
        upto = base.agg(F.max("upto")).first()[0] if base is not None else None
        if upto is None:
            return partials.select(*PARTIAL_KEYS, *sums)
        return (base.where(F.col("upto") == upto).select(*PARTIAL_KEYS, *sums)
                .unionByName(partials.where(F.col("batch_id") > upto).select(*PARTIAL_KEYS, *sums)))

    def _swap_in(self, rows: DataFrame, name: str) -> None:
        """Replace the buckets of the table ``name`` that ``rows`` holds."""
        (rows.hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(f"{self.root}/{name}"))

    def _rebuild_activity(self, touched: list[int], batch_id: int) -> None:
        inside = F.col("bucket").isin(touched)
        day_sales = (self._totals("sales", SALES_SUMS, batch_id).where(inside).groupBy("day", "product_id")
                     .agg(F.sum("units").alias("units"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
                          F.sum("quantity_rows").alias("quantity_rows"))
                     .select("day", "product_id",
                             F.when(F.col("quantity_rows") > 0, F.col("units")).alias("units"), "revenue"))
        day_clicks = (self._totals("clicks", CLICK_SUMS, batch_id).where(inside).groupBy("day", "product_id")
                      .agg(F.sum("views").alias("views"), F.sum("cart_adds").alias("cart_adds")))
        activity = facts.product_day_activity(day_sales, day_clicks)
        self._swap_in(activity.withColumn("bucket", product_bucket(buckets=self.buckets)), "activity")

    def _refresh(self, touched: list[int], catalog: DataFrame, trends: DataFrame) -> None:
        """Rewrite the fact in the ``touched`` buckets and wherever the catalog or the trends changed.

        The new tables are stored as a step before the fact is written and the step
        is recorded after it. A refresh that was stopped between the two may have left
        rows of its step, so the next one compares with every step since the last
        recorded one.
        """
        activity = read_table(self.spark, f"{self.root}/activity")
        if activity is None:
            return
        new = {"catalog": catalog.select("product_id", "product_name", "category", "unit_price"),
               "trends": trends.select("category", "day", "popularity")}
        done = max(_done_batches(self.spark, f"{self.root}/reference/done"), default=None)
        steps = sorted(_done_batches(self.spark, f"{self.root}/reference/catalog"))
        compared = [s for s in steps if done is not None and s >= done]
        touched = set(touched) if compared else set(self._listed(activity))
        fact = read_table(self.spark, f"{self.root}/fact") if compared else None
        differs = not compared
        for step in compared:
            old = {name: self.spark.read.schema(rows.schema).parquet(f"{self.root}/reference/{name}/batch_id={step}")
                   for name, rows in new.items()}
            for name, keys, table in (("catalog", ["product_id"], activity), ("trends", ["category", "day"], fact)):
                changed = _changed(new[name], old[name], keys).checkpoint()
                if not changed.isEmpty():
                    differs = True
                    touched |= set(self._listed(table.join(changed, keys, "left_semi")))
        if differs:
            step = max(steps, default=-1) + 1
            for name, rows in new.items():
                rows.write.mode("overwrite").parquet(f"{self.root}/reference/{name}/batch_id={step}")
        self._write_fact(sorted(touched), activity, **new)
        if differs:
            _record_done(self.spark, f"{self.root}/reference/done", step)

    def _write_fact(self, touched: list[int], activity: DataFrame, catalog: DataFrame, trends: DataFrame) -> None:
        """Write the fact's ``touched`` buckets, each with a row without a product, so that empty ones are replaced too."""
        if not touched:
            return
        rows = facts.attach_trends(facts.attach_catalog(catalog, activity.where(F.col("bucket").isin(touched))), trends)
        marks = self.spark.createDataFrame([(b,) for b in touched], "bucket int")
        self._swap_in(rows.select(*facts.FACT_COLUMNS, "bucket").unionByName(marks, allowMissingColumns=True), "fact")

    def compact(self) -> None:
        """Fold the partials of every merged batch into a new base version.

        Later rebuilds read the base and only the partials of newer batches.
        Nothing is removed; older partials and bases are left for retention.
        Batches merged afterwards must have larger ids than those folded.
        """
        merged = read_table(self.spark, f"{self.root}/merged")
        if merged is None:
            return
        latest = merged.agg(F.max("batch_id")).first()[0]
        for name, sums in (("sales", SALES_SUMS), ("clicks", CLICK_SUMS)):
            totals = (self._totals(name, sums).groupBy(*PARTIAL_KEYS)
                      .agg(*[F.sum(c).alias(c) for c in sums]).checkpoint())
            (totals.withColumn("upto", F.lit(latest)).hint("rebalance", "bucket")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("upto", "bucket").parquet(f"{self.root}/base/{name}"))

    def fact(self) -> DataFrame:
        """The stored fact, sorted like the full build."""
        rows = self.spark.read.parquet(f"{self.root}/fact").where(F.col("product_id").isNotNull())
        return facts.sort_fact(rows.select(*facts.FACT_COLUMNS))


def _batches(spark: SparkSession, path: str, none: DataFrame) -> DataFrame:
    """All batches stored at ``path``; ``none`` if no row was ever stored."""
    table = read_table(spark, path)
    return none if table is None else table.drop("batch_id")


def _no_sales(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], RAW_SCHEMAS["sales_history"])


def ingest_sales_files(spark: SparkSession, landing_dir: str, clean_path: str, rejected_path: str,
                       checkpoint_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Clean every raw sales file in ``landing_dir`` not yet ingested; return the clean sales table.

    A file-source stream with an ``availableNow`` trigger lists new files and
    records its progress in ``checkpoint_dir``; each micro-batch appends its
    clean rows and its rejected raw rows under its own batch id with a dynamic
    partition overwrite, so a batch replayed after a stop replaces its own
    output instead of duplicating it.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(clean.clean_sales(batch), clean_path, batch_id)
        write_batch(clean.bad_amount_quarantine(batch), rejected_path, batch_id)

    run_until_caught_up(feed_stream(spark, landing_dir, "sales_history", files_per_batch), handle, checkpoint_dir)
    return _batches(spark, clean_path, clean.clean_sales(_no_sales(spark)))


def rejected_sales(spark: SparkSession, rejected_path: str) -> DataFrame:
    """The raw sales rows the ingest rejected, with the reason."""
    return _batches(spark, rejected_path, clean.bad_amount_quarantine(_no_sales(spark)))

