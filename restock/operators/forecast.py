"""Demand forecasting: one MLlib random forest for all products, scored a week ahead.

The model regresses daily units on views, cart adds and popularity over every
fact row (no holdout). A product is scored with its mean features over all of
its fact rows, each scaled per product, day and feature by a deterministic
factor in [0.85, 1.15); demand is the prediction rounded up and clamped at 0,
and target stock is 1.5 x demand rounded up, per day.

Fitting is a series of distributed MLlib jobs; only split statistics reach the
driver. Scoring is one lazy plan evaluated on the executors. Callers should
pass a materialised fact (a written table or a checkpoint), since fitting
scans its input several times.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.config import (
    FALLBACK_PROFILE,
    FEATURES,
    FOREST_SEED,
    FOREST_TREES,
    HORIZON_DAYS,
    LABEL,
    SAFETY_FACTOR,
)
from restock.functions import fill_count, horizon_day, jitter_factor, target_stock, whole_units

PRODUCT_KEYS = ("product_id", "product_name", "category", "unit_price")
FORECAST_COLUMNS = ("day", *PRODUCT_KEYS, "demand", "target_stock")
MEAN_COLUMNS = tuple(f"{f}_mean" for f in FEATURES)
CALENDAR_FEATURES = (*FEATURES, "weekday", "recent_units")
DEFAULT_MAX_DEPTH = 10
DEFAULT_MAX_BINS = 128


def training_frame(fact: DataFrame, features: tuple[str, ...] = FEATURES, label: str = LABEL) -> DataFrame:
    """Feature columns as doubles, in order, and the label as ``label``."""
    return fact.select(*[F.col(f).cast("double").alias(f) for f in features],
                       F.col(label).cast("double").alias("label"))


# The forest is trained on as many partitions as the number of rows asks for, whatever the number of cores.
LEAST_TRAINING_PARTITIONS = 32
ROWS_PER_TRAINING_PARTITION = 100_000


def demand_pipeline(trees: int = FOREST_TREES, seed: int = FOREST_SEED, max_depth: int = DEFAULT_MAX_DEPTH,
                    max_bins: int = DEFAULT_MAX_BINS, features: tuple[str, ...] = FEATURES) -> Pipeline:
    """Assembler and random-forest regressor; every feature is a split candidate at every node.

    128 bins let every popularity value (0 to 100) be its own split point. Node
    ids are cached (and checkpointed to the shared checkpoint folder) so deep
    levels do not re-walk every tree for every row, and each pass may hold
    more nodes' statistics, which cuts the number of passes over the data.
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    forest = RandomForestRegressor(featuresCol="features", labelCol="label", predictionCol="prediction",
                                   numTrees=trees, seed=seed, maxDepth=max_depth, maxBins=max_bins,
                                   featureSubsetStrategy="all", cacheNodeIds=True, maxMemoryInMB=1024)
    return Pipeline(stages=[assembler, forest])


def deal_rows(fact: DataFrame) -> DataFrame:
    """The fact's rows dealt by their values and sorted within each partition.

    The number of partitions follows from the number of rows alone, so the same
    fact lies the same way on any cluster and from any file layout, and a larger
    one is spread over more tasks.
    """
    parts = max(LEAST_TRAINING_PARTITIONS, -(-fact.count() // ROWS_PER_TRAINING_PARTITION))
    return fact.repartition(parts, *fact.columns).sortWithinPartitions(*fact.columns)


def fit_demand_model(fact: DataFrame, trees: int = FOREST_TREES, seed: int = FOREST_SEED,
                     max_depth: int = DEFAULT_MAX_DEPTH, max_bins: int = DEFAULT_MAX_BINS,
                     features: tuple[str, ...] = FEATURES) -> PipelineModel:
    """Fit the demand forest on every fact row.

    Bagging draws rows by partition and position; see ``deal_rows``.
    """
    return demand_pipeline(trees, seed, max_depth, max_bins, features).fit(training_frame(deal_rows(fact), features))


def r2_score(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: rows scored and 1 - SSE / SST on them; NULL when the label is constant."""
    err = F.col(label) - F.col(prediction)
    stats = scored.agg(F.count(F.lit(1)).alias("training_rows"), F.sum(err * err).alias("sse"),
                       F.var_pop(label).alias("var"))
    sst = F.col("var") * F.col("training_rows")
    return stats.select("training_rows", F.when(sst > 0, F.lit(1.0) - F.col("sse") / sst).alias("r2"))


def demand_model_fit(fact: DataFrame, **forest) -> DataFrame:
    """Fit the forest on all fact rows and report the training rows and R² on those rows."""
    model = fit_demand_model(fact, **forest)
    return r2_score(model.transform(training_frame(fact)))


def fallback_profile(means: DataFrame, fallback: tuple[float, float, float] = FALLBACK_PROFILE) -> DataFrame:
    """Replace all three mean features by ``fallback`` when any one of them is NULL or not a number."""
    missing = F.lit(False)
    for m in MEAN_COLUMNS:
        missing = missing | F.col(m).isNull() | F.isnan(m)
    return means.select("product_id", *[F.when(missing, F.lit(float(v))).otherwise(F.col(m)).alias(m)
                                        for m, v in zip(MEAN_COLUMNS, fallback)])


def product_profiles(fact: DataFrame, fallback: tuple[float, float, float] = FALLBACK_PROFILE) -> DataFrame:
    """Mean features per product id over all its fact rows, all replaced by ``fallback`` if any is missing."""
    means = fact.groupBy("product_id").agg(*[F.avg(f).alias(m) for f, m in zip(FEATURES, MEAN_COLUMNS)])
    return fallback_profile(means, fallback)


def distinct_products(fact: DataFrame) -> DataFrame:
    """Distinct (product_id, product_name, category, unit_price) of the fact; products without fact rows are absent."""
    return fact.select(*PRODUCT_KEYS).distinct()


def last_day(fact: DataFrame):
    """The latest fact day over all products, as a scalar subquery column."""
    return fact.agg(F.max("day")).scalar()


def forecast_grid(fact: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Distinct product combinations of the fact crossed with offsets 1..``horizon`` after the global last day."""
    products = distinct_products(fact)
    offsets = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("offset")
    return (products.select(*PRODUCT_KEYS, offsets)
            .withColumn("day", horizon_day(last_day(fact), "offset")))


def attach_profile(grid: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each grid row with its product's mean features, looked up by product id alone."""
    return grid.join(profiles, "product_id", "left")


def jitter_features(grid: DataFrame, profiles: DataFrame, seed: int = FOREST_SEED) -> DataFrame:
    """Each grid row's product means scaled by its own deterministic factor per feature."""
    joined = attach_profile(grid, profiles)
    scaled = [(F.col(m) * jitter_factor(seed, "product_id", "offset", k)).alias(f)
              for k, (f, m) in enumerate(zip(FEATURES, MEAN_COLUMNS))]
    return joined.select(*PRODUCT_KEYS, "offset", "day", *scaled)


def predict_demand(model: PipelineModel, scoring: DataFrame, factor: float = SAFETY_FACTOR) -> DataFrame:
    """Score every product-day and round to whole units and per-day target stock."""
    scored = model.transform(scoring)
    demand = whole_units("prediction")
    return scored.select("day", *PRODUCT_KEYS, demand.alias("demand"),
                         target_stock(demand, factor).alias("target_stock"))


def demand_forecast(fact: DataFrame, model: PipelineModel | None = None, horizon: int = HORIZON_DAYS,
                    seed: int = FOREST_SEED, **forest) -> DataFrame:
    """Forecast demand and target stock for every fact product over ``horizon`` days after the last fact day."""
    model = model or fit_demand_model(fact, seed=seed, **forest)
    scoring = jitter_features(forecast_grid(fact, horizon), product_profiles(fact), seed)
    return predict_demand(model, scoring)


def recent_units(day_sales: DataFrame, days: int = HORIZON_DAYS) -> DataFrame:
    """Units sold over the ``days`` calendar days before each day, per product; days without any are absent."""
    later = F.sequence(F.date_add("day", 1), F.date_add("day", days))
    return (day_sales.where(F.col("day").isNotNull())
            .select("product_id", F.explode(later).alias("day"), "units")
            .groupBy("product_id", "day").agg(F.sum("units").alias("recent_units")))


def with_calendar_features(rows: DataFrame, recent: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with their ISO weekday and the product's recent units, 0 when it sold nothing."""
    return (rows.join(recent, keys, "left").withColumn("weekday", F.weekday("day") + 1)
            .withColumn("recent_units", fill_count("recent_units")))


def weekday_forecast(fact: DataFrame, recent: DataFrame, horizon: int = HORIZON_DAYS, seed: int = FOREST_SEED,
                     **forest) -> DataFrame:
    """Forest forecast that also knows the weekday and what the product sold in the last days.

    ``fact`` carries the columns of ``with_calendar_features``; ``recent`` comes from ``recent_units``. Sales after
    the last fact day are unknown, so every forecast day uses the units known on the day after it.
    """
    model = fit_demand_model(fact, seed=seed, features=CALENDAR_FEATURES, **forest)
    latest = recent.where(F.col("day") == F.date_add(last_day(fact), 1)).drop("day")
    scoring = jitter_features(forecast_grid(fact, horizon), product_profiles(fact), seed)
    return predict_demand(model, with_calendar_features(scoring, latest, ["product_id"]))


def baseline_mean_forecast(fact: DataFrame, horizon: int = HORIZON_DAYS, factor: float = SAFETY_FACTOR) -> DataFrame:
    """Deterministic stand-in: demand is the product's mean daily units rounded up (exactly), never below 0."""
    totals = fact.groupBy("product_id").agg(F.sum("units").alias("total"), F.count(F.lit(1)).alias("n"))
    # Exact integer ceiling of total / n for n > 0.
    ceiling = F.when(F.col("total") >= 0, F.expr("(total + n - 1) div n")).otherwise(F.expr("total div n"))
    means = totals.select("product_id", F.greatest(F.lit(0).cast("long"), ceiling).alias("demand"))
    grid = forecast_grid(fact, horizon).join(means, "product_id", "left")
    demand = F.coalesce(F.col("demand"), F.lit(0).cast("long"))
    return grid.select("day", *PRODUCT_KEYS, demand.alias("demand"), target_stock(demand, factor).alias("target_stock"))


def training_days(fact: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """The fact rows that a backtest trains on: all but the last ``horizon`` days."""
    return fact.where(F.col("day") <= F.date_sub(last_day(fact), horizon))


def backtest(fact: DataFrame, forecaster, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Hold out the last ``horizon`` fact days, forecast them from the earlier rows, compare per product.

    ``forecaster`` maps training fact rows to a forecast table (day, product
    columns, demand). predicted_units sums a product's forecast demand over all
    its forecast rows; actual_units sums its fact units in the held-out days.
    """
    cutoff = F.date_sub(last_day(fact), horizon)
    predicted = forecaster(training_days(fact, horizon)).groupBy("product_id").agg(F.sum("demand").alias("predicted_units"))
    held_out = fact.where((F.col("day") > cutoff) & (F.col("day") <= F.date_add(cutoff, horizon)))
    actual = held_out.groupBy("product_id").agg(F.sum("units").alias("actual_units"))
    joined = predicted.join(actual, "product_id", "left")
    actual_units = F.coalesce(F.col("actual_units"), F.lit(0).cast("long"))
    return joined.select("product_id", "predicted_units", actual_units.alias("actual_units"),
                         F.abs(F.col("predicted_units") - actual_units).alias("abs_error"))


def demand_backtest(fact: DataFrame, horizon: int = HORIZON_DAYS, seed: int = FOREST_SEED, **forest) -> DataFrame:
    """Backtest of the forest forecast over the last ``horizon`` fact days."""
    return backtest(fact, lambda train: demand_forecast(train, horizon=horizon, seed=seed, **forest), horizon)


def baseline_backtest(fact: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Backtest of the mean-demand baseline, the yardstick the forest has to beat."""
    return backtest(fact, lambda train: baseline_mean_forecast(train, horizon), horizon)


def accuracy_by_category(fact: DataFrame, tested: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Backtest error per category, absolute and relative to what sold.

    ``tested`` is a backtest of ``fact``. A product counts once under every category that its training rows carry.
    Errors are taken per product first, so forecasts that are too high and too low do not cancel out.
    """
    products = training_days(fact, horizon).select("category", "product_id").distinct()
    return (products.join(tested, "product_id").groupBy("category")
            .agg(F.count(F.lit(1)).alias("products"),
                 *[F.sum(c).alias(c) for c in ("predicted_units", "actual_units", "abs_error")])
            .withColumn("relative_error", F.col("abs_error") / F.nullif("actual_units", F.lit(0))))


def total_error(tested: dict[str, DataFrame]) -> DataFrame:
    """One row per named backtest: total units predicted and sold, and the sum of the products' errors."""
    totals = [t.agg(*[F.sum(c).alias(c) for c in ("predicted_units", "actual_units", "abs_error")])
              .select(F.lit(name).alias("forecast"), "*") for name, t in tested.items()]
    return reduce(DataFrame.unionByName, totals)


def forecast_sql(fact_sql: str) -> dict[str, str]:
    """DuckDB statements for the deterministic forecast steps over a fact given as SQL."""
    f = f"({fact_sql})"
    grid = f"""
        SELECT p.product_id, p.product_name, p.category, p.unit_price, CAST(o.k AS INTEGER) AS "offset",
               CAST((SELECT max(day) FROM {f}) + CAST(o.k AS INTEGER) AS DATE) AS day
        FROM (SELECT DISTINCT product_id, product_name, category, unit_price FROM {f}) p,
             range(1, 8) o(k)"""
    profiles = f"""
        SELECT product_id,
               CASE WHEN bad THEN 20.0 ELSE v END AS views_mean,
               CASE WHEN bad THEN 5.0 ELSE c END AS cart_adds_mean,
               CASE WHEN bad THEN 50.0 ELSE p END AS popularity_mean
        FROM (SELECT product_id, avg(views) AS v, avg(cart_adds) AS c, avg(popularity) AS p,
                     avg(views) IS NULL OR avg(cart_adds) IS NULL OR avg(popularity) IS NULL OR isnan(avg(views))
                     OR isnan(avg(cart_adds)) OR isnan(avg(popularity)) AS bad
              FROM {f} GROUP BY product_id)"""
    jitter = """(0.85 + 0.30 * CAST(('0x' || substr(md5('42|' || g.product_id || '|' || g."offset" || '|{k}'), 1, 8))::UBIGINT AS DOUBLE) / 4294967296.0)"""
    jittered = f"""
        SELECT g.product_id, g.product_name, g.category, g.unit_price, g."offset", g.day,
               pr.views_mean * {jitter.format(k=0)} AS views,
               pr.cart_adds_mean * {jitter.format(k=1)} AS cart_adds,
               pr.popularity_mean * {jitter.format(k=2)} AS popularity
        FROM ({grid}) g LEFT JOIN ({profiles}) pr ON g.product_id = pr.product_id"""
    baseline = f"""
        SELECT g.day, g.product_id, g.product_name, g.category, g.unit_price,
               CAST(greatest(0, ceil(m.total / m.n)) AS BIGINT) AS demand,
               CAST(ceil(1.5 * greatest(0, ceil(m.total / m.n))) AS BIGINT) AS target_stock
        FROM ({grid}) g
        JOIN (SELECT product_id, CAST(sum(units) AS HUGEINT) AS total, count(*) AS n FROM {f} GROUP BY product_id) m
          ON g.product_id = m.product_id"""
    backtest_sql = f"""
        WITH f AS {f}, c AS (SELECT max(day) - 7 AS cut FROM f),
             t AS (SELECT * FROM f WHERE day <= (SELECT cut FROM c)),
             g AS (SELECT DISTINCT product_id, product_name, category, unit_price FROM t),
             m AS (SELECT product_id, greatest(0, ceil(CAST(sum(units) AS HUGEINT) / count(*))) AS d FROM t GROUP BY product_id),
             p AS (SELECT g.product_id, CAST(sum(7 * m.d) AS BIGINT) AS predicted FROM g JOIN m ON g.product_id = m.product_id
                   GROUP BY g.product_id),
             a AS (SELECT product_id, CAST(sum(units) AS BIGINT) AS actual FROM f
                   WHERE day > (SELECT cut FROM c) AND day <= (SELECT cut FROM c) + 7 GROUP BY product_id)
        SELECT p.product_id, p.predicted AS predicted_units, coalesce(a.actual, 0) AS actual_units,
               abs(p.predicted - coalesce(a.actual, 0)) AS abs_error
        FROM p LEFT JOIN a ON p.product_id = a.product_id"""
    return {"forecast_grid": grid, "product_profiles": profiles, "forecast_feature_jitter": jittered,
            "baseline_mean_forecast": baseline, "baseline_backtest": backtest_sql}
