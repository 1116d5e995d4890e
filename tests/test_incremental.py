import pytest
from pyspark.sql import functions as F

from restock.operators import clean, facts
from restock.plans.incremental import FactStore, ingest_sales_files, rejected_sales
from restock.sources import read_feed
from restock.sources.schemas import RAW_SCHEMAS
from tests.conftest import rows_of


def test_merging_batches_equals_a_full_rebuild(spark, data_dir, scratch):
    raw = f"{data_dir}/odd"
    sales = read_feed(spark, raw, "sales_history")
    clicks = read_feed(spark, raw, "click_log")
    catalog = clean.clean_catalog(read_feed(spark, raw, "product_catalog"))
    trends = clean.clean_trends(read_feed(spark, raw, "trend_feed"))
    cut = F.col("received_at") < F.lit("2025-05-01").cast("timestamp_ntz")
    sales_parts = sales.randomSplit([0.5, 0.5], seed=7)
    batches = [(sales_parts[0], clicks.where(cut)), (sales_parts[1], clicks.where(~cut))]
    store = FactStore(spark, scratch, buckets=8)
    store.merge(0, *batches[0], catalog, trends)
    first = facts.unsorted_fact(catalog, clean.clean_sales(batches[0][0]), clean.clean_clicks(batches[0][1]), trends)
    assert rows_of(store.fact().collect()) == rows_of(first.collect())
    store = FactStore(spark, scratch, buckets=8)
    store.compact()
    store.merge(1, *batches[1], catalog, trends)
    store.merge(1, *batches[1], catalog, trends)
    full = facts.unsorted_fact(catalog, clean.clean_sales(sales), clean.clean_clicks(clicks), trends)
    assert rows_of(store.fact().collect()) == rows_of(full.collect())
    assert store.merged_batches() == {0, 1}


def test_ingest_picks_up_only_new_files(spark, data_dir, scratch):
    raw = read_feed(spark, f"{data_dir}/sf0.001", "sales_history")
    halves = raw.randomSplit([0.5, 0.5], seed=3)
    landing, paths = f"{scratch}/landing", dict(clean_path=f"{scratch}/clean", rejected_path=f"{scratch}/rejected",
                                                  checkpoint_dir=f"{scratch}/ckpt")
    halves[0].write.parquet(f"{landing}/a")
    ingest_sales_files(spark, landing, **paths)
    halves[1].write.parquet(f"{landing}/b")
    got = ingest_sales_files(spark, landing, **paths)
    again = ingest_sales_files(spark, landing, **paths)
    want = rows_of(clean.clean_sales(raw).collect())
    assert rows_of(got.collect()) == want == rows_of(again.collect())
    rejected = spark.read.parquet(paths["rejected_path"]).count()
    assert rejected + len(want) == raw.count()
    assert [f.name for f in RAW_SCHEMAS["sales_history"].fields] == list(raw.columns)


def test_merged_fact_keeps_the_fact_schema(spark, data_dir, scratch):
    raw = f"{data_dir}/sf0.001"
    catalog = clean.clean_catalog(read_feed(spark, raw, "product_catalog"))
    trends = clean.clean_trends(read_feed(spark, raw, "trend_feed"))
    store = FactStore(spark, scratch, buckets=4)
    store.merge(0, read_feed(spark, raw, "sales_history"), read_feed(spark, raw, "click_log"), catalog, trends)
    full = facts.daily_demand_fact(catalog, clean.clean_sales(read_feed(spark, raw, "sales_history")),
                                   clean.clean_clicks(read_feed(spark, raw, "click_log")), trends)
    def shape(df):
        return [(f.name, f.dataType) for f in df.schema.fields]

    assert shape(store.fact()) == shape(full)


def test_first_batch_with_sales_or_clicks_only(spark, data_dir, scratch):
    raw = f"{data_dir}/sf0.001"
    sales, clicks = read_feed(spark, raw, "sales_history"), read_feed(spark, raw, "click_log")
    catalog = clean.clean_catalog(read_feed(spark, raw, "product_catalog"))
    trends = clean.clean_trends(read_feed(spark, raw, "trend_feed"))
    full = rows_of(facts.unsorted_fact(catalog, clean.clean_sales(sales), clean.clean_clicks(clicks), trends).collect())
    for name, batches in (("sales", [(sales, clicks.limit(0)), (sales.limit(0), clicks)]),
                          ("clicks", [(sales.limit(0), clicks), (sales, clicks.limit(0))])):
        store = FactStore(spark, f"{scratch}/{name}", buckets=4)
        for i, batch in enumerate(batches):
            store.merge(i, *batch, catalog, trends)
        assert rows_of(store.fact().collect()) == full


def test_ingest_of_files_with_all_or_no_rows_rejected(spark, scratch):
    schema = RAW_SCHEMAS["sales_history"]
    line = {"order_id": "CMD_000000000001", "sold_at": "2025-03-03T10:00:00", "product_id": "PROD_000000001", "quantity": 1}
    for name, amount, kept in (("bad", "N/A", 0), ("good", "3.00", 1)):
        spark.createDataFrame([tuple({**line, "amount": amount}[f] for f in schema.fieldNames())], schema).write.parquet(
            f"{scratch}/{name}/landing/a")
        got = ingest_sales_files(spark, f"{scratch}/{name}/landing", f"{scratch}/{name}/clean", f"{scratch}/{name}/rejected",
                                 f"{scratch}/{name}/ckpt")
        assert got.count() == kept and rejected_sales(spark, f"{scratch}/{name}/rejected").count() == 1 - kept


def reference_versions(spark, raw):
    """Catalog and trend tables, clean, that each lack, repeat or change something of the whole ones (made up)."""
    catalog = clean.clean_catalog(read_feed(spark, raw, "product_catalog"))
    trends = clean.clean_trends(read_feed(spark, raw, "trend_feed"))
    dearer = catalog.withColumn("unit_price", (F.col("unit_price") + 1).cast("decimal(10,2)"))
    return [(dearer.where("category != 'Jouets'"), trends.where("popularity % 2 = 0")), (catalog, trends.where("popularity % 2 = 0")),
            (catalog, trends), (catalog.unionByName(catalog.where("category = 'Cuisine'")), trends),
            (catalog.where("product_id = 'PROD_000000007'"), trends), (catalog, trends)]


def test_new_catalogs_and_trends_equal_a_full_rebuild(spark, data_dir, scratch):
    raw = f"{data_dir}/sf0.001"
    sales, clicks = read_feed(spark, raw, "sales_history"), read_feed(spark, raw, "click_log")
    first, *newer = reference_versions(spark, raw)
    FactStore(spark, scratch, buckets=8).merge(0, sales, clicks, *first)
    for version, (catalog, trends) in enumerate(newer):
        store = FactStore(spark, scratch, buckets=8)
        store.merge_reference(version, catalog, trends)
        full = facts.unsorted_fact(catalog, clean.clean_sales(sales), clean.clean_clicks(clicks), trends)
        assert rows_of(store.fact().collect()) == rows_of(full.collect())
    before = rows_of(store.fact().collect())
    store.merge_reference(3, *newer[3])  # merged before, so it changes nothing
    assert rows_of(store.fact().collect()) == before and store.merged_versions() == {0, 1, 2, 3, 4}


def test_a_batch_brings_new_trends_to_all_products(spark, data_dir, scratch):
    raw = f"{data_dir}/sf0.001"
    sales, clicks = read_feed(spark, raw, "sales_history"), read_feed(spark, raw, "click_log")
    old, new = reference_versions(spark, raw)[:3:2]
    store = FactStore(spark, scratch, buckets=8)
    store.merge(0, sales, clicks, *old)
    store.merge(1, sales.limit(0), clicks.limit(0), *new)
    full = facts.unsorted_fact(new[0], clean.clean_sales(sales), clean.clean_clicks(clicks), new[1])
    assert rows_of(store.fact().collect()) == rows_of(full.collect())


def test_a_stopped_refresh_leaves_nothing_behind(spark, data_dir, scratch, monkeypatch):
    raw = f"{data_dir}/sf0.001"
    sales, clicks = read_feed(spark, raw, "sales_history"), read_feed(spark, raw, "click_log")
    first, other, last = reference_versions(spark, raw)[:3]
    store = FactStore(spark, scratch, buckets=8)
    store.merge(0, sales, clicks, *last)
    write = FactStore._write_fact

    def half(self, touched, *tables, **named):
        write(self, touched[:4], *tables, **named)
        raise RuntimeError("stopped")

    monkeypatch.setattr(FactStore, "_write_fact", half)
    with pytest.raises(RuntimeError):
        store.merge_reference(1, *first)
    monkeypatch.setattr(FactStore, "_write_fact", write)
    store.merge_reference(2, *last)  # equal to the version before the stopped one
    full = facts.unsorted_fact(last[0], clean.clean_sales(sales), clean.clean_clicks(clicks), last[1])
    assert rows_of(store.fact().collect()) == rows_of(full.collect())


def test_stored_partials_are_not_dealt_by_batch(spark, data_dir, scratch, capsys):
    raw = f"{data_dir}/sf0.001"
    store = FactStore(spark, scratch, buckets=4)
    store.merge(0, read_feed(spark, raw, "sales_history"), read_feed(spark, raw, "click_log"), *reference_versions(spark, raw)[0])
    store._totals("clicks", ("views", "cart_adds"), 1).explain()
    assert "hashpartitioning(batch_id" not in capsys.readouterr().out
