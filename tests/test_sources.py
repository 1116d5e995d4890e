"""Readers bind fields by name and keep text as text; writers round-trip."""

import json

from pyspark.sql import functions as F

from restock.plans.nightly import run_pipeline
from restock.sources import audit_row_count, read_feed, replace_table, scan_parquet
from restock.sources.readers import scan_csv, scan_json
from restock.sources.exports import EXPORT_FILES, EXPORT_HEADERS, read_export_feeds
from restock.sources.schemas import FACT_SCHEMA
from tests.conftest import rows_of


def write_exports(spark, folder, raw_dir):
    """Write the Parquet feeds of ``raw_dir`` in the CSV/JSON export layout, columns shuffled."""
    import csv

    for feed, file_name in EXPORT_FILES.items():
        headers = EXPORT_HEADERS[feed]
        rows = read_feed(spark, raw_dir, feed).collect()
        names = list(reversed(list(headers)))  # reversed order: binding must be by name
        if file_name.endswith(".csv"):
            with open(f"{folder}/{file_name}", "w", newline="", encoding="utf-8") as fh:
                writer = csv.writer(fh)
                writer.writerow([headers[n] for n in names])
                for r in rows:
                    writer.writerow(["" if r[n] is None else r[n] for n in names])
        else:
            records = []
            for r in rows:
                record = {headers[n]: r[n] for n in names}
                if feed == "trend_feed" and r["collected"] is not None and r["collected"].isdigit():
                    record[headers["collected"]] = int(r["collected"])  # numbers and strings mixed, as exported
                records.append(record)
            with open(f"{folder}/{file_name}", "w", encoding="utf-8") as fh:
                json.dump(records, fh, ensure_ascii=False, indent=2)


def test_export_layout_gives_the_same_fact(spark, data_dir, scratch, tmp_path):
    raw = f"{data_dir}/sf0.001"
    write_exports(spark, str(tmp_path), raw)
    feeds = read_export_feeds(spark, str(tmp_path))
    assert [f.dataType for f in feeds["sales_history"].schema.fields][3].simpleString() == "int"
    from_export = run_pipeline(spark, str(tmp_path), f"{scratch}/export", layout="export")
    from_parquet = run_pipeline(spark, raw, f"{scratch}/parquet")
    assert rows_of(from_export.collect()) == rows_of(from_parquet.collect())


def test_missing_report_input_reads_as_empty(spark, scratch):
    df = scan_parquet(spark, f"{scratch}/nothing-here", FACT_SCHEMA, missing="empty")
    assert df.count() == 0 and df.schema == FACT_SCHEMA


def test_replace_table_and_audit(spark, scratch):
    first = replace_table(spark.range(5).withColumn("x", F.lit("a")), f"{scratch}/t")
    assert first.count() == 5
    replace_table(spark.range(3).withColumn("x", F.lit("b")), f"{scratch}/t")
    assert audit_row_count(spark, f"{scratch}/t").first()["rows"] == 3


def test_files_without_a_declared_schema(spark, tmp_path):
    # Made-up exports: a quoted line break, doubled quotes, outer spaces, an empty field and a field of mixed types.
    (tmp_path / "a.csv").write_text('Produit ID,Nom du produit\n" p1 ","two\nlines, ""quoted"""\np2,\n', encoding="utf-8")
    (tmp_path / "a.json").write_text('[{"cat_associee": "é", "n": 5}, {"n": "x", "cat_associee": null}]', encoding="utf-8")
    names = {"product_id": "Produit ID", "product_name": "Nom du produit"}
    csv_rows = scan_csv(spark, str(tmp_path / "a.csv"), header_names=names)
    assert csv_rows.columns == ["product_id", "product_name"]
    assert list(map(tuple, csv_rows.collect())) == [(" p1 ", 'two\nlines, "quoted"'), ("p2", None)]
    json_rows = scan_json(spark, str(tmp_path / "a.json"), header_names={"category": "cat_associee"})
    assert list(map(tuple, json_rows.select("category", "n").collect())) == [("é", "5"), (None, "x")]


def test_csv_types_are_inferred_on_request(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,Vendu le,prix,note,jour\n1,2025-03-03T10:00:00,1.5,x,2025-03-03\n2,,2,,2025-03-04\n",
                                    encoding="utf-8")
    typed = scan_csv(spark, str(tmp_path), header_names={"sold_at": "Vendu le"}, infer_types=True)
    assert dict(typed.dtypes) == {"id": "int", "sold_at": "timestamp", "prix": "double", "note": "string", "jour": "date"}
    assert [(r.id, r.prix, r.note) for r in typed.orderBy("id").collect()] == [(1, 1.5, "x"), (2, 2.0, None)]
    assert {kind for _, kind in scan_csv(spark, str(tmp_path)).dtypes} == {"string"}
