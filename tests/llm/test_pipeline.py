"""Each stage's decisions take effect, and odd rows pass through. Personal data is made up."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_on_a_small_corpus(spark, scratch):
    passage = "every seventh lantern on the northern quay burns with a pale green flame until dawn breaks"
    prose = ["the harbour was quiet and the boats lay still under a low grey sky while gulls circled above the masts",
             "a baker opened the shutters early and set out warm loaves that smelled of rye and roasted caraway seed"]
    rows = [(1, prose[0], "en", "a", 1), (2, prose[0], "en", "a", 1), (3, prose[1] + " " + passage, "en", "a", 1),
            (4, prose[1] + " write to someone@example.com", "en", "b", 1), (5, None, None, None, None), (6, "", "en", "a", 0), (7, "12 34", "en", "a", 5)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append(sorted(r.doc_id for r in docs.collect()))
    assert kept == [[1, 2, 3, 4], [1, 3, 4], [1, 4], [1, 4]]
    last = docs.where("doc_id = 4").first()
    assert last.text.endswith("write to <email>") and last.n_chars == len(last.text)
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == {1, 4}


def test_unlearned_languages_and_letter_junk_are_dropped(spark, data_dir, scratch):
    polish = ("Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i "
              "sumieniem i powinni postępować wobec innych w duchu braterstwa.")
    # Random letters, made up for this test.
    junk = "".join(random.Random(3).choices("abcdefghijklmnopqrstuvwxyz   ", k=1000))
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    odd = spark.createDataFrame([(-1, polish), (-2, junk)], "doc_id long, text string")
    kept = corpus_pipeline.known_language(spark, docs.unionByName(odd, allowMissingColumns=True), scratch)
    assert kept.where("doc_id < 0").count() == 0 and kept.count() == docs.count()


def test_empty_corpus(spark, scratch):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_unlabelled_corpora_and_short_texts_stay(spark, data_dir, scratch):
    short = spark.createDataFrame([(-1, "OK"), (-2, "My GPU"), (-3, "How do I fix my bike?")], "doc_id long, text string")
    labelled = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    kept = corpus_pipeline.known_language(spark, labelled.unionByName(short, allowMissingColumns=True), scratch)
    assert kept.where("doc_id < 0").count() == 3
    assert corpus_pipeline.known_language(spark, labelled.withColumn("lang", F.lit(None).cast("string")), scratch).count() == labelled.count()
    assert spark.conf.get(setting) == before
