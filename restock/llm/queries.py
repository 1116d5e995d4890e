"""Named jobs over a folder that holds a ``documents`` table and, for some, ``labels`` or ``benchmark``.

Every job takes the session and the folder and reads the whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.llm import licenses, pii, secrets
from restock.llm.clustering import cluster_vectors
from restock.llm.decontamination import find_contained_items
from restock.llm.language_id import identify_languages, learn_profiles
from restock.llm.lm_scoring import count_trigrams, score_documents
from restock.llm.packing import pack_batches
from restock.llm.sharding import shard_by_curve
from restock.llm.simhash import near_duplicates
from restock.llm.spans import count_kind, span_list
from restock.llm.tables import stored
from restock.llm.token_alignment import align_tokens, rate_links
from restock.llm.token_counts import count_tokens
from restock.llm.winnowing import fingerprint_edits

#: Documents with more tokens than this do not fit a short context.
TOKEN_LIMIT = 512
HELD_OUT = "crc32(cast(doc_id AS string)) % 3 = 1"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def padded_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Training batches for a byte-level model, whose tokens are the bytes of the text."""
    return pack_batches(_table(spark, folder, "documents"), F.octet_length("text"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Known licences that documents, or single lines of them, consist of."""
    return licenses.find_licenses(_table(spark, folder, "documents"), licenses.known_licenses(spark))


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token count of every document, and whether it exceeds ``TOKEN_LIMIT``.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file, by default the 50k
    byte-level vocabulary in the folder that TOKENIZER_DIR names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        counts = count_tokens(_table(spark, folder, "documents"), f.read())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Winnowed fingerprints, and how far they follow an edit of half the text."""
    return fingerprint_edits(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near duplicates."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=3, max_bits=2)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned without the third marked as held out."""
    docs = _table(spark, folder, "documents")
    found = identify_languages(docs, learn_profiles(docs.where(f"NOT {HELD_OUT}")))
    return found.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "lang_pred", "score")


def _described(found: DataFrame, kinds: tuple[str, ...], counted: tuple[str, ...], strict: str) -> DataFrame:
    """Strict spans of the ``counted`` kinds, a digest of them, and the list of all spans."""
    found = found.withColumn("base", F.expr(f"filter(spans, s -> {strict})"))
    return found.select("doc_id", *(count_kind(F.col("base"), kinds.index(kind)).alias(f"n_{kind}") for kind in counted),
                        F.sha2(span_list(F.col("base"), kinds), 256).alias("base_sha256"),
                        span_list(F.col("spans"), kinds).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document by kind; ``base_sha256`` covers those found by strict patterns."""
    return _described(secrets.find_secrets(_table(spark, folder, "documents")), secrets.KINDS,
                      ("assign", "access", "hex"), f"s.rank < {secrets.RANDOM}")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return find_contained_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def target_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How much more every document reads like the documents labelled good than like the corpus.

    The target is every good document, the background every document. Only the
    target needs a join; the hint keeps it from sorting the texts.
    """
    docs = _table(spark, folder, "documents")
    good = _table(spark, folder, "labels").where("quality = 1").select("doc_id").distinct()
    target = count_trigrams(docs.select("doc_id", "text").join(good.hint("shuffle_hash"), "doc_id", "left_semi"), "true")
    counts = (count_trigrams(docs, "false").unionByName(target.withColumn("background", F.lit(0).cast("long")))
              .groupBy("code").agg(F.sum("target").alias("target"), F.sum("background").alias("background")))
    return score_documents(docs, counts)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document by kind; ``base_sha256`` covers what strict patterns find."""
    return _described(pii.find_personal_data(_table(spark, folder, "documents")), pii.KINDS, pii.KINDS, "s.strict")


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual its pairs are.

    ``tokenizers`` is the folder of the vocabulary files, by default the one that
    TOKENIZER_DIR names. The groups themselves are kept as a digest.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(tokenizers, "byte_bpe_50k.json"), encoding="utf-8") as a, \
            open(os.path.join(tokenizers, "piece_bpe_32k.model"), "rb") as b:
        aligned = align_tokens(_table(spark, folder, "documents"), a.read(), b.read())
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    return rate_links(stored(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "links"), "aligned_tokens"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the embeddings, to the last bit the same on any cluster; centroids are given by their digest."""
    found = cluster_vectors(_table(spark, folder, "embeddings"), 8, rounds=10, dims=64, scale=1024, salt="3:")
    listed = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.withColumn("centroid_sha256", F.sha2(listed, 256)).drop("centroid")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of about equal bytes whose files can be skipped by language, source and length."""
    text = F.coalesce("text", F.lit(""))
    rows = stored(_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), "lang", "source"),
        "document_sizes")
    return shard_by_curve(rows, ["lang", "source", "size"], 16, size_col="size").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
