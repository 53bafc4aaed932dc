"""The operators applied to a folder of tables, each with the settings of the training pipeline.

Each function takes (spark, folder), where the folder holds the tables as
<name>.parquet, covers its whole table and returns one row for each document or
page.
"""

from __future__ import annotations

import os
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import (
    contamination,
    credentials,
    licenses,
    mixing,
    pii,
    quality,
    sharding,
    simhash,
    token_files,
    url_filter,
)
from contrail.session import checkpoint_dir, scratch_path

WORD = r"[^\x20\x09-\x0D]+"
#: Words of the mix for each word of the corpus.
MIX_SHARE = 1.5
MIX_COPIES = 2
#: Weights of the sources in the order of their names, over and over.
MIX_WEIGHTS = (3, 1, 2)
END_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_count() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, the items found, and whether it counts as contaminated."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = contamination.find_benchmark_text(docs, _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "benchmark_text.n_words",
        contamination.n_hit().alias("n_hit"),
        F.size("benchmark_text.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("benchmark_text.items", ","), 256).alias("items_sha256"),
        contamination.is_contaminated().alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its SimHash fingerprint in hexadecimal and the smallest doc_id of its group."""
    groups = simhash.simhash_groups(_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, read back from the token files: where its ids start, how many there are, and their checksum."""
    ids = write_and_read_tokens(_table(spark, folder, "documents"))
    return ids.withColumnRenamed("digest", "ids_crc32")


def write_and_read_tokens(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write the documents' token files to a new scratch folder and return the digest of what they hold."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = scratch_path(docs.sparkSession, "tokens")
    token_files.write_token_files(docs, path, tokenizer_file, END_ID, plain_words=True)
    return token_files.read_token_files(docs.sparkSession, path, lambda ids: zlib.crc32(ids.tobytes()))


def mix_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """The mix's words for each source, by its place among the sources' names, null last."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {name: MIX_WEIGHTS[i % len(MIX_WEIGHTS)] for i, name in enumerate(names)}
    return mixing.source_targets(sizes, weights, MIX_SHARE * sum(sizes.values()), MIX_COPIES)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes of it."""
    checkpoint_dir(spark)
    docs = _table(spark, folder, "documents").select("doc_id", "source", word_count().alias("size"))
    docs = docs.withColumn("sources", F.array("source")).checkpoint()  # words are counted once
    sizes = {name: size or 0 for name, size in docs.groupBy("source").agg(F.sum("size")).collect()}
    targets = mix_targets(sizes)
    rows = [(name, size, float(targets[name])) for name, size in sizes.items()]
    by_source = spark.createDataFrame(rows, "_source string, source_size long, target double")
    mixed = mixing.mix_documents(docs, targets, MIX_COPIES)
    return mixed.join(F.broadcast(by_source), F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the measures that the quality rules read, and whether the document is kept."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    judged = quality.apply_quality_rules(docs, quality.MEASURES).select("doc_id", "quality.*")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select("doc_id", *quality.MEASURES, failed.alias("base_failed"), "kept")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each licence notice in a document: its name, place in words and completeness."""
    found = licenses.find_licenses(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.explode("licenses").alias("found")).select("doc_id", "found.*")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its shard of eight, by near-equal bytes, and its slot in the shard."""
    # Measured first, so that no text is moved.
    docs = _table(spark, folder, "documents").select(
        "doc_id",
        "text",
        sharding.text_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
    )
    return sharding.shard_documents(docs, 8).select(
        "doc_id",
        "size",
        "text_crc32",
        "law",
        F.col("shard").cast("int"),
        F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: host and path of its URL, the rule that covers it, and whether to allow or block it."""
    return url_filter.judge_urls(_table(spark, folder, "pages").select("page_id", "url")).drop("url")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many e-mail addresses, IP addresses, card and phone numbers it holds, and where.

    base_sha256 is a checksum of the spans of these four kinds; spans lists all kinds.
    """
    found = pii.find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    return _span_summary(found, "personal_data", ("email", "ip", "card", "phone"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many assigned secrets, access keys and long hexadecimal numbers it holds, and where.

    base_sha256 is a checksum of the spans of these three kinds; spans lists all kinds.
    """
    found = credentials.find_credentials(_table(spark, folder, "documents").select("doc_id", "text"))
    return _span_summary(found, "credentials", tuple(credentials.KINDS))


def _span_summary(found: DataFrame, column: str, base: tuple[str, ...]) -> DataFrame:
    spans = F.col(column)
    of_base = F.filter(spans, lambda s: s.kind.isin(*base))
    kinds = F.transform(spans, lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select(
        "doc_id", *counts, F.sha2(pii.joined(of_base), 256).alias("base_sha256"), pii.joined(spans).alias("spans")
    )
