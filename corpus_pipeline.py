"""From a table of documents to the token files of a training mix.

Each stage takes (spark, docs, folder), where docs is what the stage before it
kept, and returns what it keeps; the last returns a digest of the token files.
`run` writes each stage's result as Parquet and reads it for the next, so that a
lost executor costs no more than a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import contamination, corpus, mixing, quality, simhash
from contrail.session import scratch_path


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return quality.apply_quality_rules(docs).where("quality.kept").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    found = contamination.find_benchmark_text(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.where(~contamination.is_contaminated()).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring each source to its target size: leave documents out, or take them twice."""
    sized = docs.withColumn("size", corpus.word_count()).withColumn("sources", F.array("source"))
    mixed = mixing.mix_documents(sized, corpus.mix_targets, corpus.MIX_COPIES)
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return mixed.select(*docs.columns, copies.alias("_copy")).drop("_copy")


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the mix's token files and return, per document, what they hold."""
    return corpus.write_and_read_tokens(docs).withColumnRenamed("digest", "ids_crc32")


STAGES = [
    ("quality rules", keep_good_text),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"stage{number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
