"""From raw documents to packed training sequences, one stage after the other.

Each stage reads all rows that the stage before it kept, and its result is written as Parquet below
the cluster's shared folder before the next stage starts, so a lost executor never costs more than
the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlake.llm.jaccard_join import keep_one_per_group
from streamlake.llm.packing import pack_documents
from streamlake.llm.quality_rules import keep_good_documents
from streamlake.llm.repeated_spans import remove_repeated_spans
from streamlake.llm.source_mix import mix_sources
from streamlake.session import fresh_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; cutoffs are proven on the labels beside the documents."""
    return keep_good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_per_group(docs)


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without word sequences that also stand elsewhere."""
    shorter = remove_repeated_spans(docs)
    return shorter.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's word budget reads them."""
    return mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of tokenised documents with their places in sequences of one length."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_copies", drop_near_copies),
    ("repeated_spans", cut_repeated_spans),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        folder = fresh_folder(spark, name)
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return STAGES[-1][1](spark, docs, sf_dir)
