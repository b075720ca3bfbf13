"""From raw documents to token ids: good, unrepeated and untainted text only.

Every stage takes the documents that the one before kept and the snapshot
folder, and returns a DataFrame.  ``run`` writes each stage's result to the
shared work folder and reads it for the next one, so a lost executor costs no
more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslens.llm.chunked_bpe import encode_and_decode
from opslens.llm.decontamination import without_benchmark
from opslens.llm.line_dedup import without_repeated_lines
from opslens.llm.near_duplicates import without_near_duplicates
from opslens.llm.quality import quality_score, quality_weights
from opslens.llm.storage import stored
from opslens.llm.tokenization import read_definition
from opslens.session import table_path

QUALITY_THRESHOLD = 0.3


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    scored = quality_score(docs, quality_weights(docs, labels), into="quality score")
    return scored.where(F.col("quality score") >= QUALITY_THRESHOLD).select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand in an earlier document; documents with nothing else go."""
    found = without_repeated_lines(docs)
    size = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")
    kept = found.where((F.col("n_removed") == 0) | (F.length(F.trim("text")) > 0))
    return kept.withColumn("n_chars", size).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain passages of the benchmark."""
    return without_benchmark(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each whole document, with the text that they decode to."""
    definition = read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    coded = encode_and_decode(docs, definition)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("quality", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a snapshot folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
