"""Corpus jobs: each reads its tables from a snapshot folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslens.llm.chunked_bpe import encode_and_decode
from opslens.llm.decontamination import with_benchmark_hits
from opslens.llm.filter_audit import filter_audit
from opslens.llm.fingerprints import compare_with_next
from opslens.llm.line_dedup import without_repeated_lines
from opslens.llm.near_duplicates import near_duplicates
from opslens.llm.personal_data import KINDS, personal_data
from opslens.llm.quality import quality_score, quality_weights
from opslens.llm.sharding import shard_documents
from opslens.llm.shared_passages import shared_passages
from opslens.llm.token_files import read_token_file, write_token_file
from opslens.llm.tokenization import read_definition
from opslens.llm.url_filter import judge_urls
from opslens.llm.url_labels import labelled_urls
from opslens.session import fresh_path, table_path

URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
             ("block", "com/de/")]
QUALITY_THRESHOLD = 0.3


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def _tokenizer(name: str) -> str:
    return read_definition(os.path.join(os.environ["TOKENIZER_DIR"], name))


def corpus_token_file(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write all documents to a token file and list what is read back from it.

    One row for each document: where its ids start in the corpus, how many
    there are with the end id, and their checksum.
    """
    path = path or fresh_path(spark, "token-file")
    write_token_file(_table(spark, base_dir, "documents"), path, _tokenizer("byte_bpe_50k.json"), end_id=2)
    return read_token_file(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate component of every document at a similarity of 0.85."""
    return near_duplicates(_table(spark, base_dir, "documents"), percent=85)


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page's URL, by rule where one fits and by the learned model elsewhere."""
    pages = _table(spark, base_dir, "pages").select("page_id", "url")
    labelled = spark.createDataFrame(labelled_urls(), "url string, blocked boolean")
    return judge_urls(pages, labelled, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels; the rest is held out."""
    documents, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = quality_score(documents, quality_weights(documents, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts and checksum of plain forms, and all spans with the disguised ones."""
    found = _table(spark, base_dir, "documents").select("doc_id", personal_data("text").alias("found"))
    place = lambda span: F.struct(span["start"], F.array_position(F.lit(list(KINDS)), span["kind"]), F.concat_ws(
        ":", span["kind"], span["start"], span["end"]).alias("text"))
    listed = lambda spans: F.array_join(F.transform(F.array_sort(F.transform(spans, place)), lambda x: x["text"]), ",")
    kinds = F.col("found.plain.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("found.plain"), 256).alias("base_sha256"),
                        listed(F.concat("found.plain", "found.added")).alias("spans"))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document stand in benchmark passages, and which items they come from."""
    found = with_benchmark_hits(_table(spark, base_dir, "documents").select("doc_id", "text"),
                                _table(spark, base_dir, "benchmark"))
    hits, items = F.size("overlap.hits").cast("long"), F.col("overlap.items")
    return found.select("doc_id", "overlap.n_words", hits.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (hits > 0).alias("contaminated"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sixteen shards with nearly equal bytes; equal texts share one.  Adding a shard would deal all anew."""
    found = shard_documents(_table(spark, base_dir, "documents"), 16)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
                        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without passages that already stand in an earlier one."""
    documents = _table(spark, base_dir, "documents").select("doc_id", "text")
    return without_repeated_lines(documents).select("doc_id", "text", "n_removed")


def document_token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document, decode it again, and return checksums of both."""
    coded = encode_and_decode(_table(spark, base_dir, "documents"), _tokenizer("word_bpe_49k.json"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint every document and show how it tells an edited text from an unrelated one.

    The edited text has its second half replaced by the start of the next
    document in descending doc_id.
    """
    return compare_with_next(_table(spark, base_dir, "documents"))


def document_shared_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every passage that already stands in an earlier document, with its place there."""
    return shared_passages(_table(spark, base_dir, "documents"))


def filter_order_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five text filters remove in each order, by language, with the good and toxic documents among it."""
    return filter_audit(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))
