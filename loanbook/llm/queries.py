"""Jobs that apply the text operators to a whole corpus; each takes the session and its folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.byte_bpe import round_trip
from loanbook.llm.decontamination import find_contamination
from loanbook.llm.hard_negatives import hard_negatives
from loanbook.llm.html_text import visible_text
from loanbook.llm.near_duplicates import near_duplicates
from loanbook.llm.personal_data import learn_patterns, personal_data
from loanbook.llm.ranked_search import rank_documents
from loanbook.llm.shared import new_shared_path, tokenizer_file
from loanbook.llm.simhash import similar_fingerprints
from loanbook.llm.token_counts import token_count
from loanbook.llm.token_shards import read_token_shards, write_token_shards
from loanbook.llm.toxicity import ToxicityModel, bounded_sample, fit_toxicity

#: Labelled documents that the toxicity model learns from, at most.
TRAINING_ROWS = 40_000


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    coded = _documents(spark, folder).select("doc_id", round_trip(spark, F.col("text"), ranks).alias("coded"))
    return coded.select("doc_id", *_code_digests("coded"))


def _code_digests(column: str) -> list[Column]:
    ids = F.col(f"{column}.ids")
    return [
        (F.octet_length(ids) / 4).cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2(F.col(f"{column}.decoded"), 256).alias("decoded_sha256"),
    ]


def store_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token shards, read them back and give each one's place and checksum."""
    shards = new_shared_path(spark, "tokens")
    write_token_shards(_documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), shards)
    return read_token_shards(spark, shards).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Size and token count of every document, and whether it exceeds a context of 4096 tokens."""
    text = F.col("text")
    counted = _documents(spark, folder).select(
        "doc_id",
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(spark, text, tokenizer_file("piece_bpe_32k.model")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page, laid out in lines."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return pages.select("page_id", "url", visible_text(F.col("html")).alias("text"))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near copies and its number of links to other texts."""
    return near_duplicates(_documents(spark, folder)).withColumnRenamed("id", "doc_id")


def _is_held_out() -> Column:
    """A quarter of the documents, chosen by id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def toxicity_model(spark: SparkSession, documents: DataFrame, folder: str) -> ToxicityModel:
    """A model of the labels that aren't held out."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic").where(~_is_held_out())
    sample = bounded_sample(labels, TRAINING_ROWS)  # small enough to send to every executor
    return fit_toxicity(documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, and whether it counts as toxic."""
    documents = _documents(spark, folder)
    scored = toxicity_model(spark, documents, folder).score(documents.select("doc_id", "text"))
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, with how much of the item they share."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return find_contamination(_documents(spark, folder), benchmark).withColumnRenamed("id", "doc_id")


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: counts of the known formats, their digest, and all spans."""
    documents = _documents(spark, folder)
    found = documents.select("doc_id", personal_data(F.col("text"), learn_patterns(documents)).alias("found"))
    known = F.filter("found", lambda span: span["kind"] != "identifier")
    count = lambda kind: F.size(F.filter("found", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    written = lambda spans: F.array_join(
        F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ","
    )
    return found.select(
        "doc_id",
        *map(count, ("email", "ip", "card", "phone")),
        F.sha2(written(known), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"),
    )


def link_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the component of documents that it belongs to."""
    return similar_fingerprints(_documents(spark, folder)).select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def rank_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty best documents for each benchmark item."""
    found = rank_documents(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def mine_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Near misses for every fiftieth vector and its positives, with some labels moved on by one.

    The moved labels put confusable rows of the same neighbourhood under different labels.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").withColumn("label", moved)
    return hard_negatives(rows, F.col("vec_id") % 50 == 0)
