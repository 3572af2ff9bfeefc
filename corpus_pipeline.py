"""A training corpus from raw documents: filtered, deduplicated, redacted and tokenized.

Each stage takes (spark, docs, folder) and returns a table, which is written to the shared folder
and read back as the next stage's documents. Null texts count as empty, texts are read whole,
further columns are kept until the last stage, and an empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.byte_bpe import token_ids
from loanbook.llm.decontamination import find_contamination
from loanbook.llm.near_duplicates import near_duplicates
from loanbook.llm.personal_data import learn_patterns, redacted
from loanbook.llm.queries import toxicity_model
from loanbook.llm.shared import stored, tokenizer_file

#: From this probability on, a document counts as toxic.
TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that aren't likely to be toxic, by a model of the folder's labels.

    Repeated rows share a score, so they stay or go together. Without labels of both kinds, all stay.
    """
    score = "_toxicity_score"
    return toxicity_model(spark, docs, folder).score(docs, score_column=score).where(F.col(score) < TOXIC).drop(score)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near copies: the one whose id names the class, the least.

    Null and empty texts are copies of each other. Rows that share an id are one document and stay
    or go together; rows without an id stay.
    """
    copies = near_duplicates(docs).where("id != class_id").select(F.col("id").alias("doc_id")).distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any benchmark item. Null and empty texts hold none; rows without an id stay."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    leaks = find_contamination(docs, benchmark).select(F.col("id").alias("doc_id")).distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def remove_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and the length brought up to date.

    Null texts stay null. Repeated rows all return.
    """
    clean = docs.withColumn("text", redacted(F.col("text"), learn_patterns(docs)))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids, packed as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids. Repeated rows all return.
    """
    ids = token_ids(spark, F.col("text"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return docs.select("doc_id", ids.alias("ids")).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", remove_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, from the folder's documents to token ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
