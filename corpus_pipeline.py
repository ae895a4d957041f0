"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallflow.llm.exact_dedup import drop_copies
from recallflow.llm.language import drop_unidentified, held_out, train
from recallflow.llm.packing import pack_documents
from recallflow.llm.repeated_passages import remove_repeated_passages
from recallflow.llm.similar_documents import similar_groups
from recallflow.session import fresh_folder
from recallflow.sources.tables import read_table

SIMILAR_WORDS = 5
SIMILAR_PERCENT = 80


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that labelled ones are written in; those without a label get the predicted one."""
    return drop_unidentified(docs, train(docs.where(~held_out("doc_id"))), label="lang")


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group whose word n-grams largely agree. Rows without an id are in no group and stay."""
    groups = similar_groups(docs, n=SIMILAR_WORDS, percent=SIMILAR_PERCENT)
    later = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each without the long passages that other documents hold too."""
    kept = remove_repeated_passages(docs, plain=False, whole_rows=True)
    made = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return kept.select(*[made.get(c, F.col("source").getField(c)).alias(c) for c in docs.columns])


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All remaining text as token sequences of the training window's length."""
    return pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written and read again by the next."""
    docs = read_table(spark, sf_dir, "documents")
    folder = fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
