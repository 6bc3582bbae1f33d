"""Prepares a corpus for training: from raw documents to packed token sequences.

Each stage is a function of (spark, docs, folder), where ``docs`` is what the stage before it
kept and ``folder`` holds the other tables. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plie.llm.corpus import read_table
from plie.llm.line_spread import remove_boilerplate
from plie.llm.packing import packed_pieces
from plie.llm.quality import score_texts, train_on_labels
from plie.llm.shingle_join import without_near_copies
from plie.llm.source_mixing import mixed_documents
from plie.session import new_work_dir


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts. Without labels of both classes, all stay."""
    model = train_on_labels(docs, read_table(spark, folder, "labels"))
    if not model.squares.any():
        return docs
    return score_texts(docs.withColumnRenamed("score", "_score"), model).where("score >= 0.5").drop("score").withColumnRenamed("_score", "score").select(*docs.columns)


def own_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, each without the lines that ten or more sources share and that an earlier document keeps."""
    return remove_boilerplate(docs, count="_lines_removed").select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_copies(docs)


def weighted_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """What the mix takes of each document, repeats included."""
    return mixed_documents(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents in their sequences of 4096 tokens."""
    return packed_pieces(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", own_lines),
    ("near copies", distinct_documents),
    ("source mixing", weighted_sources),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``documents``. Each result is written to the shared work folder and read again."""
    docs, work = read_table(spark, folder, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
