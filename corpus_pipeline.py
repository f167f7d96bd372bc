"""Prepare a table of documents for training, in stages.

Documents that break the quality rules go, then all but one of each group of near copies,
then text that an earlier document holds too.  What is left is mixed to target weights, by
repeating or leaving out documents, and encoded.  Each stage's result is written to the
session's shared work folder before the next one reads it.

All stages but the last return the columns they were given, with NULLs as they were and
further columns untouched, whatever their names.  NULL and blank texts fail the quality
rules.  Rows with equal ids count as one document among near copies and repeats, and are
mixed alike; rows with a NULL id repeat nothing.  An empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blobcatalog.llm import mixing, near_duplicates, pieces, quality, repeats
from blobcatalog.llm.words import keep_rows
from blobcatalog.sources.storage import new_work_dir
from blobcatalog.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: The columns that stages read.
COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def leaving_other_columns(stage: Stage) -> Stage:
    """Keep further columns under names of their own during a stage, so that it can't replace them."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        others = {c: f"_other_{i}" for i, c in enumerate(docs.columns) if c not in COLUMNS}
        done = stage(spark, docs.withColumnsRenamed(others), data_dir)
        return done.withColumnsRenamed({new: old for old, new in others.items()})

    return run_stage


@leaving_other_columns
def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_rows(quality.judge(docs), F.col("kept")).select(*docs.columns)


@leaving_other_columns
def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, and all that have none."""
    copies = near_duplicates.near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


@leaving_other_columns
def cut_repeated_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the text that an earlier one holds; those with nothing left go.

    A character of which a cut would leave only some bytes goes as a whole.
    """
    cut = repeats.remove_repeats(docs, whole_characters=True)
    cut = cut.withColumn("text", F.when(F.size("removed_spans") > 0, F.col("kept_bytes").cast("string")).otherwise(F.col("text")))
    return cut.where((F.size("removed_spans") == 0) | F.col("text").rlike(r"\S")) \
        .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


@leaving_other_columns
def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the target weights of their domain, language and source ask for."""
    used = mixing.mix(mixing.with_sources(docs), mixing.TARGETS)
    return used.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with `ids`, those of their texts, and their number `n_tokens`; columns of these names are replaced."""
    return pieces.encode_texts(docs, pieces.read_model()).drop("decoded").withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_near_copies),
    ("repeated text", cut_repeated_text),
    ("source mixing", mix_sources),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the `documents` table of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, "corpus-" + name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
