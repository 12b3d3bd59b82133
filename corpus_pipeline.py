"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, tables_dir)``. Its result is
written as Parquet and read again as the next stage's documents. All but the
last return documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcalls.llm.boilerplate import remove_boilerplate
from sparkcalls.llm.languages import UNKNOWN, fit_languages, identify_languages
from sparkcalls.llm.mixing import mix_sources
from sparkcalls.llm.packing import pack_documents
from sparkcalls.llm.simhash import near_duplicate_groups
from sparkcalls.llm.storage import stored
from sparkcalls.sources.tables import read_table

#: Of sentences in learned languages, with words that no labelled text has, all lie above this lead over an
#: unknown language; of those in other languages, most lie below.
LEAST_LEAD = -0.17


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones have; NULL texts and texts without a letter go."""
    model = fit_languages(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = identify_languages(docs.select(F.struct("*").alias("doc"), "text"), model)
    return rows.where((F.col("lang_pred") != UNKNOWN) & (F.col("lead") >= LEAST_LEAD)).select("doc.*")


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that ten or more sources show, and their new lengths; NULL texts stay NULL."""
    shorter = remove_boilerplate(docs).select(*docs.columns)
    return shorter.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near-duplicates, the first in the order of the files.

    All documents without a word, NULL texts included, are one group.
    """
    rows = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered")
    groups = near_duplicate_groups(rows.select("row", F.col("doc.text").alias("text")), id_col="row")
    kept = groups.where(F.col("row") == F.col("component_id")).select("row")
    return rows.join(kept, "row").select("doc.*")


def balance_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents replicated so that a source weighs the square root of its size; texts play no part."""
    return mix_sources(docs, weight=F.sqrt("n")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 4096 tokens; NULL counts as an empty text."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_boilerplate_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("mixture", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns what the last one returns."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"stage-{name}")
    return docs
