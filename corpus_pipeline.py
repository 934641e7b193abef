"""Prepare ``documents`` for training, stage by stage.

Every stage is a function of ``(spark, docs, tables_dir)``.  What it returns is
written as Parquet and read again as the next stage's ``docs``, so a stage can be
repeated alone and a lost executor costs no earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.language_id import correct_languages
from tidewater.llm.near_copies import drop_near_copies
from tidewater.llm.privacy import redact
from tidewater.llm.sequence_packing import pack_documents
from tidewater.llm.source_mixing import mix_documents
from tidewater.session import run_folder
from tidewater.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts in no determinable language, correct wrong labels and fill in missing ones."""
    return correct_languages(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def remove_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Generalise personal data, and the words that give it away, in every text."""
    return redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw the sources' texts by their target weights."""
    return mix_documents(spark, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the tokens of all texts in training sequences."""
    return pack_documents(spark, docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("personal data", remove_personal_data),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the stages' tables stay in a new shared folder."""
    docs, folder = read_table(spark, tables_dir, "documents"), run_folder(spark, "corpus_pipeline")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
