"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, data_dir); its result is written as a Parquet table
and read again as the next stage's ``docs``. All but the last return the columns of
``documents``. Only what a stage finds fault with goes; all other documents stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.llm import exact_dedup, language_id, packing, passages, simhash
from plantflow.llm.columns import unused
from plantflow.llm.queries import VOCABULARY
from plantflow.llm.token_ids import tokenizer_file
from plantflow.plans.storage import job_dir, write_table
from plantflow.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language the model, trained on the labelled ones, can't tell."""
    model = language_id.train(docs)
    name = unused(docs, "found")
    found = docs.withColumn(name, language_id.predict(docs["text"], model))
    return found.where(~F.col(name)["rejected"]).select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in at most two bits."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out passages of fifty words or more that an earlier document has."""
    return passages.cut_repeated_passages(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2,048 token ids."""
    return packing.pack_documents(docs, tokenizer_file(VOCABULARY), end_id=1)


STAGES = [
    ("language_id", known_language),
    ("exact_dedup", without_copies),
    ("simhash_dedup", without_near_copies),
    ("passage_dedup", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``; returns the packed pieces."""
    folder, docs = job_dir(spark, "corpus"), read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), f"{folder}/{name}")
    return docs
