"""Exact duplicates by content-defined chunk recipes, in DataFrame operations only.

A text is cut where its own characters say so, which makes equal stretches of different texts
fall into equal chunks soon after they begin. Each distinct chunk gets a short identifier, verified against the chunks'
SHA-256 digests, and a document becomes the ordered list of its chunks' identifiers. Texts are
equal when their lists are. Only digests and identifiers are shuffled, never the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantflow.llm.columns import unused
from plantflow.plans.storage import job_dir, write_table

#: Successive matches cover the text: a cut needs 512 characters and a sentence end after a
#: vowel and a letter up to m, which few have; a stretch without one is cut at 16,384.
CHUNK = r"(?s).{509,16381}?[aeiou][a-m][.!?\n]|.{1,16384}"


def text_digest(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def chunks(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per chunk: ``doc_id``, ``text_sha256``, ``position``, and the chunk's ``short``
    identifier and ``digest``. An empty text has one row with nulls."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(
        F.col(id_col).alias("doc_id"),
        text_digest(F.col(text_col)).alias("text_sha256"),
        F.posexplode_outer(F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))).alias("position", "chunk"),
    )
    return found.select(
        "doc_id",
        "text_sha256",
        "position",
        F.xxhash64("chunk").alias("short"),
        F.unhex(F.sha2("chunk", 256)).alias("digest"),
    ).withColumn("short", F.when(F.col("position").isNotNull(), F.col("short")))


def recipes(found: DataFrame) -> DataFrame:
    """Each document's ordered list of verified chunk identifiers.

    Different chunks that share a short identifier are told apart by their place among its
    digests; there are hardly ever any.
    """
    shared = (
        found.where(F.col("short").isNotNull())
        .select("short", "digest")
        .distinct()
        .groupBy("short")
        .count()
        .where("count > 1")
        .select("short")
    )
    clashes = (
        found.select("short", "digest")
        .join(shared, "short", "left_semi")
        .groupBy("short")
        .agg(F.sort_array(F.collect_set("digest")).alias("digests"))
    )
    # As a table of its own it is broadcast when small, and never shares a task with a chunk
    # that very many documents have.
    clashes = write_table(clashes, job_dir(found.sparkSession, "clashes"))
    verified = found.join(clashes, "short", "left").select(
        "doc_id",
        "text_sha256",
        "position",
        F.struct("short", F.coalesce(F.array_position("digests", F.col("digest")), F.lit(0)).alias("place")).alias("chunk_id"),
    )
    ordered = F.sort_array(F.collect_set(F.struct("position", "chunk_id")))
    # An empty text's one row has no position; its recipe is the empty list.
    known = F.filter(ordered, lambda x: x["position"].isNotNull())
    return (
        verified.groupBy("doc_id", "text_sha256")
        .agg(known.alias("parts"))
        .select("doc_id", "text_sha256", F.transform("parts", lambda x: x["chunk_id"]).alias("recipe"))
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents with identical texts; of each group the largest id stays.

    One row per document, dropped ones too: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` and ``n_chunks``. A null text counts as empty, and empty texts are equal.
    Rows that repeat both id and text are one document; a null id never wins over another.
    """
    spark = docs.sparkSession
    found = write_table(chunks(docs, id_col, text_col), job_dir(spark, "chunks"))
    lists = write_table(recipes(found), job_dir(spark, "recipes"))
    groups = lists.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    # As a table of its own, so that Spark can split the join of a text with very many copies.
    groups = write_table(groups, job_dir(spark, "groups"))
    return lists.join(groups, "recipe").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
        F.size("recipe").alias("n_chunks"),
    )


def drop_repeated_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of those that repeat both id and text. Only such rows are shuffled."""
    key, digest = unused(docs, "key"), unused(docs, "digest")
    repeated = docs.groupBy(F.col(id_col).alias(key), text_digest(F.col(text_col)).alias(digest)).count()
    repeated = write_table(repeated.where("count > 1").drop("count"), job_dir(docs.sparkSession, "repeated-rows"))
    same = F.col(id_col).eqNullSafe(F.col(key)) & (text_digest(F.col(text_col)) == F.col(digest))
    again = docs.join(repeated, same, "left_semi").withColumn(digest, text_digest(F.col(text_col)))
    return docs.join(repeated, same, "left_anti").union(again.dropDuplicates([id_col, digest]).drop(digest))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each text: that of the kept document, once."""
    key, digest = unused(docs, "key"), unused(docs, "digest")
    dropped = exact_duplicates(docs, id_col, text_col).where("NOT kept")
    dropped = dropped.select(F.col("doc_id").alias(key), F.col("text_sha256").alias(digest))
    docs = drop_repeated_rows(docs, id_col, text_col)
    same = F.col(id_col).eqNullSafe(F.col(key)) & (text_digest(F.col(text_col)) == F.col(digest))
    return docs.join(dropped, same, "left_anti")
