"""Named corpus jobs: functions of a session and a folder of tables.

Vocabulary files are looked up in the folder that $TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantflow.llm import (
    byte_pair_codec,
    clustering,
    exact_dedup,
    language_id,
    packing,
    passages,
    simhash,
    token_counts,
    token_store,
    warc,
    whitening,
)
from plantflow.llm.token_ids import tokenizer_file
from plantflow.llm.vectors import is_whole, whole_numbers
from plantflow.plans.storage import job_dir, write_table
from plantflow.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
RANKS = "byte_bpe_multi_50k.tiktoken"


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 ids."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.pack_documents(docs, tokenizer_file(VOCABULARY), end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document, as they count in the whole document."""
    docs = read_table(spark, data_dir, "documents")
    return token_counts.section_token_counts(docs, tokenizer_file(VOCABULARY))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have the same text, and which of them stays."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus's token ids to a new token store and list its documents from it."""
    path = job_dir(spark, "token-store")
    token_store.write_store(read_table(spark, data_dir, "documents"), path, tokenizer_file(VOCABULARY), end_id=0)
    return token_store.read_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, by a model that has not seen the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 5 == 0
    model = language_id.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.predict(F.col("text"), model).alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"), "found.rejected"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of documents, by fingerprints of three-word shingles."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document by a rank file, and the bytes they decode to, as digests."""
    docs = read_table(spark, data_dir, "documents")
    path = tokenizer_file(RANKS)
    ids = docs.select("doc_id", byte_pair_codec.encode_text(F.col("text"), path).alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(byte_pair_codec.decode_ids(F.col("ids"), path), 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of fifty words or more that an earlier document has too."""
    return passages.repeated_passages(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every web page, give every record a gzip member of its own, and list what is read back."""
    folder = job_dir(spark, "web-archives")
    pages = read_table(spark, data_dir, "pages")
    warc.write_streams(warc.page_records(pages, "page_id", "url", "html", "2026-01-01T00:00:00Z"), f"{folder}/streams")
    warc.normalise(spark, f"{folder}/streams", f"{folder}/normalised")
    number = lambda urn: F.nullif(F.regexp_extract(urn, r":(-?\d*)>", 1), F.lit("")).cast("bigint")
    return warc.read_records(spark, f"{folder}/normalised").select(
        number("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload"), "payload_bytes").cast("bigint").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type",
        number("refers_to").alias("refers_to"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the first 32 principal axes, in standard deviations from the mean."""
    rows = read_table(spark, data_dir, "embeddings").where(is_whole(F.col("embedding")))
    rows = rows.select("vec_id", whole_numbers(F.col("embedding"), shift=1_000_000).alias("x"))
    found, model, error = whitening.whiten(rows, "vec_id", "x", components=32)
    n, sums, explained = (model.n, list(model.sums), model.explained()) if model else (0, [], [])
    # Whole numbers to the end: a sum too large for a bigint is an error, never a wrong number.
    apart = F.zip_with("x", F.lit(sums).cast("array<bigint>"), lambda x, total: x * n - total)
    deviation = F.aggregate(apart, F.lit(0).cast("bigint"), lambda total, a: total + a * a)
    found = found.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return found.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(explained).cast("array<double>"), "place").alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding of 64 components, with the clusters' inertia and final centroids."""
    rows = read_table(spark, data_dir, "embeddings").where(is_whole(F.col("embedding")) & (F.size("embedding") == 64))
    rows = rows.select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    found, centroids = clustering.cluster(rows, "vec_id", "vector", order, clusters=16, rounds=3)
    found = write_table(found, job_dir(spark, "clusters"))
    # One row per cluster, so the total runs over 16 rows at most.
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = inertia.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    text = F.array_join(F.get(F.lit(centroids.tolist()).cast("array<array<string>>"), "cluster"), ",")
    return found.join(F.broadcast(inertia), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(text, 256).alias("centroid_sha256")
    )
