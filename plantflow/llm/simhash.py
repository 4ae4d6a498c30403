"""Near-duplicate documents by SimHash, found with deletion-variant signatures.

A fingerprint is cut into so few segments that, of two fingerprints within the allowed number
of differing bits, one segment differs in at most one bit. Every segment is indexed as it is
and once per bit with that bit left out; an equality join of these variants finds all pairs,
and their full distance is checked in the join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from plantflow.llm.components import connected_components
from plantflow.plans.storage import job_dir, write_table

_BLOCK = 1 << 16


def simhash(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """64-bit fingerprint, unsigned: a bit is set if it is in over half the shingles' hashes.

    ASCII letters are lower-cased, words part at ASCII white space, and shingles are joined by
    a space and hashed with XXH64. Fewer words than a shingle has are one shingle; a text
    without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - width + 1], ends[width - 1 :]
    set_bits = np.zeros(64, "i8")
    for at in range(0, len(starts), _BLOCK):
        spans = zip(starts[at : at + _BLOCK].tolist(), ends[at : at + _BLOCK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], seed) for a, b in spans], "<u8")
        set_bits += np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="i8")
    return int(np.packbits(2 * set_bits > len(starts), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of each whole text as a signed 64-bit integer."""

    @arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t.as_py(), shingle_words) for t in texts], "u8").view("i8"))

    return prints(text)


def close_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """All pairs ``a``, ``b`` of the distinct fingerprints in column ``fingerprint`` that differ
    in 1 to ``max_bits`` bits (some pairs twice)."""
    segments = max_bits // 2 + 1
    bounds = [64 * i // segments for i in range(segments + 1)]
    masks, bits = [], []
    for low, high in zip(bounds, bounds[1:]):
        segment = (1 << high) - (1 << low)
        masks += [segment] + [segment & ~(1 << bit) for bit in range(low, high)]
        bits += [0] + [1 << bit for bit in range(low, high)]
    signed = lambda values: np.array(values, "u8").view("i8").tolist()
    variants = F.arrays_zip(F.lit(signed(masks)).alias("mask"), F.lit(signed(bits)).alias("bit"))
    keyed = prints.select("fingerprint", F.posexplode(variants).alias("variant", "cut")).select(
        "fingerprint",
        "variant",
        F.col("fingerprint").bitwiseAND(F.col("cut.mask")).alias("rest"),
        F.col("cut.bit").alias("bit"),
    )
    # A left-out bit is 0 on one side and 1 on the other; whole segments are on both sides.
    has_bit = F.col("fingerprint").bitwiseAND(F.col("bit")) != 0
    zeros = keyed.where(~has_bit).select("variant", "rest", F.col("fingerprint").alias("a"), (F.col("bit") == 0).alias("whole"))
    ones = keyed.where(has_bit | (F.col("bit") == 0)).select("variant", "rest", F.col("fingerprint").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    # Spark takes the variants to be as small as the table they come from, and would broadcast them.
    pairs = zeros.join(ones.hint("merge"), ["variant", "rest"]).where(near & (~F.col("whole") | (F.col("a") < F.col("b"))))
    return pairs.select("a", "b")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Link documents whose fingerprints differ in at most ``max_bits`` bits.

    One row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 lower-case hexadecimal digits)
    and ``component_id``, the smallest id that can be reached over links, itself included. Null
    and empty texts have fingerprint zero and are linked like any other. Equal fingerprints
    are compared once; rows without an id get the component of their fingerprint.
    """
    spark = docs.sparkSession
    prints = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint")
    )
    prints = write_table(prints, job_dir(spark, "simhash"))
    classes = write_table(
        prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), job_dir(spark, "simhash-classes")
    )
    # One row per text, which is too much to broadcast, however well its file is compressed.
    known = classes.where("first_id IS NOT NULL").hint("merge")
    pairs = close_fingerprints(known.select("fingerprint"), max_bits)
    links = pairs.join(known.toDF("a", "first_a"), "a").join(known.toDF("b", "first_b"), "b")
    components = connected_components(links.select(F.col("first_a").alias("a"), F.col("first_b").alias("b")))
    classes = classes.join(components.hint("merge"), F.col("first_id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id")
    )
    # As a table of its own, so that Spark can split the join of a fingerprint with very many copies.
    classes = write_table(classes, job_dir(spark, "simhash-components"))
    return prints.join(classes.hint("merge"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one of smallest id."""
    found = near_duplicates(docs, shingle_words, max_bits, id_col, text_col)
    dropped = found.where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, docs[id_col] == dropped["doc_id"], "left_anti")
