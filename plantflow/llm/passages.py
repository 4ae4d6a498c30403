"""Near-duplicate passages across documents, by compact windows.

A document is taken as the sequence of its five-word shingles. Under one min-hash function, all
passages that contain a certain shingle and no smaller one form a compact window, and the
Cartesian tree over the shingles' hashes lists all windows wide enough for a passage. A window's
signature is that shingle with a neighbouring one, so that a common phrase alone makes no match.
An anchor is a run of 25 words whose hash is the smallest of 26 runs in a row: whatever fifty
words two documents share, they share an anchor there.

Every window and anchor is matched with the first document that has its signature and with the
nearest earlier one. Where the matched intervals of enough hash functions overlap, or an anchor
matches, the two texts are compared shingle by shingle. Shared lines can still point to documents
that lack the rest of a passage. So where an anchor with an earlier copy lies in no passage found,
all runs of fifty words around it are compared as a whole, in every document that has it. Around
short anchors left over then, runs of fifty words that differ in one word are found the same way.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantflow.llm.columns import unused
from plantflow.llm.token_ids import SPACE, blocks
from plantflow.plans.storage import job_dir, write_table

SHINGLE_WORDS = 5
MIN_WORDS = 50
SIMILARITY = 0.8
#: Min-hash functions, and how many of them must agree on a stretch before texts are compared.
HASHES = 4
ENOUGH_HASHES = 2
#: Shingles from the smallest one to its neighbour in the signature: after it for every other
#: hash function and before it for the rest, so that a passage's edge can't spoil all of them.
NEIGHBOUR = 5
#: A signature's last three bits: its hash function, or that it is an anchor's or a short anchor's.
_KINDS, _ANCHOR, _SHORT_ANCHOR = 8, 4, 5
ANCHOR_WORDS = MIN_WORDS // 2
SHORT_ANCHOR_WORDS = ANCHOR_WORDS // 2 + 1
#: A signature found in more rows than this is dealt over several tasks. It is known from one in
#: so many documents; which ones are split changes the work's plan, not what is compared.
PART_ROWS = 100_000
_LOOKED_AT = 64
_SPAN_BITS = 32
#: Words whose windows are looked for at a time; a longer document is one block.
_BLOCK_WORDS = 1 << 17
#: A place within a block is scattered by an odd factor and gathered by its inverse.
_PLACES = np.uint64((1 << 28) - 1)
_SCATTER = np.uint64(0x9E3779B)
_GATHER = np.uint64(pow(0x9E3779B, -1, 1 << 28))


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of SplitMix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class _WordHashes:
    """Hashes of words in lower case: polynomials of their characters, computed for all words of a
    text at once. The powers are kept from one text to the next."""

    _BASE = 0x9E3779B97F4A7C15

    def __init__(self):
        self._powers = self._inverse = np.empty(0, "u8")

    def of(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """End and hash of every word."""
        begins, ends = _word_edges(characters := _characters(text))
        lower = text.lower()
        if lower != text:
            characters = _characters(lower)
            # A letter can become two.
            first, end = (begins, ends) if len(lower) == len(text) else _word_edges(characters)
        else:
            first, end = begins, ends
        total, inverse = self.sums(characters)
        return ends, (total[end] - total[first]) * inverse[first]

    def sums(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The polynomial up to every place, and the factors that move a part to the front."""
        if len(values) >= len(self._powers):
            size = max(len(values) + 1, 2 * len(self._powers))
            bases = self._BASE, pow(self._BASE, -1, 1 << 64)
            self._powers, self._inverse = (np.cumprod(np.append(np.uint64(1), np.full(size, base, "u8"))) for base in bases)
        total = np.zeros(len(values) + 1, "u8")
        np.cumsum(values * self._powers[: len(values)], out=total[1:])
        return total, self._inverse


def _characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


_IS_SPACE = np.array([bool(re.match(f"[{SPACE}]", chr(c))) for c in range(0x3002)])


def _word_edges(characters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    space = np.ones(len(characters) + 2, bool)
    space[1:-1] = _IS_SPACE[np.minimum(characters, len(_IS_SPACE) - 1)]
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of five words, from the words' hashes."""
    n = len(words) - SHINGLE_WORDS + 1
    if n < 1:
        return np.empty(0, "u8")
    total = np.zeros(n, "u8")
    for i in range(SHINGLE_WORDS):
        total = _mix(total + words[i : i + n])
    return total


def _hashed(shingle_hashes: np.ndarray, k: int) -> np.ndarray:
    """The shingles under the k-th min-hash function."""
    return _mix(shingle_hashes ^ np.uint64((k + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))


def run_hashes(shingle_hashes: np.ndarray, words: int) -> np.ndarray:
    """Hashes of all runs of so many words."""
    width = words - SHINGLE_WORDS + 1
    total = np.append(np.uint64(0), np.cumsum(_mix(shingle_hashes)))
    return _mix(total[width:] - total[:-width])


def anchors(runs: np.ndarray, width: int) -> np.ndarray:
    """Places of the runs that are the smallest of ``width`` in a row."""
    places = np.arange(len(runs), dtype="u8") * _SCATTER & _PLACES
    least, size = runs & ~_PLACES | places, 1
    while size < width:
        step = min(size, width - size)
        least, size = np.minimum(least[:-step], least[step:]), size + step
    changes = np.concatenate([[True], least[1:] != least[:-1]])
    return ((least[changes] & _PLACES) * _GATHER & _PLACES).astype("i8")


def compact_windows(hashes: np.ndarray, ends: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``first``, ``least`` and ``last`` of every Cartesian-tree node that spans ``width`` places or more.

    ``hashes`` holds the shingles of several documents, each up to its place in ``ends``. All
    passages within a node that contain ``least`` have their smallest hash there. The trees grow
    level by level, all at once. A hash keeps its upper bits and takes its scattered place as
    lower ones: the smallest value then tells where it is, and repeated words, whose hashes
    tie, don't make a tree deep.
    """
    places = np.arange(len(hashes), dtype="u8") * _SCATTER & _PLACES
    order = np.append(hashes & ~_PLACES | places, np.uint64(0))  # a node may end at the last place
    first, end = np.concatenate([[0], ends[:-1]]), ends
    found = []
    while True:
        wide = end - first >= width
        first, end = first[wide], end[wide]
        if not len(first):
            break
        smallest = np.minimum.reduceat(order, np.stack([first, end], axis=1).ravel())[::2]
        least = ((smallest & _PLACES) * _GATHER & _PLACES).astype("i8")
        found.append((first, least, end - 1))
        first, end = np.stack([first, least + 1], axis=1).ravel(), np.stack([least, end], axis=1).ravel()
    return tuple(map(np.concatenate, zip(*found))) if found else (np.empty(0, "i8"),) * 3


def text_words(text: str, known: _WordHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First character (or white space before it), end and hash of every word."""
    parts = [(start, *known.of(text[start:end])) for start, end in blocks(text)]
    ends = np.concatenate([np.empty(0, "i8"), *(start + ends for start, ends, _ in parts)])
    return np.append(0, ends)[:-1], ends, np.concatenate([np.empty(0, "u8"), *(hashes for *_, hashes in parts)])


def text_windows(docs: DataFrame) -> DataFrame:
    """``signature``, ``doc_id`` and ``span`` (first character and end, packed into one
    integer) of all compact windows that can hold a passage, and of all anchors. An anchor's span
    is that of all runs of fifty words around it. The signature's last bits tell what it is."""
    width = MIN_WORDS - SHINGLE_WORDS + 1
    anchor_kinds = (_ANCHOR, ANCHOR_WORDS, MIN_WORDS), (_SHORT_ANCHOR, SHORT_ANCHOR_WORDS, ANCHOR_WORDS)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordHashes()
        texts: list[tuple[np.ndarray, ...]] = []
        parts: list[tuple[np.ndarray, ...]] = []

        def found() -> pa.RecordBatch:
            doc_ids, starts, word_ends, hashes = zip(*texts)
            doc_of = np.repeat(doc_ids, list(map(len, hashes)))
            # First character of each shingle's first word, and end of its last word.
            start = np.concatenate([s[: len(h)] for s, h in zip(starts, hashes)])
            end = np.concatenate([e[SHINGLE_WORDS - 1 :] for e in word_ends])
            all_hashes, bounds = np.concatenate(hashes), np.cumsum(list(map(len, hashes)))
            text_of = np.repeat(np.arange(len(hashes)), list(map(len, hashes)))
            for k in range(HASHES):
                mixed = _hashed(all_hashes, k)
                first, least, last = compact_windows(mixed, bounds, width)
                text_first, text_last = np.append(0, bounds)[text_of[least]], bounds[text_of[least]] - 1
                neighbour = np.clip(least + (-NEIGHBOUR if k % 2 else NEIGHBOUR), text_first, text_last)
                signature = _mix(mixed[least] + all_hashes[neighbour])
                signature = signature & ~np.uint64(_KINDS - 1) | np.uint64(k)
                parts.append((signature.view("i8"), doc_of[least], start[first] << _SPAN_BITS | end[last]))
            block = [pa.array(np.concatenate(c)) for c in zip(*parts)]
            texts.clear()
            parts.clear()
            return pa.RecordBatch.from_arrays(block, ["signature", "doc_id", "span"])

        size = 0
        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                starts, ends, words = text_words(text.as_py(), known)
                if len(words) >= MIN_WORDS:
                    hashes = shingles(words)
                    texts.append((doc_id.as_py(), starts, ends, hashes))
                    for kind, length, within in anchor_kinds:
                        runs = run_hashes(hashes, length)
                        at = anchors(runs, within - length + 1)
                        signature = runs[at] & ~np.uint64(_KINDS - 1) | np.uint64(kind)
                        last = np.minimum(at + MIN_WORDS - 1, len(words) - 1)
                        span = starts[np.maximum(at - (MIN_WORDS - length), 0)] << _SPAN_BITS | ends[last]
                        parts.append((signature.view("i8"), np.full(len(at), doc_id.as_py(), "i8"), span))
                    size += len(words)
                if size >= _BLOCK_WORDS:
                    yield found()
                    size = 0
        if texts:
            yield found()

    return docs.mapInArrow(windows, "signature bigint, doc_id bigint, span bigint")


_LINKED = "signature bigint, doc_id bigint, span bigint, first_id bigint, first_span bigint, near_id bigint, near_span bigint"


def _run_starts(values: np.ndarray) -> np.ndarray:
    """For every place, where the run of equal values begins that it lies in."""
    new = np.concatenate([[True], values[1:] != values[:-1]])
    return np.maximum.accumulate(np.where(new, np.arange(len(values)), 0))


def linked(windows: DataFrame) -> DataFrame:
    """Rows whose signature several documents have, each beside a row of the first document and one
    of the nearest earlier document; both are null in the first document itself.

    The rows of a signature meet in one task, in the order of their documents, and pass through
    it as a stream. Of what went before, it keeps the first document's rows until there is a
    second one, and three rows then.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty((3, 0), "i8")
        for batch in batches:
            rows = np.concatenate([kept, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            if not rows.size:
                continue
            signature, doc_id, span = rows
            every = np.arange(len(signature))
            new = every >= kept.shape[1]
            first = _run_starts(signature)
            document = np.maximum(_run_starts(doc_id), first)
            later, near = document > first, document - 1
            second = new & later & (document == every) & (document[near] == first)
            shared = np.zeros(len(every), bool)
            shared[first[second]] = True
            out = np.flatnonzero(np.where(later, new, shared[first]))
            sources = [pa.array(c[at[out]], mask=~later[out]) for at in (first, near) for c in (doc_id, span)]
            names = [column.split()[0] for column in _LINKED.split(", ")]
            yield pa.RecordBatch.from_arrays([*(pa.array(c[out]) for c in rows), *sources], names)
            last = every[-1]
            rest = np.unique([first[last], near[last], last]) if later[last] else every[first[last] :]
            kept = rows[:, rest]

    ordered = windows.repartition("signature").sortWithinPartitions("signature", "doc_id", "span")
    return ordered.select("signature", "doc_id", "span").mapInArrow(link, _LINKED)


def common_signatures(docs: DataFrame, part_rows: int, looked_at: int) -> DataFrame:
    """``part`` and ``signature``: the signatures that very many documents have, each with the
    signatures that its rows are dealt to."""
    some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(looked_at)) == 0)
    rows = text_windows(some).groupBy("signature").agg((F.count("*") * looked_at).alias("rows"))
    parts = F.explode(F.sequence(F.lit(0), F.expr(f"int(rows div {part_rows})"))).alias("number")
    return rows.where(F.col("rows") > part_rows).select("signature", parts, F.expr(f"int(rows div {part_rows}) + 1").alias("parts"))


def links(docs: DataFrame, part_rows: int = PART_ROWS, looked_at: int = _LOOKED_AT) -> DataFrame:
    """``linked`` windows and anchors of all documents, and whether their signature is a ``common``
    one, as a written table.

    A signature that very many documents have is dealt over several tasks by document; the first
    document of each part is then linked with those of the others.
    """
    spark, windows = docs.sparkSession, text_windows(docs)
    common = write_table(common_signatures(docs, part_rows, looked_at), job_dir(spark, "common-signatures"))
    if common.isEmpty():
        return write_table(linked(windows).withColumn("common", F.lit(False)), job_dir(spark, "links"))
    kind = F.expr(f"signature & {_KINDS - 1}")
    part = lambda number: F.xxhash64("signature", number).bitwiseAND(~(_KINDS - 1)).bitwiseOR(kind)
    known = common.select("signature", part(F.col("number")).alias("part"))
    sizes = common.select("signature", "parts").distinct()
    own = part(F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))
    dealt = windows.join(sizes, "signature", "left").withColumn("signature", F.when(F.col("parts").isNotNull(), own).otherwise(F.col("signature")))
    found = linked(dealt).withColumnRenamed("signature", "part").join(known, "part", "left")
    found = write_table(found, job_dir(spark, "links-by-part"))
    leads = F.col("signature").isNotNull() & F.col("first_id").isNull()
    others = found.where(~leads).withColumns({"common": F.col("signature").isNotNull(), "signature": F.coalesce("signature", "part")})
    leads = linked(found.where(leads)).withColumn("common", F.lit(True))
    return write_table(others.drop("part").unionByName(leads), job_dir(spark, "links"))


def agreed_stretches(windows: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, int]]:
    """Interval join of one pair's windows (kind and both spans): where those of enough hash
    functions overlap or an anchor matches, the span in the later document and the hull of the
    matched spans in the earlier one."""
    split = lambda span: (span >> _SPAN_BITS, span & (1 << _SPAN_BITS) - 1)
    spans = [(kind, *split(span), *split(source_span)) for kind, span, source_span in windows]
    events = sorted([(s[1], 1, i) for i, s in enumerate(spans)] + [(s[2], 0, i) for i, s in enumerate(spans)])
    live: set[int] = set()
    open_at, members = None, set()
    counts = [0] * (_ANCHOR + 1)
    enough = lambda: counts[_ANCHOR] > 0 or sum(map(bool, counts)) >= ENOUGH_HASHES
    for at, starts, i in events:
        before = enough()
        counts[spans[i][0]] += 1 if starts else -1
        (live.add if starts else live.discard)(i)
        now = enough()
        if now and not before:
            open_at, members = at, set(live)
        elif now and starts:
            members.add(i)
        elif before and not now:
            if at - open_at >= MIN_WORDS:
                yield open_at, at, min(spans[m][3] for m in members), max(spans[m][4] for m in members)


_STRETCHES = "doc_id bigint, source_id bigint, start bigint, end bigint, source_start bigint, source_end bigint"


def _proven(rows: np.ndarray) -> np.ndarray:
    """Which of a document's linked rows lie between two anchors in a row that are equally far apart
    in the first document: what lies there is the same in both, so no other source is needed."""
    kind, span, first_id, first_span = rows[1:5]
    start, end = span >> _SPAN_BITS, span & (1 << _SPAN_BITS) - 1
    middle = start + end
    at = np.flatnonzero(kind == _ANCHOR)
    at = at[np.argsort(middle[at], kind="stable")]
    # A span is cut off at a text's start or end, but hardly ever at both.
    apart = start - (first_span >> _SPAN_BITS), end - (first_span & (1 << _SPAN_BITS) - 1)
    same = (np.diff(apart[0][at]) == 0) | (np.diff(apart[1][at]) == 0)
    same &= np.diff(first_id[at]) == 0
    after = np.searchsorted(middle[at], middle, "right")
    return np.concatenate([[False], same, [False]])[after] if len(at) else np.zeros(len(kind), bool)


def stretches(found: DataFrame) -> DataFrame:
    """Stretches of two documents to compare, from the linked rows of each document."""

    def of_document(rows: np.ndarray) -> Iterator[tuple[int, ...]]:
        doc_id, (kind, span, first_id, first_span, near_id, near_span) = int(rows[0, 0]), rows[1:]
        near = (near_id != first_id) & ~_proven(rows)
        pairs = np.concatenate([[first_id, kind, span, first_span], np.array([near_id, kind, span, near_span])[:, near]], axis=1)
        pairs = pairs[:, np.argsort(pairs[0], kind="stable")]
        edges = [*np.flatnonzero(np.diff(pairs[0], prepend=pairs[0, 0] - 1)).tolist(), pairs.shape[1]]
        for begin, end in zip(edges, edges[1:]):
            kinds = set(pairs[1, begin:end].tolist())
            if _ANCHOR in kinds or len(kinds) >= ENOUGH_HASHES:
                for stretch in agreed_stretches(list(zip(*pairs[1:, begin:end].tolist()))):
                    yield doc_id, int(pairs[0, begin]), *stretch

    def agreed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [column.split()[0] for column in _STRETCHES.split(", ")]
        kept = np.empty((7, 0), "i8")
        for batch in chain(batches, [None]):
            rows = kept if batch is None else np.concatenate([kept, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            if not rows.size:
                continue
            edges = [*np.unique(_run_starts(rows[0])).tolist(), rows.shape[1]]
            whole = edges if batch is None else edges[:-1]  # more rows of the last document may follow
            out = [stretch for begin, end in zip(whole, whole[1:]) for stretch in of_document(rows[:, begin:end])]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names)
            kept = rows[:, whole[-1] :]

    kind = F.expr(f"signature & {_KINDS - 1}").alias("kind")
    rows = found.where(f"first_id IS NOT NULL AND signature & {_KINDS - 1} <= {_ANCHOR}").select("doc_id", kind, "span", "first_id", "first_span", "near_id", "near_span")
    return rows.repartition("doc_id").sortWithinPartitions("doc_id").mapInArrow(agreed, _STRETCHES)


def whole_runs(docs: DataFrame, found: DataFrame, passages: DataFrame) -> DataFrame:
    """Stretches that share fifty words, around anchors that have an earlier copy but lie in none of
    the ``passages`` found so far, or at the edge of one where several documents have the anchor."""
    spark = docs.sparkSession
    start, end = F.expr(f"shiftright(span, {_SPAN_BITS})"), F.expr(f"span & {(1 << _SPAN_BITS) - 1}")
    copied = found.where(f"signature & {_KINDS - 1} = {_ANCHOR}").select("signature", "doc_id", "first_id", "near_id", "common", start.alias("start"), end.alias("end"))
    spans = passages.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("passages"))
    # The anchor lies about in the middle of its span.
    middle = (F.col("start") + F.col("end")) / 2
    inside = F.exists("passages", lambda p: (p["start"] <= middle) & (middle <= p["end"]))
    whole = F.exists("passages", lambda p: (p["start"] <= F.col("start")) & (F.col("end") <= p["end"]))
    # Both documents of a pair have been compared, but of more than three not all have.
    several = F.col("common") | (F.col("near_id") != F.col("first_id"))
    left = F.col("first_id").isNotNull() & ~F.coalesce(F.when(several, whole).otherwise(inside), F.lit(False))
    copied = copied.join(spans, "doc_id", "left").select("signature", "doc_id", "start", "end", left.alias("left"))
    copied = write_table(copied, job_dir(spark, "anchors"))
    wanted = copied.join(write_table(copied.where("left").select("signature").distinct(), job_dir(spark, "anchors-left")), "signature", "left_semi")
    wanted = write_table(wanted.groupBy("doc_id", "start", "end").agg(F.max("left").alias("left")), job_dir(spark, "runs-wanted"))
    text = F.expr("substring(text, int(start) + 1, int(end - start))").alias("text")
    pieces = docs.join(wanted, "doc_id").select("doc_id", "left", "start", text)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordHashes()
        for batch in batches:
            parts = []
            for doc_id, left, start, text in zip(*(c.to_pylist() for c in batch.columns)):
                starts, ends, words = text_words(text, known)
                if len(words) >= MIN_WORDS:
                    hashes = run_hashes(shingles(words), MIN_WORDS).view("i8")
                    n = len(hashes)
                    parts.append((hashes, np.full(n, doc_id), np.full(n, left), start + starts[:n], start + ends[MIN_WORDS - 1 :]))
            if parts:
                found = [pa.array(np.concatenate(c)) for c in zip(*parts)]
                yield pa.RecordBatch.from_arrays(found, ["run", "doc_id", "left", "start", "end"])

    rows = write_table(pieces.mapInArrow(runs, "run bigint, doc_id bigint, left boolean, start bigint, end bigint"), job_dir(spark, "runs"))
    first = rows.groupBy("run").agg(F.min(F.struct("doc_id", "start", "end")).alias("first"), F.max("doc_id").alias("last_id"))
    first = write_table(first.where("first.doc_id < last_id").drop("last_id"), job_dir(spark, "first-runs"))
    pairs = rows.where("left").join(first, "run").where("doc_id > first.doc_id")
    # Runs that follow each other in both documents lie equally far apart: one stretch for all.
    apart = F.col("start") - F.col("first.start")
    return pairs.groupBy("doc_id", F.col("first.doc_id").alias("source_id"), apart.alias("apart")).agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("first.start").alias("source_start"),
        F.max("first.end").alias("source_end"),
    ).drop("apart")


def runs_but_one(words: np.ndarray, halves: np.ndarray, text_of: np.ndarray, known: _WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """The runs of fifty words whose first or second half begins at one of the places ``halves``,
    without one word of the other half: a hash for each such word, and the text they lie in."""
    half, edge = ANCHOR_WORDS, SHINGLE_WORDS
    # A passage begins and ends with a shingle that both texts have. Where the other text has a word
    # more, the run here leaves out its first or last word instead.
    some = np.array([[0, *range(edge, half)], [*range(half, MIN_WORDS - edge), MIN_WORDS - 1]])
    start = np.concatenate([halves - half, halves])
    without = np.repeat([0, 1], len(halves))
    inside = (start >= 0) & (start + MIN_WORDS <= len(words))
    start, without = start[inside], without[inside]
    inside = text_of[start] == text_of[start + MIN_WORDS - 1]
    start, without = start[inside, None], start[inside, None] + some[without[inside]]
    total, inverse = known.sums(_mix(words))
    rest = (total[start + MIN_WORDS] - total[without + 1]) * inverse[1]
    return _mix((total[without] - total[start] + rest) * inverse[start]).ravel(), np.repeat(text_of[start[:, 0]], some.shape[1])


def changed_runs(docs: DataFrame, found: DataFrame, passages: DataFrame) -> DataFrame:
    """Stretches that share fifty words but for one, around short anchors that several earlier
    documents have and that lie in none of the ``passages`` found so far.

    If one of fifty words differs, one half stays as it is and has a short anchor. Halves that no
    other document has are dropped first, and so are texts that an earlier document has word for
    word. The runs around the rest, without each word of the other half in turn, then meet by their
    hashes, so the work doesn't grow with the square of the documents that share a line.
    """
    spark = docs.sparkSession
    start, end = F.expr(f"shiftright(span, {_SPAN_BITS})"), F.expr(f"span & {(1 << _SPAN_BITS) - 1}")
    middle = (start + end) / 2
    spans = passages.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("passages"))
    inside = F.coalesce(F.exists("passages", lambda p: (p["start"] <= middle) & (middle <= p["end"])), F.lit(False))
    several = F.col("common") | (F.col("near_id") != F.col("first_id"))
    left = F.col("first_id").isNotNull() & several & ~inside
    rows = found.where(f"signature & {_KINDS - 1} = {_SHORT_ANCHOR}").join(spans, "doc_id", "left")
    rows = write_table(rows.select("signature", "doc_id", "span", left.alias("left")), job_dir(spark, "short-anchors"))
    wanted = rows.join(rows.where("left").select("signature").distinct(), "signature", "left_semi")
    text = F.substring("text", (start + 1).cast("int"), (end - start).cast("int"))
    texts = docs.join(wanted, "doc_id").select("signature", "doc_id", "span", "left", text.alias("text"))
    texts = write_table(texts.withColumn("same", F.xxhash64(F.lower(F.trim("text")))), job_dir(spark, "anchor-texts"))
    texts = texts.join(texts.groupBy("same").agg(F.min("doc_id").alias("doc_id")), ["same", "doc_id"], "left_semi")
    place, schema = ["doc_id", "span"], "signature bigint, doc_id bigint, span bigint"

    def hashed(batches: Iterator[pa.RecordBatch], of_words) -> Iterator[pa.RecordBatch]:
        known = _WordHashes()
        for batch in (batch.slice(i, 1000) for batch in batches for i in range(0, batch.num_rows, 1000)):
            doc_id, span, text, wanted = batch.columns
            text = text.to_pylist()
            _, ends, words = text_words("\n".join(text), known)
            text_of = np.searchsorted(np.cumsum([len(t) + 1 for t in text]), ends)
            if len(words) >= MIN_WORDS:
                signature, at = of_words(words, text_of, wanted, known)
                once = np.unique(_mix(signature + at.astype("u8")), return_index=True)[1]
                signature, at = signature[once] & ~np.uint64(_KINDS - 1) | np.uint64(_ANCHOR), pa.array(at[once])
                yield pa.RecordBatch.from_arrays([pa.array(signature.view("i8")), doc_id.take(at), span.take(at)], ["signature", *place])

    def within_one(text_of: np.ndarray) -> np.ndarray:
        return text_of[: 1 - ANCHOR_WORDS] == text_of[ANCHOR_WORDS - 1 :]

    def halves(words, text_of, anchor, known):
        """Halves whose smallest short run is the text's anchor."""
        hashes = shingles(words)
        runs = run_hashes(hashes, SHORT_ANCHOR_WORDS) & ~_PLACES
        least = np.lib.stride_tricks.sliding_window_view(runs, ANCHOR_WORDS - SHORT_ANCHOR_WORDS + 1).min(axis=1)
        own = anchor.to_numpy().view("u8")[text_of[: len(least)]] & ~_PLACES
        at = np.flatnonzero((least == own) & within_one(text_of))
        return run_hashes(hashes, ANCHOR_WORDS)[at], text_of[at]

    def runs(words, text_of, shared, known):
        """Runs around the text's shared halves."""
        of_text = lambda signature, at: _mix((signature & ~np.uint64(_KINDS - 1)) + at.astype("u8"))
        shared = of_text(shared.flatten().to_numpy().view("u8"), np.repeat(np.arange(len(shared)), shared.value_lengths()))
        own = np.isin(of_text(run_hashes(shingles(words), ANCHOR_WORDS), text_of[: 1 - ANCHOR_WORDS]), shared)
        return runs_but_one(words, np.flatnonzero(own & within_one(text_of)), text_of, known)

    shared = linked(texts.select(*place, "text", "signature").mapInArrow(lambda batches: hashed(batches, halves), schema))
    shared = write_table(shared.select("signature", *place, "first_id"), job_dir(spark, "shared-halves"))
    left = texts.where("left").select(*place).distinct()
    needed = shared.where("first_id IS NOT NULL").join(left, place, "left_semi").select("signature").distinct()
    shared = shared.join(needed, "signature", "left_semi").groupBy(*place).agg(F.collect_set("signature").alias("halves"))
    around = texts.dropDuplicates(place).join(shared, place).select(*place, "text", "halves")
    same = linked(around.mapInArrow(lambda batches: hashed(batches, runs), schema))
    return stretches(same.join(left, place, "left_semi"))


def repeated_spans(text: str, source: str, known: _WordHashes) -> list[tuple[int, int, float]]:
    """Character spans of ``text`` of at least fifty words that ``source`` has too, with the
    Jaccard similarity of both sides' shingles, which is at least 0.8."""
    starts, ends, words = text_words(text, known)
    if text == source:
        return [(len(text) - len(text.lstrip()), int(ends[-1]), 1.0)] if len(words) >= MIN_WORDS else []
    ours, theirs = shingles(words), shingles(text_words(source, known)[2])
    width = MIN_WORDS - SHINGLE_WORDS + 1
    order = np.argsort(theirs, kind="stable")
    at = np.searchsorted(theirs[order], ours)
    at[at == len(theirs)] = 0
    same = theirs[order][at] == ours if len(theirs) else np.zeros(len(ours), bool)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], same, [0]]).astype("i1")))
    runs = list(zip(edges[::2].tolist(), edges[1::2].tolist()))

    def similarity(first: int, end: int) -> float:
        """With the source's stretch that lies as most matches do, or from its first match to its last."""
        if end - first + SHINGLE_WORDS - 1 < MIN_WORDS:
            return 0.0
        here = np.flatnonzero(same[first:end])
        there = order[at[first:end][here]]
        if len(here) == end - first and there[-1] - there[0] == end - first - 1 and (there[1:] > there[:-1]).all():
            return 1.0
        shift, mine = int(np.median(there - here)), set(ours[first:end].tolist())
        others = [(max(shift, 0), shift + end - first), (there.min(), there.max() + 1)]
        others = [set(theirs[low:high].tolist()) for low, high in others]
        return max(len(mine & other) / len(mine | other) for other in others)

    # A stretch between two runs' outer ends can only be similar if enough of it matches: the
    # gain up to its end is then no smaller than up to its start.
    share = 2 * SIMILARITY / (1 + SIMILARITY) - 1e-9
    gain = np.concatenate([[0], np.cumsum(same - share)])
    best_after = np.maximum.accumulate(gain[[end for _, end in runs]][::-1])

    def similar(parts: list[tuple[int, int]]) -> Iterator[tuple[int, int, float]]:
        """The parts as one stretch or, where they come from different places of the source, several."""
        todo = [parts]
        while todo:
            parts = todo.pop()
            first, end = parts[0][0], parts[-1][1]
            if (s := similarity(first, end)) >= SIMILARITY:
                yield first, end, s
            elif len(parts) > 1 and end - first + SHINGLE_WORDS - 1 >= MIN_WORDS:
                shifts = [(order[at[a]] - a, order[at[b - 1]] - b + 1) for a, b in parts]
                jumps = [abs(after - before) for (_, before), (after, _) in zip(shifts, shifts[1:])]
                cut = int(np.argmax(jumps)) + 1
                todo += [parts[cut:], parts[:cut]]

    found, i = [], 0
    while i < len(runs):
        # The furthest run that ends a stretch with enough matches.
        last = len(runs) - int(np.searchsorted(best_after, gain[runs[i][0]]))
        parts, i = runs[i : max(last, i + 1)], max(last, i + 1)
        found += similar(parts)
    # Where the source repeats itself, the places above can be others than the passage's own. What
    # it has word for word counts anyway.
    if any(end - first >= width and not any(a <= first and end <= b for a, b, _ in found) for first, end in runs):
        whole = np.isin(run_hashes(ours, MIN_WORDS), run_hashes(theirs, MIN_WORDS))
        edges = np.flatnonzero(np.diff(np.concatenate([[0], whole, [0]]).astype("i1")))
        for first, end in zip(edges[::2].tolist(), (edges[1::2] + width - 1).tolist()):
            if not any(a <= first and end <= b for a, b, _ in found):
                found = [(a, b, s) for a, b, s in found if not (first <= a and b <= end)] + [(first, end, 1.0)]

    spans = []
    for first, end, s in found:
        start, stop = int(starts[first]), int(ends[end + SHINGLE_WORDS - 2])
        start += stop - start - len(text[start:stop].lstrip())
        spans.append((start, stop, s))
    return spans


def verified(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The passages within ``pairs`` of stretches, found by comparing their texts."""
    pairs = write_table(pairs, job_dir(docs.sparkSession, "stretches"))
    # Cut both sides' texts out in one pass over the documents.
    pair = F.struct("doc_id", "source_id", "start", "source_start")
    side = lambda of, later, start, end: F.struct(
        F.col(of).alias("of"), F.lit(later).alias("later"), F.col(start).alias("from"), F.col(end).alias("to")
    )
    both = F.array(side("doc_id", True, "start", "end"), side("source_id", False, "source_start", "source_end"))
    wanted = pairs.select(pair.alias("pair"), F.explode(both).alias("cut"))
    cuts = docs.join(wanted, docs["doc_id"] == F.col("cut.of")).select(
        "pair",
        "cut.later",
        F.expr("substring(text, int(cut.from) + 1, int(cut.to - cut.from))").alias("text"),
    )
    sides = cuts.groupBy("pair").agg(
        F.max(F.when(F.col("later"), F.col("text"))).alias("text"),
        F.max(F.when(~F.col("later"), F.col("text"))).alias("source"),
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordHashes()
        for batch in batches:
            rows = []
            for doc_id, source_id, start, text, source in zip(*batch.columns):
                doc_id, source_id, start = doc_id.as_py(), source_id.as_py(), start.as_py()
                spans = repeated_spans(text.as_py(), source.as_py(), known)
                rows += [(doc_id, start + a, start + b, source_id, s) for a, b, s in spans]
            if rows:
                types = [pa.int64()] * 4 + [pa.float64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", "start", "end", "source_id", "similarity"]
                )

    found = sides.select("pair.doc_id", "pair.source_id", "pair.start", "text", "source")
    return found.mapInArrow(verify, "doc_id bigint, start bigint, end bigint, source_id bigint, similarity double")


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_rows: int = PART_ROWS, looked_at: int = _LOOKED_AT
) -> DataFrame:
    """Passages of fifty words or more that an earlier document (by id) has too.

    Texts count as near duplicates when their five-word shingles, in lower case, have a Jaccard
    similarity of 0.8 or more. One row per passage: ``doc_id``, character span ``start`` to ``end``,
    ``source_id`` (an earlier document that has it) and ``similarity``. Passages may overlap, but
    none lies within another. Rows with null ids or texts and short texts have no passages, nor does an
    empty table; rows that repeat an id are one document to this search. ``part_rows`` and
    ``looked_at`` only change how the work is split (see ``links``).
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    docs = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    found = links(docs, part_rows, looked_at)
    passages = write_table(verified(docs, stretches(found)), job_dir(spark, "passages"))
    passages = write_table(passages.union(verified(docs, whole_runs(docs, found, passages))), job_dir(spark, "passages"))
    passages = passages.union(verified(docs, changed_runs(docs, found, passages)))
    before = Window.partitionBy("doc_id").orderBy("start", F.desc("end"), "source_id").rowsBetween(Window.unboundedPreceding, -1)
    within = F.coalesce(F.max("end").over(before) >= F.col("end"), F.lit(False))
    return passages.withColumn("within", within).where("NOT within").drop("within")


def cut_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every passage that an earlier document has cut out of its text.

    The earliest document keeps the passage. A document of which nothing but white space is
    left is dropped; all others stay, untouched ones unchanged. A column ``n_chars`` follows
    the new text.
    """
    key, cuts = unused(docs, "key"), unused(docs, "cuts")
    found = repeated_passages(docs, id_col, text_col)
    spans = found.groupBy(F.col("doc_id").alias(key)).agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias(cuts))
    text = F.col(text_col)
    # Characters between the cuts: from the furthest end so far to the next start.
    ends = F.transform(
        F.sequence(F.lit(0), F.size(cuts)),
        lambda i: F.coalesce(F.array_max(F.transform(F.slice(cuts, F.lit(1), i), lambda s: s["end"])), F.lit(0)),
    )
    starts = F.concat(F.transform(cuts, lambda s: s["start"]), F.array(F.char_length(text).cast("bigint")))
    kept = F.transform(
        F.arrays_zip(ends.alias("from"), starts.alias("to")),
        lambda x: F.substring(text, (x["from"] + 1).cast("int"), F.greatest(x["to"] - x["from"], F.lit(0)).cast("int")),
    )
    cut = docs.join(spans, F.col(id_col) == F.col(key), "left").withColumn(
        text_col, F.when(F.col(key).isNull(), text).otherwise(F.array_join(kept, ""))
    )
    cut = cut.where(F.col(key).isNull() | F.col(text_col).rlike(r"\S"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col(key).isNull(), F.col("n_chars")).otherwise(F.char_length(text_col)))
    return cut.select(*docs.columns)
