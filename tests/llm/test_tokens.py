"""Packing, token store, token counts and the byte-pair codec against the tokenizer libraries."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from pyspark.sql import functions as F

from plantflow.llm import byte_pair_codec, packing, token_counts, token_store
from plantflow.llm.token_ids import tokenizer_file
from tests.llm.corpus_rows import docs, no_docs

__all__ = ["docs", "no_docs"]  # fixtures, which tests ask for by name

VOCABULARY, RANKS = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("byte_bpe_multi_50k.tiktoken")


def plain_ids(texts: dict, end: int) -> dict:
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.encode_special_tokens = True
    return {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, end] for i, t in texts.items()}


def test_packing_holds_every_id_once_without_padding(docs):
    want = plain_ids({r.doc_id: r.text for r in docs.collect()}, 1)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, VOCABULARY, end_id=1, capacity=256).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0 and r.doc_tokens == len(want[r.doc_id])
        by_doc[r.doc_id].append((r.start, ids))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert {i: [x for _, ids in sorted(p) for x in ids] for i, p in by_doc.items()} == want
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0


def test_closest_fill_matches_brute_force():
    pick = random.Random(5)
    for _ in range(300):
        lengths = [pick.randint(1, 30) for _ in range(pick.randint(0, 9))]
        counts = {x: lengths.count(x) for x in lengths}
        room = pick.randint(0, 60)
        sums = {0}
        for x in lengths:
            sums |= {s + x for s in sums if s + x <= room}
        taken = packing.closest_fill(sorted(counts), counts, room)
        assert all(0 < n <= counts[x] for x, n in taken.items())
        assert sum(x * n for x, n in taken.items()) == max(sums)


def test_store_returns_documents_in_order(spark, docs, tmp_path):
    want = plain_ids({r.doc_id: r.text for r in docs.collect()}, 0)
    path = str(tmp_path / "store")
    token_store.write_store(docs, path, VOCABULARY, end_id=0)
    start = 0
    rows = token_store.read_store(spark, path).orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == sorted(want)
    for r in rows:
        assert r.start == start and np.frombuffer(r.ids, "<u4").tolist() == want[r.doc_id]
        assert r.n_tokens == len(want[r.doc_id])
        start += r.n_tokens


def test_one_block_is_read_by_the_index():
    ids = np.arange(1000, dtype="<u4") * 77
    planes, ends = token_store.to_planes(ids, block=256)
    assert len(ends) == 16
    assert (token_store.read_block(planes, ends, 2) == ids[512:768]).all()
    assert (token_store.from_planes(planes, ends) == ids).all()


def test_section_counts_add_up_and_follow_offsets(docs):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.encode_special_tokens = True
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    found = defaultdict(dict)
    for r in token_counts.section_token_counts(docs, VOCABULARY).collect():
        found[r.doc_id][r.section] = (r.start, r.end, r.n_tokens)
    assert set(found) == set(texts)
    for doc_id, text in texts.items():
        sections = [found[doc_id][i] for i in range(len(found[doc_id]))]
        assert [a for a, _, _ in sections] == [0] + [b for _, b, _ in sections[:-1]] and sections[-1][1] == len(text)
        starts = [a for a, _ in tokenizer.encode(text, add_special_tokens=False).offsets]
        if text.isascii():
            want = [sum(a <= s < b for s in starts) for a, b, _ in sections]
            assert want == [n for _, _, n in sections]
        assert sum(n for _, _, n in sections) == len(starts)


def test_crossing_tokens_by_either_rule():
    starts, ends, sections = np.array([0, 2, 7]), np.array([2, 7, 9]), np.array([3, 4, 9])
    assert token_counts.attribute(starts, ends, sections, "first").tolist() == [0, 0, 2]
    assert token_counts.attribute(starts, ends, sections, "most").tolist() == [0, 2, 2]


def plain_codec() -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=byte_pair_codec.SPLIT_PATTERN, mergeable_ranks=byte_pair_codec.Ranks(RANKS).ids, special_tokens={}
    )


def test_codec_matches_the_library_and_decodes(docs):
    plain = plain_codec()
    ids = docs.withColumn("ids", byte_pair_codec.encode_text(F.col("text"), RANKS))
    for r in ids.withColumn("back", byte_pair_codec.decode_ids(F.col("ids"), RANKS)).collect():
        assert r.ids == plain.encode_ordinary(r.text or "")
        assert bytes(r.back) == (r.text or "").encode()


def test_random_bytes_and_edits_encode_as_merging_does():
    ranks, pick = byte_pair_codec.Ranks(RANKS), random.Random(3)
    letters = "aeinrst etaoin thé ü的"
    for _ in range(150):
        piece = "".join(pick.choices(letters, k=pick.randint(1, 60))).encode()
        tokens = byte_pair_codec.PrefixTokens(ranks, piece)
        assert tokens.ids() == ranks.merge(piece)
        tokens.append(b"ing the")
        start = pick.randint(0, len(piece))
        end, new = min(len(piece), start + pick.randint(0, 5)), "".join(pick.choices(letters, k=3)).encode()
        tokens.replace(start, end, new)
        assert tokens.ids() == ranks.merge(piece[:start] + new + piece[end:] + b"ing the")


def test_long_pieces_resume_after_an_edit():
    ranks = byte_pair_codec.Ranks(RANKS)
    ranks.longest = 12  # shorter than the file's, so the rest is taken over early
    piece = b"information" * 30
    tokens = byte_pair_codec.PrefixTokens(ranks, piece)
    tokens.replace(40, 42, b"zz")
    assert tokens.ids() == ranks.merge(piece[:40] + b"zz" + piece[42:])


def test_empty_tables(spark, no_docs, tmp_path):
    assert packing.pack_documents(no_docs, VOCABULARY, end_id=1).count() == 0
    assert token_counts.section_token_counts(no_docs, VOCABULARY).count() == 0
    token_store.write_store(no_docs, os.path.join(tmp_path, "empty"), VOCABULARY, end_id=0)
    assert token_store.read_store(spark, os.path.join(tmp_path, "empty")).count() == 0
    assert no_docs.select(byte_pair_codec.encode_text(F.col("text"), RANKS)).count() == 0


def test_texts_over_many_blocks_encode_like_the_library(monkeypatch):
    monkeypatch.setattr(byte_pair_codec, "BLOCK_PIECES", 50)
    monkeypatch.setattr(byte_pair_codec, "REMEMBERED_PIECES", 400)
    plain, pick = plain_codec(), random.Random(5)
    words = ["under", "understand", "understanding", "unterwegs", "ñandú", "don't", "x" * 90, "东京", "é", "12.5", "--", "\n"]
    texts = [" ".join(pick.choice(words) + pick.choice(["", ",", "s", "ing."]) for _ in range(n)) for n in (0, 1, 30, 400, 7)]
    found = byte_pair_codec.codec.__wrapped__(RANKS).encode([None, *texts, texts[2]])
    assert [list(memoryview(f).cast("i")) for f in found] == [plain.encode_ordinary(t) for t in ["", *texts, texts[2]]]
