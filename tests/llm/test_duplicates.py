"""Deduplication operators against brute force on small made-up documents."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import xxhash

import corpus_pipeline
from plantflow.llm import exact_dedup, passages, simhash
from plantflow.llm.components import connected_components
from plantflow.plans.storage import job_dir, write_table
from tests.llm.corpus_rows import SCHEMA, docs, no_docs, words

__all__ = ["docs", "no_docs"]  # fixtures, which tests ask for by name


def components(nodes, links) -> dict:
    """Smallest node that each node can reach, by plain search."""
    near, found = defaultdict(set), {}
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    for root in sorted(nodes):
        todo = [root]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = root
                todo += near[node]
    return found


def test_exact_groups(docs):
    groups = defaultdict(list)
    for r in docs.collect():
        groups[r.text or ""].append(r.doc_id)
    want = {
        (i, max(g), len(g), i == max(g), hashlib.sha256(text.encode()).hexdigest())
        for text, g in groups.items()
        for i in g
    }
    rows = exact_dedup.exact_duplicates(docs).drop("n_chunks").collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(g) for g in groups.values())


def test_a_row_given_twice_stays_once(spark, docs):
    once = sorted(r.doc_id for r in exact_dedup.drop_exact_duplicates(docs).collect())
    twice = exact_dedup.drop_exact_duplicates(docs.union(docs.where("doc_id % 2 = 0")))
    assert sorted(r.doc_id for r in twice.collect()) == once and twice.columns == docs.columns


def test_chunks_that_share_a_short_identifier_are_told_apart(spark):
    rows = [(i, str(i), p, 7 if p else i, bytes([i % 2 if p else i])) for i in range(4) for p in (0, 1)]
    rows = [(i, t, p, 7, bytes([i % 2])) for i, t, p, _, _ in rows]  # made up: all short ids clash
    found = spark.createDataFrame(rows, "doc_id bigint, text_sha256 string, position int, short bigint, digest binary")
    recipes = {r.doc_id: str(r.recipe) for r in exact_dedup.recipes(found).collect()}
    assert recipes[0] == recipes[2] != recipes[1] == recipes[3]


def test_chunks_cover_long_texts_and_recur_after_an_insertion(spark):
    text = words(1, 4000)
    docs = spark.createDataFrame([(1, text, "", ""), (2, "New start. " + text, "", "")], SCHEMA)
    found = defaultdict(set)
    for r in exact_dedup.chunks(docs, "doc_id", "text").collect():
        found[r.doc_id].add(bytes(r.digest))
    assert len(found[1]) > 5 and len(found[1] & found[2]) >= len(found[1]) - 2


def plain_simhash(text: str | None) -> int:
    found = [w for w in (text or "").encode().lower().split()]
    shingles = [b" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_components(spark, docs):
    base = words(9, 400).split(" ")
    copies = []
    for i in range(60):  # near copies: one word changed
        copy = list(base)
        copy[i * 5] = "changed"
        copies.append((1000 + i, " ".join(copy), "", ""))
    docs = docs.union(spark.createDataFrame(copies, SCHEMA))
    prints = {r.doc_id: plain_simhash(r.text) for r in docs.collect()}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    want = components(prints, links)
    assert len({want[i] for i in range(1000, 1060)}) < 60
    rows = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in rows} == {i: (prints[i], want[i]) for i in want}
    assert len(rows) == len(prints)
    assert {r.doc_id for r in simhash.drop_near_duplicates(docs).collect()} == set(want.values())


def test_close_fingerprints_are_complete(spark):
    pick = random.Random(2)
    prints = {pick.getrandbits(64) for _ in range(40)}
    for p in list(prints):
        for n in range(1, 6):
            prints.add(p ^ sum(1 << b for b in pick.sample(range(64), n)))
    signed = {p: p - (1 << 64) if p >> 63 else p for p in prints}
    table = spark.createDataFrame([(s,) for s in signed.values()], "fingerprint bigint")
    for bits in (1, 2, 3, 5):
        want = {frozenset((signed[a], signed[b])) for a in prints for b in prints if 0 < (a ^ b).bit_count() <= bits}
        assert {frozenset(r) for r in simhash.close_fingerprints(table, bits).collect()} == want


def test_variants_of_fingerprints_are_not_broadcast(spark, capsys):
    table = write_table(spark.range(1000).toDF("fingerprint"), job_dir(spark, "few-fingerprints"))
    simhash.close_fingerprints(table, 2).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(50, 90)] + [(7, i) for i in range(100, 140)] + [(3, 3), (90, 20), (20, 90)]
    want = components({n for link in links for n in link}, links)
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint"))
    assert {tuple(r) for r in found.collect()} == {(n, c) for n, c in want.items() if n != c}


def test_repeated_passages_are_found_and_cut(spark):
    passage, other = words(1, 70), words(2, 55)
    texts = {
        1: f"{words(10, 200)}\n{passage}\n{words(11, 100)}",
        2: words(12, 500),
        3: f"{passage} {words(13, 90)}",
        4: f"{words(14, 30)}\n{other}\n{passage}",
        5: f"{other}\n{words(15, 60)}",
        6: " ".join(words(12, 500).split(" ")[:200] + ["new"] + words(12, 500).split(" ")[201:]),
        7: f"{words(16, 100)} {' '.join(passage.split(' ')[:30])} {words(17, 100)}",  # too short a repeat
        8: None,
        9: "",
    }
    docs = spark.createDataFrame([(i, t, "en", "k") for i, t in texts.items()], SCHEMA)
    found = {(r.doc_id, r.source_id): texts[r.doc_id][r.start : r.end] for r in passages.repeated_passages(docs).collect()}
    assert set(found) == {(3, 1), (4, 1), (5, 4), (6, 2)}
    assert passage in found[3, 1] and other.split(" ")[5] in found[5, 4] and found[6, 2] == texts[6]
    left = {r.doc_id: r.text for r in passages.cut_repeated_passages(docs).collect()}
    assert {i: left[i] for i in (1, 2, 7, 8, 9)} == {i: texts[i] for i in (1, 2, 7, 8, 9)}
    assert 6 not in left and passage not in left[3] and passage not in left[4] and other in left[4]
    assert words(13, 90).split(" ")[40] in left[3]


def test_phrases_of_a_passage_elsewhere_dont_hide_its_repeat(spark):
    passage = words(3, 80)
    parts = passage.split(" ")
    phrases = [" ".join(parts[i : i + 7]) for i in range(0, 74, 3)]  # every five words of it, one by one
    texts = {
        1: "\n".join(f"{phrase} {words(200 + i, 9)}" for i, phrase in enumerate(phrases)),
        2: f"{words(20, 90)}\n{passage}\n{words(21, 90)}",
        3: f"{words(22, 90)}\n{passage}\n{words(23, 90)}",
    }
    docs = spark.createDataFrame([(i, t, "en", "k") for i, t in texts.items()], SCHEMA)
    found = passages.repeated_passages(docs).collect()
    assert {(r.doc_id, r.source_id) for r in found} == {(3, 2)}
    assert passage in texts[3][found[0].start : found[0].end]


def test_lines_of_a_passage_elsewhere_dont_hide_its_repeat(spark):
    texts, passage_of = {}, {}
    for n in range(60):  # two lines that each stand in another document before the passage does
        lines = [words(1000 + 2 * n + i, 30).replace("\n", " ") for i in (0, 1)]
        for i, line in enumerate(lines):
            texts[10 * n + i] = f"{words(2000 + 2 * n + i, 60)}\n{line}\n{words(3000 + 2 * n + i, 60)}"
        for i in (2, 3):
            passage_of[10 * n + i] = "\n".join(lines)
            texts[10 * n + i] = f"{words(4000 + 2 * n + i, 60)}\n{passage_of[10 * n + i]}\n{words(5000 + 2 * n + i, 60)}"
    docs = spark.createDataFrame([(i, t, "en", "k") for i, t in texts.items()], SCHEMA)
    found = {(r.doc_id, r.source_id): texts[r.doc_id][r.start : r.end] for r in passages.repeated_passages(docs).collect()}
    assert set(found) == {(10 * n + 3, 10 * n + 2) for n in range(60)}
    assert all(passage_of[i] in span for (i, _), span in found.items())


def test_repeats_from_several_places_of_one_source():
    first, second = words(4, 60), words(5, 60)
    known = passages._WordHashes()
    phrase = " ".join(first.split(" ")[20:26])
    source = f"{phrase}\n{words(24, 50)}\n{second}\n{words(25, 400)}\n{first}"
    for text in (first, f"{first}\n{second}"):
        spans = passages.repeated_spans(text, source, known)
        assert all(any(a <= text.index(p) and b >= text.index(p) + len(p) for a, b, _ in spans) for p in (first, second) if p in text)
        assert spans and all(s >= passages.SIMILARITY for *_, s in spans)


def test_passages_with_changed_words_are_found_whole():
    known = passages._WordHashes()
    plain = lambda seed, n: [w.strip(",.\n") for w in words(seed, n).split()]
    tried = 0
    for n in (50, 53, 60, 95, 100, 120):
        passage = plain(n, n)
        for a in range(5, n - 5, 4):
            for b in {a, *range(a, n - 5, 9)}:
                changed = [f"new{i}" if i in (a, b) else w for i, w in enumerate(passage)]
                one, two = ({tuple(t[i : i + 5]) for i in range(n - 4)} for t in (passage, changed))
                if len(one & two) / len(one | two) < passages.SIMILARITY:
                    continue
                tried += 1
                text = " ".join(plain(30, 40) + changed + plain(31, 40))
                source = " ".join(plain(32, 70) + passage + plain(33, 20))
                spans = passages.repeated_spans(text, source, known)
                assert any(" ".join(changed) in text[start:end] for start, end, _ in spans), (n, a, b)
    assert tried > 100


def test_one_repeated_word_is_found_in_a_source_that_has_it_twice():
    text = "same " * 80
    source = f"{'same ' * 8}{words(33, 60)} {text}"
    spans = passages.repeated_spans(text, source, passages._WordHashes())
    assert [(a, b) for a, b, _ in spans] == [(0, len(text.strip()))]


def test_compact_windows_are_the_smallest_hash_of_every_passage():
    import numpy as np

    hashes = np.array([random.Random(i).getrandbits(64) for i in range(80)] + [7 << 40] * 40, "u8")
    ends = np.array([30, 33, 80, 120])  # four documents, the last one a repeated word
    windows = list(zip(*passages.compact_windows(hashes, ends, 10)))
    for begin, end in zip([0, *ends], ends):
        for first in range(begin, end):
            for last in range(first + 9, end):
                holding = [w for w in windows if w[0] <= first <= w[1] <= last <= w[2]]
                assert len(holding) == 1 and hashes[holding[0][1]] == hashes[first : last + 1].min()


def test_empty_tables(no_docs):
    assert exact_dedup.exact_duplicates(no_docs).count() == 0
    assert simhash.near_duplicates(no_docs).count() == 0
    assert passages.cut_repeated_passages(no_docs).count() == 0


def test_columns_of_the_input_stay_as_they_are(spark):
    """Whatever other columns are called, every stage returns them unchanged."""
    names = ["key", "Digest", "cuts", "found", "_id", "_text", "_spans", "count", "source_id"]
    passage, english, french = words(6, 60), "the cat and the dog are in the house ", "le chat et le chien sont dans la maison "
    texts = [words(40, 200), words(40, 200), f"{words(41, 90)} {passage}", f"{passage} {words(42, 90)}"]
    texts = [(t, "xx") for t in texts] + [(english * 3 + str(i), "en") for i in range(20)] + [(french * 3 + str(i), "fr") for i in range(20)]
    rows = [(i, t, lang, *[f"{name} {i}" for name in names]) for i, (t, lang) in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:1], ["doc_id", "text", "lang", *names])
    stages = [corpus_pipeline.known_language, corpus_pipeline.without_copies, corpus_pipeline.without_near_copies, corpus_pipeline.without_repeated_passages]
    for stage in stages:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        kept = kept.collect()
        assert kept and all(r[name] == f"{name} {r['doc_id']}" for r in kept for name in names)
