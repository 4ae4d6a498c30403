"""Language identification, weighted fingerprints, preference pairs and the pipeline."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from plantflow.llm import chat_pairs, language_id, weighted_sampling
from plantflow.llm.token_ids import pieces
from tests.llm.corpus_rows import ODD_TEXTS, SCHEMA, docs, no_docs, words

__all__ = ["docs", "no_docs"]  # fixtures, which tests ask for by name


def test_languages_are_told_apart_on_held_out_texts(spark):
    parts = {"aa": ["tha", "ing", "wer", "ost"], "bb": ["éou", "que", "aux", "ère"], "cc": ["sch", "ung", "keit", "üb"]}
    rows = []
    for i in range(450):  # made-up languages of a few syllables each
        pick, lang = random.Random(i), sorted(parts)[i % 3]
        rows.append((i, " ".join("".join(pick.choices(parts[lang], k=3)) for _ in range(20)), lang, ""))
    docs = spark.createDataFrame(rows, SCHEMA)
    model = language_id.train(docs.where("doc_id % 5 != 0"), per_language=200)
    found = docs.where("doc_id % 5 = 0").select("lang", language_id.predict(F.col("text"), model).alias("p")).collect()
    assert sum(r.lang == r.p.lang for r in found) >= 0.98 * len(found)
    assert all(0 <= r.p.score <= 1 for r in found) and sum(r.p.rejected for r in found) <= 2
    odd = spark.createDataFrame([(i, t, None, "") for i, t in enumerate(ODD_TEXTS)], SCHEMA)
    for r in odd.select("text", language_id.predict(F.col("text"), model).alias("p")).collect():
        assert (r.p.lang == "und") == (not any(c.isalpha() for c in r.text or ""))


def test_without_labels_everything_is_rejected(docs, no_docs):
    model = language_id.train(no_docs)
    assert {r[0].lang for r in docs.select(language_id.predict(F.col("text"), model)).collect()} == {"und"}


def test_likeness_estimates_weighted_jaccard(spark):
    base = words(1, 600).split()
    rows, want = [], []
    for i in range(12):
        other = base[i * 45 :] + words(50 + i, i * 45).split()
        a, b = Counter(base), Counter(other)
        want.append(sum((a & b).values()) / sum((a | b).values()))
        rows.append((i, " ".join(base), " ".join(other)))
    table = spark.createDataFrame(rows, "i int, a string, b string")
    one, two = (weighted_sampling.fingerprint(F.col(c), samples=512) for c in "ab")
    found = table.select("i", one.alias("a"), two.alias("b")).select("i", weighted_sampling.likeness(F.col("a"), F.col("b"))).collect()
    assert all(abs(r[1] - want[r.i]) < 0.09 for r in found)


def test_samples_are_the_least_terms():
    """Every sample, for words of any weight and for white space of any kind, computed term by term."""
    samples = 16
    for text in [*filter(None, ODD_TEXTS), words(3, 400), "a b b c\x1c c c\u3000d\x1dd d\x85a"]:
        weights = Counter(piece.strip() for block in pieces(text) for piece in block)
        terms = [t for t in weights if t]
        hashes = np.array([xxhash.xxh64_intdigest(t) for t in terms], "u8")
        r, log_c, beta = weighted_sampling.draws(hashes, samples)
        want = ""
        for k in range(samples if terms else 0):
            level = np.floor(np.log(np.array([weights[t] for t in terms], "f4")) / r[:, k] + beta[:, k])
            least = int(np.argmin(log_c[:, k] - r[:, k] * (level - beta[:, k] + 1)))
            picked = weighted_sampling._mix(hashes[least : least + 1] + level[least : least + 1].astype("u8"))
            want += f"{int(picked[0]) & 0xFFFF:04x}"
        assert weighted_sampling.Sampler(samples).fingerprint(text) == (want or "0000" * samples)


def test_fingerprints_of_odd_texts(docs):
    rows = docs.select("text", weighted_sampling.fingerprint(F.col("text")).alias("f")).collect()
    by_text = {}
    for r in rows:
        assert by_text.setdefault(r.text or "", r.f) == r.f and len(r.f) == 256
    assert by_text[""] == by_text["   "] == "0" * 256 != by_text["one"]


def test_preference_pairs(spark):
    system, ask, good, bad = ("system", "be brief"), ("user", "hi"), ("assistant", "hello"), ("assistant", "go away")
    talks = {  # made-up talks: chosen and rejected turns
        1: ([system, ask, good], [system, ask, bad, ask, bad]),
        2: ([ask, good], [ask, good]),
        3: ([ask, good], []),
        4: ([(None, None)], [ask]),
    }
    rows = [
        (pair, side == 0, n, *turn) for pair, sides in talks.items() for side in (0, 1) for n, turn in enumerate(sides[side])
    ]
    turns = spark.createDataFrame(rows + rows[:2], "pair_id int, chosen boolean, turn int, role string, text string")
    show = lambda turns: "".join(f"<|im_start|>{r or ''}\n{t or ''}<|im_end|>\n" for r, t in turns)
    found = {r.pair_id: r for r in chat_pairs.preference_pairs(turns).collect()}
    assert set(found) == set(talks)
    for pair, (yes, no) in talks.items():
        row, shared = found[pair], found[pair].prompt_turns
        assert shared == {1: 2, 2: 2, 3: 0, 4: 0}[pair]
        assert row.prompt == show(yes[:shared])
        assert "".join(s.text for s in row.chosen) == show(yes[shared:])
        assert "".join(s.text for s in row.rejected) == show(no[shared:])
        learned = [s.text for s in row.chosen if s.learn]
        assert learned == [f"{t}<|im_end|>\n" for r, t in yes[shared:] if r == "assistant"]
    assert chat_pairs.preference_pairs(turns.limit(0)).count() == 0


def test_pipeline_stages_keep_columns_and_clean_documents(spark):
    import corpus_pipeline

    rows = [(i, words(i, 120), "aa", "s") for i in range(40)]
    rows += [(40, rows[5][1], "aa", "s"), (41, "12 !!", "aa", "s")]  # a copy, and a text without letters
    docs = spark.createDataFrame(rows, SCHEMA)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "lang", "kept"], name
    left = {r.doc_id: r.text for r in docs.collect()}
    assert left == {i: t for i, t, _, _ in rows if i not in (5, 41)}
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {r.doc_id for r in pieces.collect()} == set(left)
