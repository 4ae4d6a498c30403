"""Repeated passages against a comparison of all pairs, and by how many planted ones are found."""

from __future__ import annotations

import random

import pytest
from corpus_rows import words

from plantflow.llm import passages

PLAIN = {n: [w.strip(",.\n") for w in words(n, 4000).split()] for n in range(3)}


def prose(pick: random.Random, n: int) -> list[str]:
    """Made-up words without line breaks, different for every call."""
    return [f"{pick.choice(PLAIN[0])}{pick.choice(PLAIN[1])}" for _ in range(n)]


def spans_by_doc(found) -> dict[int, list[tuple[int, int]]]:
    spans = {}
    for r in found.collect():
        spans.setdefault(r["doc_id"], []).append((r["start"], r["end"]))
    return spans


def missed_runs(texts: dict[int, str], spans: dict[int, list[tuple[int, int]]]) -> int:
    """Runs of fifty words that an earlier document has too and no reported passage touches."""
    seen, missed = {}, 0
    for doc_id in sorted(texts):
        tokens = texts[doc_id].split()
        starts, at = [], 0
        for token in tokens:
            at = texts[doc_id].index(token, at)
            starts.append(at)
            at += len(token)
        own = [" ".join(tokens[i : i + 50]).lower() for i in range(len(tokens) - 49)]
        for i, run in enumerate(own):
            if run in seen:
                begin, end = starts[i], starts[i + 49] + len(tokens[i + 49])
                missed += not any(a <= begin and end <= b for a, b in spans.get(doc_id, []))
        for run in own:
            seen.setdefault(run, doc_id)
    return missed


@pytest.fixture(scope="module")
def shared_lines():
    """Documents made of a few common lines of 10 to 45 words in many orders, between new words."""
    pick = random.Random(5)
    lines = [prose(pick, n) for n in (10, 20, 28, 30, 33, 40, 45)]
    texts = {}
    for doc_id in range(150):
        parts = []
        for _ in range(pick.randint(1, 5)):
            parts += [*prose(pick, pick.randint(0, 40)), *pick.choice(lines), *pick.choice(lines)]
        texts[doc_id] = " ".join(parts)
    return texts


@pytest.mark.parametrize("split", [{}, {"part_rows": 10, "looked_at": 1}])
def test_every_word_for_word_repeat_is_found(spark, shared_lines, split):
    """However often its lines stand elsewhere, and however the common ones are split over tasks."""
    docs = spark.createDataFrame(list(shared_lines.items()), "doc_id bigint, text string").repartition(3)
    spans = spans_by_doc(passages.repeated_passages(docs, **split))
    assert missed_runs(shared_lines, {}) > 1000
    assert missed_runs(shared_lines, spans) == 0


@pytest.mark.parametrize("halves_elsewhere", [False, True])
def test_passages_with_changed_words_are_found(spark, halves_elsewhere):
    """At least nine in ten are found whole, also if each half stands in another earlier document."""
    pick, texts, planted = random.Random(7), {}, {}
    around = lambda part: " ".join([*prose(pick, 60), *part, *prose(pick, 60)])
    for n in range(200):
        passage = prose(pick, pick.choice([60, 80]))
        changed = list(passage)
        changed[pick.randint(10, len(passage) - 10)] = "changed"
        half = len(passage) // 2
        if halves_elsewhere:
            texts[10 * n], texts[10 * n + 1] = around(passage[:half]), around(passage[half:])
        texts[10 * n + 2], texts[10 * n + 3] = around(passage), around(changed)
        planted[10 * n + 3] = " ".join(changed)
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(3)
    spans = spans_by_doc(passages.repeated_passages(docs))
    assert set(spans) <= set(planted)
    whole = sum(any(planted[i] in texts[i][a:b] for a, b in spans.get(i, [])) for i in planted)
    assert whole >= 0.9 * len(planted)


def test_a_changed_passage_is_found_between_documents_that_share_its_line(spark):
    """Its only similar copy is neither the first nor the nearest earlier document with the line."""
    pick, texts, planted = random.Random(11), {}, {}
    around = lambda part: " ".join([*prose(pick, 60), *part, *prose(pick, 60)])
    for n in range(60):
        passage = prose(pick, 50)
        at = 5 + n % 40
        changed = [*passage[:at], "changed", *passage[at + 1 :]]
        line = passage[25:] if at < 25 else passage[:25]
        for i, part in enumerate([line, line, passage, line, line, changed]):
            texts[10 * n + i] = around(part)
        planted[10 * n + 5] = " ".join(changed)
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(3)
    found = passages.repeated_passages(docs).collect()
    assert {(r["doc_id"], r["source_id"]) for r in found} == {(i, i - 3) for i in planted}
    assert all(planted[r["doc_id"]] in texts[r["doc_id"]][r["start"] : r["end"]] for r in found)
