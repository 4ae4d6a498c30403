"""Token counts of the sections of a document, from one encoding of the whole document.

Encoding sections one by one gives other tokens than the model will see. Here a document is
encoded once; every token's span in the text follows from the tokens' lengths, and joining the
spans with the sections' intervals counts each token in exactly one section.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plantflow.llm.token_ids import Encoder, encoder

#: A line with the line break that ends it.
LINES = r"[^\n]*\n|[^\n]+"
SCHEMA = "doc_id bigint, section int, start bigint, end bigint, n_tokens bigint, n_crossing bigint"
_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]


@lru_cache(maxsize=2)
def token_bytes(found: Encoder) -> np.ndarray:
    """How many bytes of text each id stands for: byte-level vocabularies write a byte as one character."""
    vocabulary = found.tokenizer.get_vocab()
    sizes = np.zeros(max(vocabulary.values()) + 1, "i8")
    for token, number in vocabulary.items():
        sizes[number] = len(token)
    return sizes


def attribute(starts: np.ndarray, ends: np.ndarray, section_ends: np.ndarray, rule: str) -> np.ndarray:
    """Section of each token. A token that crosses a boundary goes to the section of its first
    byte (rule ``first``) or to the one with most of its bytes, the earlier if tied (``most``)."""
    first = np.searchsorted(section_ends, starts, "right")
    if rule == "first":
        return first
    if rule != "most":
        raise ValueError(f"unknown rule {rule!r}: first or most")
    best, held = first.copy(), np.minimum(ends, section_ends[first]) - starts
    for i in np.flatnonzero(ends > section_ends[first]):
        at, section = section_ends[first[i]], first[i] + 1
        while at < ends[i]:
            inside = min(ends[i], section_ends[section]) - at
            if inside > held[i]:
                best[i], held[i] = section, inside
            at, section = section_ends[section], section + 1
    return best


def section_token_counts(
    docs: DataFrame,
    tokenizer_path: str,
    sections: str = LINES,
    rule: str = "first",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokens of every section of every document.

    ``sections`` is a pattern whose successive matches cover the text (by default, lines). One
    row per section: ``doc_id``, ``section`` from 0, character span ``start`` to ``end``,
    ``n_tokens`` by ``rule`` (see ``attribute``) and ``n_crossing``, how many of these reach
    into another section. A document's counts add up to its length in tokens. A null or empty
    text has one empty section; repeated rows are counted each.
    """
    split = re.compile(sections)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = encoder(tokenizer_path)
        sizes = token_bytes(found)
        for batch in batches:
            columns: list[list] = [[] for _ in _TYPES]
            for doc_id, text in zip(*batch.columns):
                text = text.as_py() or ""
                parts = split.findall(text) or [""]
                if sum(map(len, parts)) != len(text):
                    raise ValueError(f"the section pattern leaves parts of document {doc_id} out")
                char_ends = np.cumsum([len(p) for p in parts])
                section_ends = np.cumsum([len(p.encode()) for p in parts])
                ends = np.cumsum(sizes[np.frombuffer(found.encode(text), "<u4")])
                starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
                owner = attribute(starts, ends, section_ends, rule)
                begins = section_ends - [len(p.encode()) for p in parts]
                crossing = (starts < begins[owner]) | (ends > section_ends[owner])
                rows = (
                    [doc_id.as_py()] * len(parts),
                    range(len(parts)),
                    [0, *char_ends[:-1]],
                    char_ends,
                    np.bincount(owner, minlength=len(parts)),
                    np.bincount(owner[crossing], minlength=len(parts)),
                )
                for column, values in zip(columns, rows):
                    column.extend(values)
            names = [field.split()[0] for field in SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES)], names)

    return docs.select(docs[id_col].cast("bigint"), docs[text_col]).mapInArrow(count, SCHEMA)
