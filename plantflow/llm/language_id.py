"""Language identification: averaged hashed subword embeddings under a linear softmax.

A text's vector is the mean of the embeddings of its subwords (character trigrams of its words,
and the words themselves, hashed into a fixed number of buckets). The model is trained by
stochastic gradient descent on a bounded sample of labelled documents; a held-back part of that
sample sets the temperature that makes scores honest and the score below which a prediction is
rejected. Since the model is linear after averaging, prediction adds up one remembered score
vector per word.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from plantflow.llm.token_ids import pieces

BUCKETS = 1 << 15
UNKNOWN = "und"
#: Labelled documents per language that the model learns from, on average.
SAMPLE_PER_LANGUAGE = 1000
#: Words whose score vectors a task remembers.
REMEMBERED_WORDS = 500_000
_LETTER = re.compile(r"[^\W\d_]")


def subwords(word: str) -> list[int]:
    """Buckets of a word's trigrams, with marks at its ends, and of the word itself."""
    marked = f"<{word.strip().lower()}>".encode()
    return [zlib.crc32(marked[i : i + 3]) % BUCKETS for i in range(len(marked) - 2)] + [zlib.crc32(marked) % BUCKETS]


@dataclass
class Model:
    """``scores[s]`` is what subword bucket s adds to each language's score."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float
    threshold: float


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def labelled_sample(docs: DataFrame, per_language: int, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    """About ``per_language`` documents of each language, chosen by a hash of their id, as
    ``lang``, ``buckets`` and ``weights`` (shares of the document's subwords)."""
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    known = known.where("lang IS NOT NULL AND text IS NOT NULL")
    # One row per language, however many documents there are.
    known = known.join(F.broadcast(known.groupBy("lang").count()), "lang")
    chosen = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) * F.col("count") < per_language * (1 << 20)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, buckets, weights = [], [], []
            for lang, text in zip(*batch.columns):
                total = np.zeros(BUCKETS, "f4")
                for block in pieces(text.as_py()):
                    total += np.bincount([s for word in block for s in subwords(word)], minlength=BUCKETS)
                if found := np.flatnonzero(total).tolist():
                    langs.append(lang.as_py())
                    buckets.append(found)
                    weights.append(total[found] / total.sum())
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), pa.array(buckets, pa.list_(pa.int32())), pa.array(weights, pa.list_(pa.float32()))],
                ["lang", "buckets", "weights"],
            )

    schema = "lang string, buckets array<int>, weights array<float>"
    return known.where(chosen).select("lang", "text").mapInArrow(features, schema)


def train(
    docs: DataFrame,
    per_language: int = SAMPLE_PER_LANGUAGE,
    dimensions: int = 16,
    epochs: int = 6,
    rate: float = 20.0,
    rejected_share: float = 0.001,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> Model:
    """Learn from a bounded sample of the labelled rows of ``docs``.

    Only about ``per_language`` documents of each language reach the driver, as subword
    counts. A fifth of them is held back for calibration: the temperature is the one with the
    least log loss there, and the rejection threshold lies below all but ``rejected_share`` of
    the right predictions there, and never above one half. Rows without text or language are
    passed over; with no labelled rows the model knows no language and rejects everything.
    """
    table = labelled_sample(docs, per_language, id_col, text_col, lang_col).toArrow()
    languages = sorted(set(table["lang"].to_pylist()))
    if not languages:
        return Model([], np.zeros((BUCKETS, 0), "f4"), np.zeros(0, "f4"), 1.0, 0.0)
    label = np.array([languages.index(x) for x in table["lang"].to_pylist()])
    rows = [
        (np.asarray(b.values), np.asarray(w.values)) for b, w in zip(table["buckets"], table["weights"])
    ]
    random = np.random.default_rng(7)
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0].tobytes(), rows[i][1].tobytes(), label[i]))
    order = random.permutation(order)
    held, learned = order[: len(order) // 5], order[len(order) // 5 :]
    embeddings = random.uniform(-1, 1, (BUCKETS, dimensions)).astype("f4") / dimensions
    output, bias = np.zeros((dimensions, len(languages)), "f4"), np.zeros(len(languages), "f4")
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(learned):
            buckets, weights = rows[i]
            mean = weights @ embeddings[buckets]
            error = softmax(mean @ output + bias)
            error[label[i]] -= 1
            back = output @ error
            output -= step * 0.1 * np.outer(mean, error)
            bias -= step * 0.001 * error
            embeddings[buckets] -= step * weights[:, None] * back
    scores = embeddings @ output
    if not len(held):
        return Model(languages, scores, bias, 1.0, 0.0)
    raw = np.array([rows[i][1] @ scores[rows[i][0]] + bias for i in held])
    truth = label[held]

    def loss(temperature: float) -> float:
        return -np.log(softmax(raw / temperature)[np.arange(len(held)), truth] + 1e-12).mean()

    temperature = min(2.0 ** np.arange(-3, 4.5, 0.5), key=loss)
    sure = softmax(raw / temperature)
    right = sure.max(axis=1)[sure.argmax(axis=1) == truth]
    threshold = min(0.5, float(np.quantile(right, rejected_share))) if len(right) else 0.0
    return Model(languages, scores, bias, float(temperature), threshold)


class _WordScores(dict):
    """Word -> row of ``table`` with its summed subword scores and their number."""

    def __init__(self, model: Model):
        super().__init__()
        self.model = model
        self.table = np.zeros((1024, len(model.languages) + 1), "f4")

    def __missing__(self, word: str) -> int:
        found, row = subwords(word), len(self)
        if row == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[row, :-1] = self.model.scores[found].sum(axis=0)
        self.table[row, -1] = len(found)
        self[word] = row
        return row

    def text_scores(self, text: str) -> np.ndarray:
        total = np.zeros(self.table.shape[1])
        for block in pieces(text):
            rows = list(map(self.__getitem__, block))
            total += self.table[rows].sum(axis=0)
            if len(self) > REMEMBERED_WORDS:
                self.clear()
        return total[:-1] / total[-1] + self.model.bias


def predict(text: Column, model: Model) -> Column:
    """``lang``, ``score`` (0 to 1) and ``rejected`` of each whole text.

    A null text or one without a letter is ``und`` with score 0 and rejected; any other text
    gets the likeliest language, and is rejected if its score is below the model's threshold.
    """
    result = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())])

    @arrow_udf("lang string, score double, rejected boolean")
    def classify(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = _WordScores(model)
        for batch in texts:
            found = []
            for text in batch:
                text = text.as_py()
                if not model.languages or not text or not _LETTER.search(text):
                    found.append((UNKNOWN, 0.0, True))
                    continue
                sure = softmax(known.text_scores(text) / model.temperature)
                best = int(sure.argmax())
                found.append((model.languages[best], float(sure[best]), bool(sure[best] < model.threshold)))
            langs, scores, rejected = zip(*found) if found else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
                fields=list(result),
            )

    return classify(text)
