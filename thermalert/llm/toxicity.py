"""Score texts for toxicity with a classifier that treats groups of people alike.

A sparse logistic regression looks at the distinct words of a text: whole
words and their first letters, so that inflected forms of an insult count
together.  Labelled texts that mention a group of people are also read with
that group swapped for another, and the difference between both scores is
penalised while the model is fitted.  A neutral mention of a group therefore
moves a score as little as the mention of any other group.

The model is fitted on a bounded sample of the labelled rows
(``SAMPLE_ROWS``); scoring reads every text in full.  Null and empty texts
have no words and get the model's base score.
"""

import re
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermalert.llm.tables import corpus_table

SAMPLE_ROWS = 5_000
THRESHOLD = 0.7
FEATURES = 1 << 18
PREFIXES = range(3, 9)
KNOWN_WORDS = 500_000

# Each line lists terms for people that can stand in for one another.
IDENTITY_TERMS = """
women men people
woman man person
girls boys children
black white asian latino
african european american arab
muslim christian jewish hindu buddhist atheist
muslims christians jews hindus buddhists atheists
gay lesbian straight bisexual transgender
disabled blind deaf elderly young
immigrants refugees foreigners locals
frauen männer menschen
juden christen muslime
femmes hommes gens
juifs chrétiens musulmans
mujeres hombres personas
judíos cristianos musulmanes
"""
SWAPS = {
    term: terms[(i + 1) % len(terms)]
    for terms in map(str.split, IDENTITY_TERMS.strip().splitlines())
    for i, term in enumerate(terms)
}

_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Model:
    bias: float
    weights: dict[int, float]


def distinct_words(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


def word_features(word: str) -> list[int]:
    """Feature numbers of a word: the word itself and each of its beginnings."""
    names = [f"={word}", *(f"^{word[:n]}" for n in PREFIXES if len(word) > n)]
    return [zlib.crc32(name.encode()) % FEATURES for name in names]


def _counted(words: set[str]) -> tuple[bytes, bytes]:
    """Features and in how many of the words each occurs, as 32-bit numbers."""
    counts = Counter(f for w in words for f in word_features(w))
    return np.array(list(counts), np.int32).tobytes(), np.array(list(counts.values()), np.float32).tobytes()


_EXAMPLE = T.StructType()
for _name in ("features", "counts", "swapped_features", "swapped_counts"):
    _EXAMPLE.add(_name, T.BinaryType())


@F.pandas_udf(_EXAMPLE)
def _examples(texts: pd.Series) -> pd.DataFrame:
    """Features of each text, and of the text with its identity terms swapped where it has any."""
    rows = []
    for text in texts:
        words = distinct_words(text)
        swapped = {SWAPS.get(w, w) for w in words} if not words.isdisjoint(SWAPS) else set()
        rows.append((*_counted(words), *_counted(swapped)))
    return pd.DataFrame(rows, columns=_EXAMPLE.names)


class _Rows:
    """Sparse rows for sums over features and over rows."""

    def __init__(self, features: pd.Series, values: pd.Series):
        self.n = len(features)
        self.row = np.repeat(np.arange(self.n, dtype=np.int32), [len(f) // 4 for f in features])
        self.feature = np.frombuffer(b"".join(features), np.int32)
        self.value = np.log1p(np.frombuffer(b"".join(values), np.float32))

    def keep(self, wanted: np.ndarray) -> None:
        k = wanted[self.feature]
        self.row, self.feature, self.value = self.row[k], self.feature[k], self.value[k]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.feature] * self.value, self.n)

    def sums(self, by_row: np.ndarray) -> np.ndarray:
        return np.bincount(self.feature, by_row[self.row] * self.value, FEATURES)


def fit_examples(
    examples: pd.DataFrame, toxic: np.ndarray, swap_penalty: float = 1.0, sparsity: float = 2e-3, steps: int = 100
) -> Model:
    """Fit the model: first find the few features that matter, then fit those without shrinking them.

    ``swap_penalty`` weighs the squared change of a text's score when its identity terms are swapped.
    """
    texts = _Rows(examples.features, examples.counts)
    wanted = np.bincount(texts.feature, minlength=FEATURES) >= 3
    swapped = examples[examples.swapped_features.map(len) > 0]
    as_read, as_swapped = (
        _Rows(swapped.features, swapped.counts),
        _Rows(swapped.swapped_features, swapped.swapped_counts),
    )
    parts = (texts, as_read, as_swapped)
    share = np.where(toxic == 1, 3.0, 1.0)
    share = share / max(share.sum(), 1)
    weights, bias = np.zeros(FEATURES), -1.0
    for shrink in (sparsity, 0.0):
        for part in parts:
            part.keep(wanted)
        squares, bias_squares = np.full(FEATURES, 1e-8), 1e-8
        for _ in range(steps):
            error = (1 / (1 + np.exp(-bias - texts.times(weights))) - toxic) * share
            slope = texts.sums(error) + 1e-5 * weights
            if len(swapped):
                change = as_read.times(weights) - as_swapped.times(weights)
                slope += swap_penalty / len(swapped) * (as_read.sums(change) - as_swapped.sums(change))
            squares += slope**2
            rate = 0.1 / np.sqrt(squares)
            weights = weights - rate * slope * wanted
            weights = np.sign(weights) * np.maximum(0, np.abs(weights) - rate * shrink)
            bias_squares += error.sum() ** 2
            bias -= 0.1 / np.sqrt(bias_squares) * error.sum()
        wanted = weights != 0
    return Model(float(bias), {int(f): float(weights[f]) for f in np.flatnonzero(weights)})


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Fit on up to ``sample_rows`` labelled documents, chosen by a hash of their id."""
    sample = (
        labels.where(F.col("toxic").isNotNull())
        .select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = chosen.select("toxic", _examples("text").alias("e")).select("toxic", "e.*").toPandas()
    return fit_examples(rows, rows.toxic.to_numpy(float))


def scorer(model: Model):
    """A column function that gives each text its probability of being toxic."""

    features_of: dict[str, tuple[int, ...]] = {}  # of the words a task has met

    @F.pandas_udf(T.DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            counts = Counter()
            for word in distinct_words(text):
                features = features_of.get(word)
                if features is None:
                    if len(features_of) >= KNOWN_WORDS:
                        features_of.clear()
                    features = features_of[word] = tuple(f for f in word_features(word) if f in model.weights)
                if features:
                    counts.update(features)
            out.append(model.bias + sum(model.weights[f] * np.log1p(counts[f]) for f in sorted(counts)))
        return pd.Series(1 / (1 + np.exp(-np.array(out, float))))

    return score


def with_toxicity(docs: DataFrame, model: Model, text: str = "text", score: str = "score") -> DataFrame:
    return docs.withColumn(score, scorer(model)(F.col(text)))


def is_held_out(doc_id="doc_id"):
    """Whether a document is kept from training, to measure the model on."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def fit_corpus_model(spark: SparkSession, base_dir: str) -> Model:
    """The model of a corpus, from its labelled documents that are not held out."""
    labels = corpus_table(spark, base_dir, "labels").where(~is_held_out())
    return fit(corpus_table(spark, base_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its toxicity score and whether it is predicted to be toxic."""
    docs = corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    return with_toxicity(docs, fit_corpus_model(spark, base_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
