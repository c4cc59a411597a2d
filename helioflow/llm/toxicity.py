"""Toxic language by class-conditional Kneser-Ney models.

Two models spell words letter by letter, one learned from toxic and one from ordinary
documents. The longest contexts are counted for each class; shorter ones are shared
continuation counts, so an expression that either class has hardly seen falls back on
the same estimate in both and says nothing.

A toxic text is mostly ordinary words too, so it is modelled as ordinary with a small
share of toxic ones. What counts is how much better this explains the text than the
ordinary model alone, as a difference of log-likelihoods normalised by the text's length,
and beside it the word that differs most for its own length, so that a single insult
still weighs in a long text.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import regex
from pyspark import Broadcast, SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helioflow.llm.labelled import labelled_sample
from helioflow.llm.pieces import PieceCache, by_bytes
from helioflow.llm.words import mix
from helioflow.session import work_dir

#: Bytes of an n-gram: one byte given up to seven before it.
ORDER = 8
DISCOUNT = 0.75
#: Most labelled documents of each class that are learned from.
MOST_ROWS = 3000
#: Share of a toxic text's words that come from the toxic model. It and FLOOR made the
#: fewest errors in cross-validation on training documents alone.
SHARE = 0.003
#: Differences of texts well below this one all say the same: nothing.
FLOOR = 0.003

#: Words for Spark and Python alike; combining marks belong to them.
WORD = r"[\p{L}\p{M}\p{N}]+"
_WORD = regex.compile(WORD)
#: Words that are spelled out at once; each takes about a kilobyte then.
SPELLED = 8192
_START, _END = 2, 3
_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_POWERS = [np.uint64(pow(0x9E3779B97F4A7C15, i, 1 << 64)) for i in range(ORDER)]


class _Table:
    """Numbers by hash; 0 for unknown ones."""

    def __init__(self, hashes: np.ndarray, *values: np.ndarray):
        self.hashes, where = np.unique(hashes, return_inverse=True)
        self.values = [np.bincount(where, v, len(self.hashes)).astype(np.float32) for v in values]

    def of(self, hashes: np.ndarray) -> list[np.ndarray]:
        if not len(self.hashes):
            return [np.zeros(len(hashes), np.float32) for _ in self.values]
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = self.hashes[at] == hashes
        return [np.where(known, v[at], 0) for v in self.values]


class _Spelled:
    """The bytes of words, each with what stands before it in its word."""

    def __init__(self, words: list[str]):
        coded = [bytes([_START]) + w.encode() + bytes([_END]) for w in words]
        self.values = _VALUES[np.frombuffer(b"".join(coded), dtype=np.uint8)]
        sizes = np.array([len(c) for c in coded], dtype=np.int64)
        place = np.arange(len(self.values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.at = np.flatnonzero(place > 0)
        self.word = np.repeat(np.arange(len(words)), sizes)[self.at]
        self.lengths = sizes - 1
        #: Bytes of the longest context of each position.
        self.context = np.minimum(place[self.at], ORDER - 1)

    def orders(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(context bytes, n-gram hashes, context hashes)``, shortest first; one order in memory at a time."""
        gram = np.zeros(len(self.values), np.uint64)
        before = np.zeros(len(self.values), np.uint64)
        for order in range(ORDER):
            contexts = mix(before[self.at] ^ np.uint64(order + 1000))
            gram[order:] += self.values[: max(0, len(gram) - order)] * _POWERS[order]
            yield order, mix(gram[self.at] ^ np.uint64(order)), contexts
            before[1:] = gram[:-1]


@dataclass
class ClassModels:
    """Counts of the longest n-grams and contexts by class, and shared continuation counts."""

    grams: _Table
    contexts: _Table
    shared: list[tuple[_Table, _Table]]

    @classmethod
    def learn(cls, words: list[str], ordinary: np.ndarray, toxic: np.ndarray) -> ClassModels:
        """From distinct words and how often each occurs in either class."""
        spelled = _Spelled(words)
        longest, above = np.zeros((2, len(spelled.word)), np.uint64)
        shared: list[tuple[_Table, _Table]] = []
        last: tuple[np.ndarray, np.ndarray] | None = None
        for order, grams, contexts in spelled.orders():
            if last is not None:
                # Shorter n-grams count once for each distinct n-gram that is one byte longer.
                fits = np.flatnonzero(spelled.context >= order)
                fits = fits[np.unique(grams[fits], return_index=True)[1]]
                shorter, context = last[0][fits], last[1][fits]
                distinct = np.zeros(len(fits))
                distinct[np.unique(shorter, return_index=True)[1]] = 1
                shared.append((_Table(shorter, np.ones(len(fits))), _Table(context, np.ones(len(fits)), distinct)))
            full = spelled.context == order
            longest[full], above[full] = grams[full], contexts[full]
            last = grams, contexts
        counts = [c[spelled.word].astype(np.float64) for c in (ordinary, toxic)]
        kinds = []  # distinct n-grams of each context, by class
        for count in counts:
            seen = np.flatnonzero(count > 0)
            kinds.append(np.zeros(len(count)))
            kinds[-1][seen[np.unique(longest[seen], return_index=True)[1]]] = 1
        return cls(_Table(longest, *counts), _Table(above, *counts, *kinds), shared)

    def differences(self, words: list[str]) -> np.ndarray:
        """Two differences for each word, as one complex number that caches compactly.

        Real part: toxic minus ordinary log-likelihood, by the word's length in bytes.
        Imaginary part: what the word adds to its text's difference.
        """
        if not words:
            return np.zeros(0, complex)
        spelled = _Spelled(words)
        backoff = np.full(len(spelled.word), 1 / 256)
        longest, above = np.zeros((2, len(spelled.word)), np.uint64)
        for order, grams, contexts in spelled.orders():
            full = spelled.context == order
            longest[full], above[full] = grams[full], contexts[full]
            used = np.flatnonzero(spelled.context > order)
            if len(used):
                (count,), (total, kinds) = self.shared[order][0].of(grams[used]), self.shared[order][1].of(contexts[used])
                safe = np.maximum(total, 1)
                smoothed = np.maximum(count - DISCOUNT, 0) / safe + DISCOUNT * kinds / safe * backoff[used]
                backoff[used] = np.where(total > 0, smoothed, backoff[used])
        counts = self.grams.of(longest)
        *totals, kinds_0, kinds_1 = self.contexts.of(above)
        logs = []
        for count, total, kinds in zip(counts, totals, (kinds_0, kinds_1), strict=True):
            safe = np.maximum(total, 1)
            logs.append(np.log(np.where(total > 0, np.maximum(count - DISCOUNT, 0) / safe + DISCOUNT * kinds / safe * backoff, backoff)))
        whole = np.bincount(spelled.word, logs[1] - logs[0], len(words))
        return whole / spelled.lengths + 1j * np.logaddexp(np.log1p(-SHARE), np.log(SHARE) + whole)

    @cached_property
    def known(self) -> PieceCache:
        """Differences of words met before, in this process."""
        return PieceCache()

    def differences_of(self, words: set[str]) -> dict[str, complex]:
        """``differences`` by word, worked out once for each and a few words at a time."""

        def unknown(new: list[str]) -> Iterator[complex]:
            for start in range(0, len(new), SPELLED):
                yield from self.differences(new[start : start + SPELLED]).tolist()

        return dict(zip(words, self.known.look_up(words, unknown), strict=True))


class _Fitted:
    """Models in a file that Spark hands to its workers, which unpack them on first use.

    It is broadcast, so a worker that goes on with another job lets go of the models.
    The file stays with the Spark context.
    """

    def __init__(self, name: str):
        self.name = name

    @cached_property
    def models(self) -> ClassModels:
        return pickle.loads(pq.ParquetFile(SparkFiles.get(self.name)).read()["models"][0].as_buffer())


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Models from counts of words, pickled; nothing unless both classes have words."""
    columns = [[batch[name] for name in ("word", "ordinary", "toxic")] for batch in batches]
    if columns:
        words, ordinary, toxic = map(pa.concat_arrays, zip(*columns, strict=True))
        found = words.to_pylist(), ordinary.to_numpy(), toxic.to_numpy()
        if found[1].any() and found[2].any():
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(ClassModels.learn(*found))])], ["models"])


def evidence(words: np.ndarray) -> float:
    """How toxic a text is, from its words' differences."""
    text, worst = (words.imag.mean(), words.real.max()) if len(words) else (0.0, 0.0)
    return float(np.log(max(text, 0.0) + FLOOR) + worst)


def _evidence(fitted: Broadcast):
    """A function from a text column to the evidence that it is toxic."""

    @F.arrow_udf("double")
    def measure(texts: pa.Array) -> pa.Array:
        out = []
        for group in by_bytes(texts.to_pylist()):
            cut = [_WORD.findall(text.lower()) for text in group]
            found = fitted.value.models.differences_of(set().union(*cut))
            out += [evidence(np.fromiter(map(found.__getitem__, words), complex, len(words))) for words in cut]
        return pa.array(out, pa.float64())

    return measure


def threshold(values: np.ndarray, labels: np.ndarray) -> float:
    """The cut with the fewest errors; of equally good ones a point in the widest gap.

    It lies nearer to the lower values: expressions rare in training score lower than others.
    """
    order = np.argsort(values, kind="stable")
    values, labels = values[order], labels[order]
    edges = np.concatenate([[values[0] - 1], values, [values[-1] + 1]])
    errors = np.concatenate([[0], np.cumsum(labels)]) + np.concatenate([[0], np.cumsum((1 - labels)[::-1])])[::-1]
    gaps = np.diff(edges)
    errors = np.where(gaps > 0, errors, len(values) + 1)
    best = np.flatnonzero(errors == errors.min())
    at = best[np.argmax(gaps[best])]
    return float(0.7 * edges[at] + 0.3 * edges[at + 1])


def toxicity_scorer(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", most_rows: int = MOST_ROWS):
    """Learn from labelled documents; returns a function from a text column to a score from 0 to 1.

    ``labels`` has ``key`` and ``toxic`` (0 or 1). Four fifths of at most ``most_rows``
    documents of each class teach the models, the rest set the score of 0.5. NULL and
    empty texts score low. Without labelled documents of both classes every score is 0.
    """
    spark = docs.sparkSession
    sample = labelled_sample(docs, labels, "toxic", most_rows, key, text)
    judge = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    words = sample.filter(~judge).select("label", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))).alias("word"))
    counts = words.groupBy("word").agg(F.count_if(F.col("label") == 0).alias("ordinary"), F.count_if(F.col("label") == 1).alias("toxic"))
    # The words of a bounded sample; one task spells them out. The models go to the workers as a
    # file: on their way through the driver, several copies of them would make its heap grow.
    folder = f"{work_dir(spark, 'toxicity')}/models"
    counts.repartition(1).mapInArrow(_fit, "models binary").write.parquet(folder)
    written = spark.read.schema("models binary").parquet(folder)
    if written.isEmpty():
        return lambda column: F.lit(0.0)
    (file,) = written.inputFiles()
    spark.sparkContext.addFile(file)
    measure = _evidence(spark.sparkContext.broadcast(_Fitted(file.rsplit("/", 1)[-1])))
    judged = sample.filter(judge).select(measure("text").alias("value"), "label").toArrow()
    values, truth = judged["value"].to_numpy(), judged["label"].to_numpy()
    cut = threshold(values, truth) if len(truth) and 0 < truth.sum() < len(truth) else np.log(2 * FLOOR) + 1

    def score(column: Column | str) -> Column:
        return 1 / (1 + F.exp(F.lit(float(cut)) - measure(column)))

    return score
