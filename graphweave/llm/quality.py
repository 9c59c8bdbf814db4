"""Text quality from random-indexing word vectors and a small neural network.

Every token gets a fixed, sparse random vector. A token's meaning is the sum of the random vectors
of the tokens around it in all texts, which needs no labels; a text is the mean over its tokens. Two
numpy layers, trained on a bounded number of labelled texts, turn that mean into a score, and a
temperature fitted on texts kept from training makes it a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from graphweave.llm.textbytes import Block, text_blocks, words
from graphweave.session import work_dir

TOKENS = 1 << 15
SIZE = 32
HIDDEN = 32
#: Neighbours on either side that make up a token's context.
REACH = 2
#: Training takes about this many labelled texts, chosen by a hash of their id.
TRAINING_TEXTS = 8000
TRAINING_TASKS = 8
_BLOCK = 1 << 20
#: Tokens whose contexts are held at once.
_SPAN = 1 << 16
_SUMS = [f"s{i}" for i in range(SIZE)]
_KINDS = np.full(256, 3, dtype=np.uint8)  # letters, digits and signs make separate tokens
_KINDS[[0x20, *range(0x09, 0x0E)]] = 0
_KINDS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_KINDS[48:58] = 2


@dataclass
class Scorer:
    """The first layer is folded into the token table, as both it and the mean are linear."""

    table: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    output_bias: float
    temperature: float

    def scores(self, block: Block) -> np.ndarray:
        hidden = np.tanh(_pooled(block, self.table) + self.bias)
        return 1 / (1 + np.exp(-(hidden @ self.output + self.output_bias) / self.temperature))


def random_vectors(seed: int = 7) -> np.ndarray:
    """Four entries of +1 or -1 for each token, the rest 0."""
    rng = np.random.default_rng(seed)
    out = np.zeros((TOKENS, SIZE), dtype=np.float32)
    np.put_along_axis(out, rng.integers(0, SIZE, (TOKENS, 4)), rng.choice([-1, 1], (TOKENS, 4)), axis=1)
    return out


def _tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    found = words(block, _KINDS, lower=False)
    return (found.hashes % np.uint64(TOKENS)).astype(np.int64), found.offsets


def _pooled(block: Block, table: np.ndarray) -> np.ndarray:
    """Mean table row over each text's tokens; zeros for a text without any."""
    tokens, offsets = _tokens(block)
    out = np.zeros((len(block), table.shape[1]), dtype=np.float32)
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        out[full] = np.add.reduceat(table[tokens], offsets[full], axis=0) / np.diff(offsets)[full, None]
    return out


def _add_contexts(sums: np.ndarray, index: np.ndarray, tokens: np.ndarray, text: np.ndarray) -> None:
    """Add to each token's row of ``sums`` the vectors of its neighbours in the same text."""
    for first in range(0, len(tokens), _SPAN):
        last = min(first + _SPAN, len(tokens))
        near = np.zeros((last - first, SIZE), dtype=np.float32)
        for shift in (*range(-REACH, 0), *range(1, REACH + 1)):
            at = np.arange(max(first, -shift), min(last, len(tokens) - shift))
            at = at[text[at] == text[at + shift]]
            near[at - first] += index[tokens[at + shift]]
        order = np.argsort(tokens[first:last], kind="stable")
        there, starts = np.unique(tokens[first:last][order], return_index=True)
        sums[there] += np.add.reduceat(near[order], starts, axis=0).astype(np.int64)


def _context_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    index, sums = random_vectors(), np.zeros((TOKENS, SIZE), dtype=np.int64)
    for batch in batches:
        for block in text_blocks(batch.column(0), _BLOCK):
            tokens, offsets = _tokens(block)
            _add_contexts(sums, index, tokens, np.repeat(np.arange(len(block)), np.diff(offsets)))
    seen = np.flatnonzero(sums.any(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(x) for x in sums[seen].T)], names=["token", *_SUMS])


def word_contexts(texts: DataFrame) -> np.ndarray:
    """For each token, the sum of the random vectors of its neighbours in all rows of ``texts.text``.

    A task sends one row for each token that it has seen, ``TOKENS`` at most; Spark adds them up.
    """
    schema = ", ".join(f"{name} long" for name in ("token", *_SUMS))
    found = (texts.select("text").mapInArrow(_context_sums, schema)
             .groupBy("token").agg(*(F.sum(name).alias(name) for name in _SUMS)).toPandas())
    out = np.zeros((TOKENS, SIZE), dtype=np.int64)
    out[found["token"].to_numpy(dtype=np.int64)] = found[_SUMS].to_numpy(dtype=np.int64)
    return out


def _fit(x: np.ndarray, y: np.ndarray, epochs: int = 60, batch: int = 64, rate: float = 0.003,
         seed: int = 3) -> list[np.ndarray]:
    rng = np.random.default_rng(seed)
    params = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
              rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(epochs):
        for at in np.array_split(rng.permutation(len(x)), max(1, len(x) // batch)):
            h = np.tanh(x[at] @ params[0] + params[1])
            slope = (1 / (1 + np.exp(-(h @ params[2] + params[3]))) - y[at]) / len(at)
            back = slope[:, None] * params[2] * (1 - h * h)
            step += 1
            gradients = [x[at].T @ back + 1e-4 * params[0], back.sum(axis=0), h.T @ slope, slope.sum(keepdims=True)]
            for p, g, m, v in zip(params, gradients, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return params


def _temperature(margin: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the margins that makes held-out labels likeliest."""
    grid = np.geomspace(0.25, 8, 60)
    return float(grid[np.argmin([np.logaddexp(0, np.where(y > 0, -margin, margin) / t).mean() for t in grid])])


def fit_quality(texts: DataFrame, labels: DataFrame, label: str = "quality",
                training_texts: int = TRAINING_TEXTS, learn_from: Column | None = None) -> Scorer:
    """Learn from ``texts`` (``doc_id, text``) and ``labels`` (``doc_id`` and a 0/1 ``label``).

    Word contexts come from all texts; labels only from rows that ``learn_from`` admits. Null labels are skipped; an id labelled twice counts once, by its lowest label. Without labels
    every text scores 0.5; with only one of the two, its smoothed share.
    """
    spark = texts.sparkSession
    known = (labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.min(label).cast("int").alias("label")))
    share = min(1.0, training_texts / max(known.count(), 1))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    folder = work_dir(spark, "quality-sample")
    # The chosen labels are bounded by training_texts, so the join needs no shuffle of the texts.
    learned = texts if learn_from is None else texts.filter(learn_from)
    (learned.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
     .repartition(TRAINING_TASKS, "doc_id").write.parquet(folder))
    sample = spark.read.schema("doc_id long, text string, label int").parquet(folder)

    sums = word_contexts(texts).astype(np.float32)
    context = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-6)
    vectors = np.concatenate([context, random_vectors() / 2], axis=1)
    shared = spark.sparkContext.broadcast(vectors)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1), _BLOCK):
                rows = pa.array([x.tobytes() for x in _pooled(block, shared.value)], pa.binary())
                part = batch.slice(block.first_row, len(block))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), rows], names=["doc_id", "label", "x"])

    pooled = sample.mapInArrow(pool, "doc_id long, label int, x binary").toPandas().sort_values(["doc_id", "x"])
    y = pooled["label"].to_numpy(dtype=np.float64)
    if len(np.unique(y)) < 2:
        share = (y.sum() + 1) / (len(y) + 2)
        return Scorer(np.zeros((TOKENS, 1), np.float32), np.zeros(1), np.zeros(1), float(np.log(share / (1 - share))), 1.0)
    x = np.frombuffer(b"".join(pooled["x"]), dtype=np.float32).reshape(len(y), -1).astype(np.float64)
    center, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    x = (x - center) / scale
    held = np.arange(len(y)) % 5 == 0
    w1, b1, w2, b2 = _fit(x[~held], y[~held])
    margin = np.tanh(x[held] @ w1 + b1) @ w2 + b2
    w1 = w1 / scale[:, None]
    return Scorer((vectors @ w1).astype(np.float32), b1 - center @ w1, w2, float(b2[0]), _temperature(margin, y[held]))


def quality_score(spark, scorer: Scorer) -> Column:
    """A function from a text column to the probability of label 1; null counts as empty."""
    shared = spark.sparkContext.broadcast(scorer)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [shared.value.scores(block) for block in text_blocks(texts, _BLOCK)]
            yield pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    score.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(score, DoubleType())


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """``docs`` and a column ``score``, learned from the labelled rows that ``learn_from`` admits."""
    scorer = fit_quality(docs, labels, learn_from=learn_from)
    return docs.withColumn("score", quality_score(docs.sparkSession, scorer)(F.col("text")))
