"""Language identification by a small convolutional network over bytes, trained in numpy.

Filters of several widths slide over fixed-length windows of raw UTF-8; each filter keeps its
highest response in a window, and a softmax layer turns these into languages. A text is judged by
all its windows together. As the input is single bytes, a filter is a table with one row per byte
value and position, and a response is a sum of looked-up rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphweave.llm.textbytes import Block, text_blocks

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Training takes about this many texts of each language, chosen by a hash of their id, and up to
#: four windows from each, spread over the whole text.
TEXTS_PER_LANGUAGE = 1500
WINDOWS_PER_TEXT = 4
UNDETERMINED = "und"


@dataclass
class Network:
    languages: list[str]
    filters: list[np.ndarray]  # for each width: (width, 256, FILTERS)
    weights: np.ndarray
    bias: np.ndarray


def _responses(filters: np.ndarray, windows: np.ndarray) -> np.ndarray:
    width, positions = len(filters), windows.shape[1] - len(filters) + 1
    out = filters[0][windows[:, :positions]]
    for k in range(1, width):
        out += filters[k][windows[:, k : k + positions]]
    return out


def _log_softmax(z: np.ndarray) -> np.ndarray:
    z = z - z.max(axis=1, keepdims=True)
    return z - np.log(np.exp(z).sum(axis=1, keepdims=True))


def window_scores(net: Network, windows: np.ndarray, step: int = 256) -> np.ndarray:
    """Log-probabilities of the languages for each window; small steps keep the work in cache."""
    out = np.empty((len(windows), len(net.languages)), dtype=np.float32)
    for i in range(0, len(windows), step):
        part = windows[i : i + step]
        peaks = np.concatenate([_responses(f, part).max(axis=1) for f in net.filters], axis=1)
        out[i : i + step] = _log_softmax(np.maximum(peaks, 0) @ net.weights + net.bias)
    return out


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 6,
          batch: int = 64, rate: float = 0.01, seed: int = 5) -> Network:
    """Fit the network to labelled windows with Adam; rare languages weigh as much as common ones."""
    rng = np.random.default_rng(seed)
    n_peaks = FILTERS * len(WIDTHS)
    params = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    params += [rng.normal(0, 0.2, (n_peaks, len(languages))).astype(np.float32),
               np.zeros(len(languages), dtype=np.float32)]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    balance = len(labels) / len(languages) / np.maximum(np.bincount(labels, minlength=len(languages)), 1)
    columns, step = np.arange(FILTERS), 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for at in np.split(order, range(batch, len(order), batch)):
            x, y = windows[at], labels[at]
            peaks, where = [], []
            for f in params[: len(WIDTHS)]:
                z = _responses(f, x)
                where.append(z.argmax(axis=1))
                peaks.append(np.take_along_axis(z, where[-1][:, None, :], axis=1)[:, 0])
            h = np.maximum(np.concatenate(peaks, axis=1), 0)
            slope = np.exp(_log_softmax(h @ params[-2] + params[-1]))
            slope[np.arange(len(y)), y] -= 1
            slope *= (balance[y] / len(y))[:, None]
            back = (slope @ params[-2].T) * (h > 0)
            gradients = []
            for i, width in enumerate(WIDTHS):
                g = np.zeros_like(params[i])
                for k in range(width):
                    seen = np.take_along_axis(x, where[i] + k, axis=1)
                    np.add.at(g[k], (seen, columns[None, :]), back[:, i * FILTERS : (i + 1) * FILTERS])
                gradients.append(g)
            gradients += [h.T @ slope, slope.sum(axis=0)]
            step += 1
            for p, g, m, v in zip(params, gradients, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return Network(languages, params[: len(WIDTHS)], params[-2], params[-1])


def cut_windows(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a block as windows that cover them fully, the last of each filled with zeros.

    Returns the windows and the index of every text's first one; an empty text has none.
    """
    lengths = np.diff(block.offsets)
    counts = -(-lengths // WINDOW)
    firsts = np.concatenate(([0], np.cumsum(counts)))
    out = np.zeros(int(firsts[-1]) * WINDOW, dtype=np.uint8)
    out[np.arange(len(block.data)) + np.repeat(firsts[:-1] * WINDOW - block.offsets[:-1], lengths)] = block.data
    return out.reshape(-1, WINDOW), firsts


def _sample_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            windows, firsts = cut_windows(block)
            counts = np.minimum(np.diff(firsts), WINDOWS_PER_TEXT)
            at = [np.linspace(a, b - 1, n).astype(int) for a, b, n in zip(firsts, firsts[1:], counts) if n]
            rows = np.repeat(np.arange(len(block)), counts) + block.first_row
            if len(rows):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array([w.tobytes() for w in windows[np.concatenate(at)]])],
                    names=["lang", "bytes"])


def fit_languages(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> Network | None:
    """Train on ``doc_id, text, lang`` rows with a language; ``None`` if there are none.

    About ``texts_per_language`` texts of each language are used, which bounds the sample.
    """
    known = labelled.filter("lang is not null and length(text) > 0")
    counts = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return None
    languages = sorted(counts)
    share = F.lit(0.0)
    for name, n in counts.items():
        share = F.when(F.col("lang") == name, min(1.0, texts_per_language / n)).otherwise(share)
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    table = chosen.select("lang", "text").mapInArrow(_sample_windows, "lang string, bytes binary").toArrow()
    table = table.sort_by([("lang", "ascending"), ("bytes", "ascending")])  # the same order in every run
    if not len(table):
        return None
    windows = np.frombuffer(b"".join(table["bytes"].to_pylist()), dtype=np.uint8).reshape(-1, WINDOW)
    return train(windows, np.searchsorted(languages, table["lang"].to_pylist()), languages)


def language_of(spark, net: Network) -> Column:
    """A function from a text column to ``struct<lang, score>``, judged by all windows of the text."""
    shared = spark.sparkContext.broadcast(net)

    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            names, scores = [], []
            for block in text_blocks(texts):
                windows, firsts = cut_windows(block)
                summed = np.zeros((len(windows) + 1, len(shared.value.languages)))
                np.cumsum(window_scores(shared.value, windows), axis=0, out=summed[1:], dtype=np.float64)
                mean = (summed[firsts[1:]] - summed[firsts[:-1]]) / np.maximum(np.diff(firsts), 1)[:, None]
                names.append(mean.argmax(axis=1))
                scores.append(np.exp(_log_softmax(mean).max(axis=1)))
            at = np.concatenate(names) if names else np.zeros(0, dtype=int)
            yield pa.StructArray.from_arrays(
                [pa.array(shared.value.languages).take(pa.array(at)),
                 pa.array(np.concatenate(scores) if scores else np.zeros(0))], names=["lang", "score"])

    judge.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(judge, "lang string, score double")


def language_column(docs: DataFrame, labelled: DataFrame | None = None) -> Column:
    """``struct<lang, score>`` for column ``text`` of ``docs``; see ``identify_languages``.

    If there is nothing to learn from, ``lang`` is null for texts with a letter.
    """
    net = fit_languages((docs if labelled is None else labelled).select("doc_id", "text", "lang"))
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    none = lambda lang: F.struct(lang.alias("lang"), F.lit(0.0).alias("score"))
    judged = none(F.lit(None).cast("string")) if net is None else language_of(docs.sparkSession, net)(F.col("text"))
    return F.when(lettered, judged).otherwise(none(F.lit(UNDETERMINED)))


def identify_languages(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """``docs`` and two columns: ``lang_pred``, a language met in training, and ``score`` (0 to 1).

    Learns from ``labelled`` (by default the rows of ``docs`` with a ``lang``). A text that is null
    or has no letter is ``und`` with score 0, and so is every text if there is nothing to learn from.
    """
    judged = language_column(docs, labelled)
    return docs.withColumns({"lang_pred": F.coalesce(judged["lang"], F.lit(UNDETERMINED)), "score": judged["score"]})
