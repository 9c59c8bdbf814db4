"""The best documents for each of many word queries, ranked by how rare and how frequent the words are.

Every task indexes its own documents, some at a time, for the words that occur in queries, and
answers all queries on them. For one query, the lists of its rarer words are added up at once, term
by term, into accumulators. These are then one more list, with a known highest score, beside the
long lists of the common words. All of them are walked together in order of documents: lists that
cannot lift a document into the results alone are only looked up for candidates of the others, and
what they say of all other documents is skipped. Each query keeps its best documents from one part
of the index to the next, so later parts have a higher score to beat.

The queries are the stated set: they are taken in blocks of bounded size, each sent to all executors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from graphweave.llm.textbytes import Block, text_blocks, words

TOP = 20
#: Postings that a task indexes before it answers the queries, and documents that are walked at a time.
POSTINGS = 1 << 21
STRIDE = 1 << 12
#: Lists are added up, rarest word first, until they have one posting for so many documents.
SHORT_LISTS = 4
#: Characters of queries that executors hold at once.
QUERY_CHARS = 4 << 20
_KINDS = np.zeros(256, dtype=np.uint8)  # letters, digits and every byte beyond ASCII make up terms
_KINDS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_LAST_ID = (1 << 63) - 1
_BEST = "query int, doc_id long, score long"


@dataclass
class Queries:
    """A block of queries: their terms, sorted, and for each query its terms and how often it has them."""

    ids: list[int | None]
    terms: np.ndarray
    wanted: list[tuple[np.ndarray, np.ndarray]]


def prepare_queries(ids: list[int | None], texts: list[str | None]) -> Queries:
    block = next(text_blocks(pa.array(texts, pa.string()), 1 << 62))
    found = words(block, _KINDS)
    terms, at = np.unique(found.hashes, return_inverse=True)
    return Queries(ids, terms, [np.unique(at[a:b], return_counts=True) for a, b in zip(found.offsets, found.offsets[1:])])


@dataclass
class Corpus:
    """Documents with a term, all their terms with repeats, and for each query term the documents that hold it."""

    documents: int
    length: int
    holding: np.ndarray

    def weights(self) -> np.ndarray:
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * df + 1))) for df in self.holding.tolist()], dtype=np.int64)


def postings(block: Block, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Documents of a block, terms and frequencies, for the given terms only; and every document's length."""
    found = words(block, _KINDS)
    lengths = np.diff(found.offsets)
    if not len(terms):
        return *(np.zeros(0, dtype=np.int64) for _ in range(3)), lengths
    at = np.minimum(np.searchsorted(terms, found.hashes), len(terms) - 1)
    hit = terms[at] == found.hashes
    doc = np.repeat(np.arange(len(block)), lengths)[hit]
    pairs, times = np.unique(doc * len(terms) + at[hit], return_counts=True)
    return pairs // len(terms), pairs % len(terms), times, lengths


@dataclass
class ScoredList:
    """Documents in order, what each gets from this list, and the most that one gets."""

    docs: np.ndarray
    scores: np.ndarray
    most: int


class Part:
    """An index of some documents: for each term the documents with it, and what an occurrence adds."""

    def __init__(self, docs: np.ndarray, terms: np.ndarray, times: np.ndarray, lengths: np.ndarray, corpus: Corpus):
        order = np.lexsort((docs, terms))
        self.size, self.docs = len(lengths), docs[order]
        norm = 75 + 25 * lengths * corpus.documents // max(corpus.length, 1)
        self.gain = 1_000_000_000 * times[order] // (1000 * times[order] + 12 * norm[self.docs])
        self.bounds = np.searchsorted(terms[order], np.arange(len(corpus.holding) + 1))

    def lists(self, terms: np.ndarray, factors: np.ndarray) -> list[ScoredList]:
        """The lists of a query, those of its rarer terms made one."""
        size = self.bounds[terms + 1] - self.bounds[terms]
        order = np.argsort(size, kind="stable")
        order = order[(size[order] > 0) & (factors[order] > 0)]
        short = np.cumsum(size[order]) * SHORT_LISTS <= self.size
        spans = [slice(self.bounds[t], self.bounds[t + 1]) for t in terms[order]]
        scored = [(self.docs[s], self.gain[s] * f) for s, f in zip(spans, factors[order])]
        if n := int(short.sum()):
            docs, where = np.unique(np.concatenate([d for d, _ in scored[:n]]), return_inverse=True)
            added = np.zeros(len(docs), dtype=np.int64)
            np.add.at(added, where, np.concatenate([s for _, s in scored[:n]]))
            scored = [(docs, added), *scored[n:]]
        return [ScoredList(d, s, int(s.max())) for d, s in scored]


def best_of(lists: list[ScoredList], size: int, ids: np.ndarray, best: tuple[np.ndarray, np.ndarray], top: int) -> tuple[np.ndarray, np.ndarray]:
    """``best`` (ids and scores) after the documents 0 to ``size`` of a part, with ``ids``, were seen."""
    lists = sorted(lists, key=lambda x: x.most)
    reach = np.cumsum([x.most for x in lists])  # the most that a document gets from a list and all before it
    for low in range(0, size, STRIDE):
        high = min(low + STRIDE, size)
        least = int(best[1][-1]) if len(best[1]) == top else 1
        alone = int(np.searchsorted(reach, least))  # documents that only these lists hold are out
        if alone == len(lists):
            break
        total, seen = np.zeros(high - low, dtype=np.int64), np.zeros(high - low, dtype=bool)
        for x in lists[alone:]:
            a, b = np.searchsorted(x.docs, (low, high))
            total[x.docs[a:b] - low] += x.scores[a:b]
            seen[x.docs[a:b] - low] = True
        found = np.flatnonzero(seen)
        for k in range(alone - 1, -1, -1):
            found = found[total[found] + reach[k] >= least]
            if not len(found):
                break
            x = lists[k]
            at = np.minimum(np.searchsorted(x.docs, found + low), len(x.docs) - 1)
            total[found] += np.where(x.docs[at] == found + low, x.scores[at], 0)
        found = found[total[found] >= least]
        if len(found):
            doc, score = np.append(best[0], ids[found + low]), np.append(best[1], total[found])
            order = np.lexsort((doc, -score))[:top]
            best = doc[order], score[order]
    return best


def _parts(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Ids, postings and lengths of the documents of a task, about ``POSTINGS`` at a time."""
    waiting, docs, n = [], 0, 0
    join = lambda: tuple(np.concatenate(x) for x in zip(*waiting))
    for batch in batches:
        ids = batch.column(0).fill_null(_LAST_ID).to_numpy()
        for block in text_blocks(batch.column(1)):
            doc, term, times, lengths = postings(block, terms)
            waiting.append((ids[block.first_row : block.first_row + len(block)], doc + docs, term, times, lengths))
            docs, n = docs + len(block), n + len(doc) + len(block)
            if n >= POSTINGS:
                yield join()
                waiting, docs, n = [], 0, 0
    if waiting:
        yield join()


def _count(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value.terms
        held, documents, length = np.zeros(len(terms), dtype=np.int64), 0, 0
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                _, term, _, lengths = postings(block, terms)
                held += np.bincount(term, minlength=len(terms))
                documents, length = documents + int((lengths > 0).sum()), length + int(lengths.sum())
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([np.append(at, [-1, -2]), np.append(held[at], [documents, length])], names=["term", "n"])

    return run


def _answer(shared, corpus: Corpus, top: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value, corpus.weights()
        nothing = np.zeros(0, dtype=np.int64)
        best = [(nothing, nothing)] * len(queries.wanted)
        for ids, doc, term, times, lengths in _parts(batches, queries.terms):
            part = Part(doc, term, times, lengths, corpus)
            for i, (terms, repeats) in enumerate(queries.wanted):
                if lists := part.lists(terms, weights[terms] * repeats):
                    best[i] = best_of(lists, part.size, ids, best[i], top)
        n = [len(x) for x, _ in best]
        docs = np.concatenate([x for x, _ in best]) if best else nothing
        scores = np.concatenate([x for _, x in best]) if best else nothing
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(n)), n), pa.int32()), pa.array(docs, mask=docs == _LAST_ID), scores],
            names=["query", "doc_id", "score"])

    return run


def _search_block(docs: DataFrame, queries: Queries, top: int) -> DataFrame:
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(queries)
    counts = dict(docs.mapInArrow(_count(shared), "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    corpus = Corpus(counts.pop(-1, 0), counts.pop(-2, 0), np.zeros(len(queries.terms), dtype=np.int64))
    corpus.holding[list(counts)] = list(counts.values())
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    ids = spark.createDataFrame(list(enumerate(queries.ids)), "query int, item_id long")
    found = docs.mapInArrow(_answer(shared, corpus, top), _BEST).withColumn("rank", rank).filter(F.col("rank") <= top)
    return found.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` documents for each ``item_id, text`` of ``queries``.

    A term is a run of letters, digits and characters beyond ASCII, with A-Z lower-cased. Its weight
    falls with the number of documents that hold it; each further occurrence in a document adds less,
    and less in a long document. Equal scores are ranked by ascending ``doc_id``, rows without an id
    last. Only scores above 0 count, so null texts and texts without a term are never found, and
    queries without one find nothing. Queries that repeat both id and text are one query; those with
    one id and different texts are answered each. Repeated documents are ranked each.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    wanted = queries.select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct()
    blocks, ids, texts, chars = [], [], [], 0
    for item, text in wanted.toLocalIterator():
        ids.append(item)
        texts.append(text)
        chars += len(text or "")
        if chars >= QUERY_CHARS:
            blocks.append(_search_block(docs, prepare_queries(ids, texts), top))
            ids, texts, chars = [], [], 0
    if ids or not blocks:
        blocks.append(_search_block(docs, prepare_queries(ids or [None], texts or [None]), top))
    return reduce(DataFrame.unionAll, blocks)
