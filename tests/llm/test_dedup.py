"""Exact copies, repeated byte strings and similar documents against brute-force answers."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from graphweave.llm import jaccard_join, repeated_spans
from graphweave.llm.exact_dedup import decode_sorted, encode_sorted, exact_duplicates, without_exact_duplicates
from graphweave.llm.jaccard_join import similar_documents, without_similar_documents

DOCS = "doc_id long, text string"
# Columns that bear names the operators might use for themselves.
CLASHING = f"{DOCS}, kept boolean, key long, `a.b` string, __kept string, doc string, `set` long, n int"


def lower(text):
    return (text or "").encode().lower()


# Made-up texts: copies, case variants, accents that must not be folded, nulls, no text.
ODD = [(1, "Same Text"), (2, "same text"), (3, "SAME TEXT "), (4, None), (5, ""), (6, "É"), (7, "é"), (8, None),
       (9, "same\ntext"), (10, "x" * 300_000), (11, "X" * 300_000), (12, "alone"), (12, "alone"), (13, "twice"), (13, "other"),
       (None, "no id"), (None, "no id"), (14, "no id"), (None, "lonely")]


def test_golomb_code_round_trip():
    rng = random.Random(1)
    for values in ([], [0], [2**64 - 1], [0, 1, 2, 3], sorted({rng.getrandbits(64) for _ in range(1000)})):
        values = np.array(values, dtype=np.uint64)
        assert (decode_sorted(encode_sorted(values)) == values).all()


@settings(max_examples=50, deadline=None)
@given(st.sets(st.integers(0, 2**64 - 1), max_size=60))
def test_golomb_code_round_trip_of_any_set(values):
    values = np.array(sorted(values), dtype=np.uint64)
    assert (decode_sorted(encode_sorted(values)) == values).all()


def test_exact_duplicates_match_grouping_by_text(spark):
    got = exact_duplicates(spark.createDataFrame(ODD, DOCS).repartition(3)).collect()
    assert len(got) == len(ODD)
    groups = {}
    for i, text in ODD:
        groups.setdefault(lower(text), []).append(i)
    want = sorted((str(i), str(max((x for x in groups[lower(t)] if x is not None), default=None)),
                   len(groups[lower(t)]), hashlib.sha256(lower(t)).hexdigest()) for i, t in ODD)
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in got) == want
    kept = [r for r in got if r.kept]
    assert len(kept) == len(groups) == len({r.text_sha256 for r in kept})
    assert all(r.doc_id == r.keep_id for r in kept)


def test_exact_duplicates_of_one_large_group(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "if(id % 3 = 0, 'all alike', concat('text ', id div 6)) AS text")
    got = exact_duplicates(docs.repartition(7)).toPandas()
    assert got["kept"].sum() == 1 + len({i // 6 for i in range(3000) if i % 3})
    assert set(got.loc[got.doc_id % 3 == 0, "keep_id"]) == {2997}
    assert set(got.loc[got.doc_id % 3 == 0, "group_size"]) == {1000}


def test_one_copy_stays_with_all_its_columns(spark):
    rows = [(i, t, True, 5, "v", "w", "x", 3, 4) for i, t in ODD]
    out = without_exact_duplicates(spark.createDataFrame(rows, CLASHING))
    assert out.columns == spark.createDataFrame([], CLASHING).columns
    got = out.collect()
    assert sorted(lower(r.text) for r in got) == sorted({lower(t) for _, t in ODD})
    assert {tuple(r)[2:] for r in got} == {(True, 5, "v", "w", "x", 3, 4)}


def cut_by_hand(docs):
    seen, out = set(), {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, dtype=bool)
        for i in range(len(data) - repeated_spans.LENGTH + 1):
            piece = data[i : i + repeated_spans.LENGTH]
            if piece in seen:
                gone[i : i + repeated_spans.LENGTH] = True
            seen.add(piece)
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        rest = bytes(np.frombuffer(data, np.uint8)[~gone[:-1]])
        out[doc_id] = (len(data), int(gone.sum()), spans, hashlib.sha256(rest).hexdigest())
    return out


def patchwork(rng, n):
    """Made-up texts put together from shared pieces, some periodic, so that strings repeat at all offsets."""
    piece = lambda: "".join(rng.choice("abcdé \n") for _ in range(rng.randint(1, 260)))
    shared = [piece() for _ in range(12)] + ["ab" * 150, "z" * 240]
    return ["".join(rng.choice(shared) if rng.random() < 0.6 else piece() for _ in range(rng.randint(0, 6))) for _ in range(n)]


@pytest.mark.parametrize("bytes_per_part", [repeated_spans.BYTES_PER_PART, 5000])
def test_repeated_spans_match_brute_force(spark, monkeypatch, bytes_per_part):
    monkeypatch.setattr(repeated_spans, "BYTES_PER_PART", bytes_per_part)
    monkeypatch.setattr(repeated_spans, "STRINGS_PER_PART", bytes_per_part)
    texts = patchwork(random.Random(4), 150)
    docs = list(enumerate([*texts, *texts[:3], None, "", "q" * 99, "q" * 100, "q" * 101, "r" * 70_000]))
    random.Random(5).shuffle(docs)
    got = repeated_spans.repeated_spans(spark.createDataFrame(docs, DOCS).repartition(5)).collect()
    assert len(got) == len(docs)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == cut_by_hand(docs)
    for r in got:
        assert sum(b - a for a, b in zip(r.starts, r.stops)) == r.n_removed


def test_neighbouring_strings_go_to_one_partition():
    rng = np.random.default_rng(3)
    passage = rng.integers(97, 123, 3000, dtype=np.uint8)
    other = np.concatenate((rng.integers(97, 123, 777, dtype=np.uint8), passage))
    last = len(passage) - repeated_spans.LENGTH
    a = repeated_spans.string_ranks(passage, np.array([0]), np.array([last]))
    b = repeated_spans.string_ranks(other, np.array([777]), np.array([777 + last]))
    assert (a["first"] == b["first"]).all() and (a["second"] == b["second"]).all()
    assert np.count_nonzero(np.diff(a["first"])) < len(a) / 20
    assert len(np.unique(a["second"])) == len(a)


def test_repeated_spans_of_rows_without_or_with_shared_ids(spark):
    text = "".join(map(str, range(100)))
    rows = [(None, text), (1, text), (1, text), (1, text + "!"), (2, text), (None, None)]
    got = repeated_spans.repeated_spans(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == len(rows)
    assert [r.n_removed for r in got if r.doc_id == 2] == [len(text)]


@pytest.mark.parametrize("tasks", [1, 2])
def test_rows_of_one_document_do_not_repeat_each_other(spark, tasks):
    text, halves = "".join(map(str, range(100))), "".join(map(str, range(200, 260)))
    rows = [(1, text), (1, text), (2, halves + text), (2, halves + text), (None, halves * 2), (None, halves * 2)]
    got = repeated_spans.repeated_spans(spark.createDataFrame(rows, DOCS).repartition(tasks)).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, len(halves))] * 2 + [(1, 0)] * 2 + [(2, len(halves + text))] * 2


def shingle_set(text):
    words = "".join(" " if c in "\x20\t\n\x0b\x0c\r" else c for c in lower(text).decode()).split(" ")
    words = [w for w in words if w]
    k = jaccard_join.SHINGLE_WORDS
    return {tuple(words[i : i + k]) for i in range(max(len(words) - k, 0) + 1)} if words else set()


def components_by_hand(docs):
    sets = {i: shingle_set(t) for i, t in docs}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for x, i in enumerate(ids):
        for j in ids[x + 1 :]:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}


def near_texts(rng, n):
    """Made-up texts: edited copies of a few originals, with a passage that many share."""
    word = lambda: rng.choice("alpha beta Gamma delta eta théta iota kappa mu nu".split()) + str(rng.randint(0, 60))
    common = " ".join(word() for _ in range(12))
    originals = [[word() for _ in range(rng.randint(1, 90))] for _ in range(12)]
    out = []
    for _ in range(n):
        words = list(rng.choice(originals))
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = word()
        text = rng.choice([" ", "\n", "  "]).join(words[rng.randint(0, 2) :])
        out.append(f"{text} {common}" if rng.random() < 0.5 else text)
    return out


def test_bit_maps_never_overstate_a_difference():
    rng = np.random.default_rng(6)
    sets = [np.unique(rng.integers(0, 9000, n, dtype=np.uint64)) for n in (1, 3, 33, 64, 65, 500, 520, 3000, 5000, 5000)]
    maps = jaccard_join.BitMaps(pa.array(list(map(jaccard_join.set_bits, sets)), pa.binary()))
    for i, x in enumerate(sets):
        for d, y in zip(maps.least_differences(i, np.arange(len(sets))), sets):
            assert d <= len(np.setxor1d(x, y))
        assert maps.least_differences(i, np.array([i])) == [0]


@pytest.mark.parametrize("seed", [1, 2])
def test_similar_documents_match_brute_force(spark, monkeypatch, seed):
    monkeypatch.setattr(jaccard_join, "ENTRIES_PER_PART", 500)
    texts = near_texts(random.Random(seed), 260)
    docs = list(enumerate([*texts, None, "", " \n", "one", "ONE", "one two", "a\u00a0b c", "w " * 70_000, "w " * 9]))
    got = similar_documents(spark.createDataFrame(docs, DOCS).repartition(4)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == components_by_hand(docs)
    assert len(got) == len(docs)


def test_rows_without_ids_are_compared_by_their_own_texts(spark):
    words = [f"w{i}" for i in range(516)]
    a, b = " ".join(words), " ".join(words[:433] + [f"v{i}" for i in range(83)])
    x, y = shingle_set(a), shingle_set(b)
    assert 0.7 < len(x & y) / len(x | y) < 0.75
    rows = [(None, a), (None, a), (1, a), (None, b), (2, b), (3, a + " more")]
    got = similar_documents(spark.createDataFrame(rows, DOCS).repartition(3)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0)] * 3 + [(1, 1), (2, 2), (3, 1)]


def test_one_document_of_each_group_stays(spark):
    words = [f"w{i}" for i in range(60)]
    edited = words[:59] + ["new"]
    texts = [" ".join(words), " ".join(edited), "something else altogether, of six words", None, "", " ".join(words)]
    rows = [(i, t, True, 5, "v", "w", "x", 3, 4) for i, t in enumerate(texts)] + [(None, " ".join(words), True, 5, "v", "w", "x", 3, 4)]
    out = without_similar_documents(spark.createDataFrame(rows, CLASHING))
    assert out.columns == spark.createDataFrame([], CLASHING).columns
    assert {r.doc_id for r in out.collect()} >= {0, 2, 3, 4}
    assert not {r.doc_id for r in out.collect()} & {1, 5}


@pytest.mark.parametrize("job", [exact_duplicates, repeated_spans.repeated_spans, similar_documents,
                                 without_exact_duplicates, without_similar_documents])
def test_no_documents(spark, job):
    assert job(spark.createDataFrame([], DOCS)).collect() == []


@pytest.mark.parametrize("job", [exact_duplicates, repeated_spans.repeated_spans, similar_documents])
def test_only_empty_texts(spark, job):
    assert job(spark.createDataFrame([(1, None), (2, ""), (None, None)], DOCS)).count() == 3
