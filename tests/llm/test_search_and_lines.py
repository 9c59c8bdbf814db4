"""Shared lines, ranked search and the conversation trie against brute-force answers.

All texts and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections import Counter, defaultdict

import pytest

from graphweave.llm import lexical_search, prefix_trie, repeated_lines

DOCS = "doc_id long, text string"
# Columns that bear names the operators might use for themselves.
CLASHING = f"{DOCS}, n int, score string, `lines` string, gone int, h1 string, batch int, `a.b` string"
LOW = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def with_more_columns(spark, docs):
    return spark.createDataFrame([(*x, 1, "s", "l", 2, "h", 3, "ab") for x in docs], CLASHING)


# ------------------------------------------------------------------ lines

def key(line):
    return line.strip(" \t\n\x0b\f\r").translate(LOW)


def lines_by_hand(docs, min_docs, min_chars):
    held = defaultdict(set)
    for row in set(docs):
        for line in (row[1] or "").split("\n"):
            if len(key(line)) >= min_chars:
                held[key(line)].add(row)
    out = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        last = {k: max((i for i, _ in rows if i is not None), default=None) for k, rows in held.items() if len(rows) >= min_docs}
        kept = [x for x in lines if key(x) not in last or last[key(x)] == doc_id]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def line_docs(rng):
    shared = [f"{word} shared line, É and more" for word in ("Alpha", "beta", "GAMMA", "Straße", "short")]
    docs = [(i, "\n".join(rng.choice([*shared, f" {shared[0].upper()}\t", "", f"own {i} {rng.random()}"]) for _ in range(rng.randint(0, 9))))
            for i in range(60)]
    odd = [(100, None), (101, ""), (102, "\n\n"), (None, shared[0]), (None, shared[0]), (103, "\n".join(shared * 400)),
           (7, shared[1]), (7, shared[1]), (104, "x" * 200_000), (105, shared[0].lower()), (106, shared[3].upper())]
    return docs + odd


@pytest.mark.parametrize("min_docs, batches", [(5, 8), (2, 3)])
def test_shared_lines_match_brute_force(spark, min_docs, batches):
    docs = line_docs(random.Random(min_docs))
    got = repeated_lines.without_repeated_lines(with_more_columns(spark, docs).repartition(3), min_docs, 20, batches).collect()
    assert sorted(map(tuple, got), key=str) == lines_by_hand(docs, min_docs, 20)


def test_runs_are_merged_by_level_and_batches_may_arrive_in_any_order(spark, scratch):
    docs = line_docs(random.Random(9))
    want = None
    for seed in (1, 2):
        batches = [docs[k::5] for k in range(5)]
        random.Random(seed).shuffle(batches)
        with repeated_lines.LineRuns(spark, f"{scratch}/{seed}", min_docs=6, fanout=2) as runs:
            for batch in batches:
                runs.add(repeated_lines.line_keys(spark.createDataFrame(batch, DOCS), 20))
            assert [len(x) for x in runs.levels] == [1, 0, 1]
            got = sorted((r.h1, r["last"]) for r in runs.repeated().collect())
        want = want or got
        assert got == want and got


# ------------------------------------------------------------------ search

def terms(text):
    return re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOW))


def search_by_hand(docs, queries, top):
    found = [(i, Counter(terms(t)), len(terms(t))) for i, t in docs]
    count, length = sum(n > 0 for *_, n in found), sum(n for *_, n in found)
    holding = Counter(w for _, c, _ in found for w in c)
    out = []
    for item, text in queries:
        scores = []
        for i, c, n in found:
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * holding[w] + 1)))
                        * (1_000_000_000 * c[w] // (1000 * c[w] + 12 * (75 + 25 * n * count // length))) for w in terms(text) if w in c)
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top])]
    return sorted(out)


@pytest.mark.parametrize("postings, stride, top", [(1 << 21, 1 << 12, 20), (300, 7, 5)])
def test_search_matches_brute_force(spark, monkeypatch, postings, stride, top):
    monkeypatch.setattr(lexical_search, "POSTINGS", postings)
    monkeypatch.setattr(lexical_search, "STRIDE", stride)
    rng = random.Random(stride)
    vocabulary = ["the", "The", "of", "Été", "été", "x1", "日本", *(f"w{k}" for k in range(60))]
    weights = [1 / (k + 1) for k in range(len(vocabulary))]
    say = lambda n: " ".join(rng.choices(vocabulary, weights, k=n))
    docs = [(i, say(rng.randint(0, 40))) for i in range(400)]
    docs += [(1000 + i, docs[5][1]) for i in range(30)]  # ties
    docs += [(2000, None), (2001, ""), (2002, "... !"), (2003, "the " * 50_000)]
    queries = [(k, say(rng.randint(1, 12))) for k in range(12)] + [(50, None), (51, "?"), (52, "unheard"), (53, "w59 w59 the")]
    assert sorted(map(tuple, lexical_search.search(
        with_more_columns(spark, docs).repartition(3), spark.createDataFrame(queries, "item_id long, text string"), top).collect())
    ) == search_by_hand(docs, queries, top)


def test_search_in_several_blocks_of_queries(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_CHARS", 5)
    docs = [(1, "alpha beta"), (2, "beta gamma"), (3, "delta")]
    queries = [(1, "alpha"), (2, "beta beta"), (3, "nothing"), (4, "delta gamma"), (4, "delta gamma")]
    got = lexical_search.search(spark.createDataFrame(docs, DOCS), spark.createDataFrame(queries, "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == search_by_hand(docs, sorted(set(queries)), 20)


def test_rows_without_an_id_are_found_and_lose_ties(spark):
    docs = [(None, "alpha"), (5, "alpha"), (3, "alpha"), (4, "beta")]
    got = lexical_search.search(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(None, "alpha")], "item_id long, text string"))
    assert [(r.item_id, r.rank, r.doc_id) for r in got.orderBy("rank").collect()] == [(None, 1, 3), (None, 2, 5), (None, 3, None)]


# ------------------------------------------------------------------ conversations

def trie_by_hand(conversations):
    members = defaultdict(list)
    for c, turns in conversations:
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append((c, d == len(turns)))
    children = defaultdict(list)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    leaves, saved, out = {}, {}, []
    first = lambda prefix: min(c for c, _ in members[prefix])
    for prefix in sorted(members, key=len, reverse=True):
        below = children[prefix]
        leaves[prefix] = sum(leaves[x] for x in below) or 1
        own = (len(members[prefix]) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        saved[prefix] = own + sum(saved[x] for x in below)
        ends = ",".join(str(c) for c, end in sorted(members[prefix]) if end)
        out.append((first(prefix), len(prefix), first(prefix[:-1]) if prefix else None, len(members[prefix]), len(below),
                    leaves[prefix], saved[prefix], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def turn_rows(conversations):
    return [(c, n, role, text) for c, turns in conversations for n, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("container", [prefix_trie.CONTAINER, 5, 1])
def test_trie_matches_brute_force(spark, container):
    rng = random.Random(container)
    say = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["hi", "Ünlü", "", "no"]))
    conversations = [(c, [say() for _ in range(rng.randint(1, 5))]) for c in rng.sample(range(-50, 1 << 20), 150)]
    conversations += [(c + (1 << 21), conversations[0][1]) for c in range(80)]  # copies
    conversations += [(-99, [("user", "hi")] * 60)]
    rows = spark.createDataFrame(turn_rows(conversations), "conv_id long, turn int, role string, text string").repartition(4)
    got = prefix_trie.prefix_trie(prefix_trie.gather_conversations(rows), container).collect()
    assert sorted(map(tuple, got), key=str) == trie_by_hand(conversations)


def test_conversations_without_turns_and_odd_turns(spark):
    rows = [(1, 1, "user", "b"), (1, None, None, None), (1, 1, "assistant", "c"), (2, 0, "", ""), (None, 0, "user", "lost")]
    gathered = prefix_trie.gather_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    empty = spark.createDataFrame([(3, []), (4, []), (None, [])], f"conv_id long, turns {prefix_trie.TURNS}")
    got = prefix_trie.prefix_trie(gathered.unionByName(empty)).collect()
    assert sorted(map(tuple, got), key=str) == trie_by_hand(
        [(1, [("", ""), ("assistant", "c"), ("user", "b")]), (2, [("", "")]), (3, []), (4, [])])


# ------------------------------------------------------------------ empty tables

def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], "item_id long, text string")
    assert repeated_lines.without_repeated_lines(docs).isEmpty()
    assert lexical_search.search(docs, items).isEmpty()
    assert lexical_search.search(docs, spark.createDataFrame([(1, "a")], items.schema)).isEmpty()
    assert lexical_search.search(spark.createDataFrame([(1, "a")], DOCS), items).isEmpty()
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie.prefix_trie(prefix_trie.gather_conversations(turns)).isEmpty()
