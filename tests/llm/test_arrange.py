"""Packing, sharding, URL rules, benchmark passages and the pipeline that joins the stages."""

from __future__ import annotations

import itertools
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from graphweave.llm.decontamination import TILE_WORDS, contaminated, tile, without_contaminated
from graphweave.llm.packing import bucket_widths, pack
from graphweave.llm.sharding import locate, permute, row_at, shuffle_into_shards
from graphweave.llm.url_rules import judge_urls

ITEMS = "item_id long, text string"


def padding(histogram, widths):
    return sum(n * (min(w for w in widths if w >= k) - k) for k, n in enumerate(histogram) if n)


def test_bucket_widths_pad_the_least():
    rng = np.random.default_rng(3)
    for _ in range(40):
        histogram = rng.integers(0, 9, 10) * rng.integers(0, 2, 10)
        lengths = np.flatnonzero(histogram)
        for k in (1, 2, 3, 20):
            widths = bucket_widths(histogram, k)
            if not len(lengths):
                assert widths == []
                continue
            choices = (c for c in itertools.combinations(lengths, min(k, len(lengths))) if c[-1] == lengths[-1])
            assert len(widths) <= k
            assert padding(histogram, widths) == min(padding(histogram, c) for c in choices)


def test_batches_hold_every_token_once_within_budget(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice([0, 1, 3, 16, 17, 31, 40, 133]), "x") for i in range(500)] + [(7, 5, "x"), (7, 5, "x"), (None, 9, "x"), (800, None, "x"), (801, 5000, "x")]
    got = pack(spark.createDataFrame(rows, "doc_id long, n_tokens long, width string"), sequence=16, batch_tokens=64, buckets=4).collect()
    tokens, batches = Counter(), defaultdict(list)
    for r in got:
        tokens[r.doc_id] += r.length
        assert r.start == r.piece * 16 and 0 < r.length <= r.width and r.padding == r.width - r.length
        batches[r.batch].append(r)
    want = Counter()
    for i, n, _ in rows:
        want[i] += n or 0
    assert tokens == +want
    for batch in batches.values():
        assert len({r.width for r in batch}) == 1 and sum(r.width for r in batch) <= 64
        assert sorted(r.slot for r in batch) == list(range(len(batch)))
    full = sum(sum(r.width for r in b) > 64 - b[0].width for b in batches.values())
    assert full >= len(batches) - 4  # each bucket ends in one batch that is not full
    assert pack(spark.createDataFrame([], "doc_id long, n_tokens long")).collect() == []
    with pytest.raises(ValueError):
        pack(spark.createDataFrame([], "doc_id long, n_tokens long"), sequence=10, batch_tokens=9)


@pytest.mark.parametrize("n", [1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_one_to_one_and_has_an_inverse(n):
    rows = np.arange(n)
    for seed in (1, 2):
        assert sorted(permute(rows, n, seed)) == rows.tolist()
        assert (row_at(*locate(rows, n, 7, seed), n, 7, seed) == rows).all()
    if n > 100:
        assert (permute(rows, n, 1) != permute(rows, n, 2)).mean() > 0.9
        assert abs(np.corrcoef(rows, permute(rows, n, 1))[0, 1]) < 0.2


def test_shards_are_even_and_reproducible(spark):
    rows = [(i if i % 10 else None, f"t{i % 50}", "a", 1) for i in range(1003)] + [(5, "t5", "a", 1)] * 3
    df = spark.createDataFrame(rows, "doc_id long, text string, shard string, _range long")
    first, second = (shuffle_into_shards(df.repartition(k), ["doc_id", "text"], 7).collect() for k in (2, 9))
    places = defaultdict(list)
    for r in first:
        places[r.shard].append(r.slot)
    assert set(places) == set(range(7)) and all(sorted(s) == list(range(len(s))) for s in places.values())
    assert max(map(len, places.values())) - min(map(len, places.values())) <= 1
    assert sorted(map(str, first)) == sorted(map(str, second))
    assert shuffle_into_shards(df.limit(0), ["doc_id"], 7).collect() == []


def verdict_by_hand(url, rules):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, rest = rest[:end], rest[end:]
    host = host.encode().lower().decode()
    path = rest[: min([rest.find(c) for c in "?#" if c in rest], default=len(rest))]
    fits = [(len(r), r, v) for r, v in rules for h, p in [r.split("/", 1)]
            if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
    return host, path, *(max(fits)[1:] if fits else (None, "allow"))


def test_url_rules_match_brute_force(spark):
    rules = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"), ("a.b.org/fr/x/", "block")]
    hosts = ["example.net", "www.EXAMPLE.net", "notexample.net", "example.com", "x.example.com", "net", "b.org", "a.b.org", "c.a.b.org", "", ".net", "a..net"]
    paths = ["", "/", "/en", "/en/", "/EN/", "/en/x", "/de/1", "/fr/x/", "/fr/x/y/z", "//en/", "?/en/", "#/de/", "/de?/x", "/fr/?a://b.net/"]
    urls = [f"https://{h}{p}" for h in hosts for p in paths] + [None, "", "example.net/en/", "://net/", "http://a\nb.net/\n/x", "ftp://x://net/"]
    pages = spark.createDataFrame([(i, u, "mine", 1) for i, u in enumerate(urls)], "page_id long, url string, rule string, key int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, spark.createDataFrame(rules, "rule string, verdict string")).collect()}
    assert got == {i: verdict_by_hand(u, rules) for i, u in enumerate(urls)}


def test_many_url_rules_need_no_join(spark):
    # Listed sites among many others, so that the filters' later levels are put to use.
    pages = spark.range(20_000).selectExpr("id AS page_id", "concat('http://s', id, '.org/p/') AS url")
    rules = spark.range(0, 20_000, 7).selectExpr("concat('s', id, '.org/') AS rule", "if(id % 2 = 0, 'block', 'allow') AS verdict")
    judged = judge_urls(pages, rules, default="allow")
    assert "Join" not in judged._jdf.queryExecution().toString()
    blocked = {r.page_id for r in judged.filter("verdict = 'block'").select("page_id").collect()}
    assert blocked == set(range(0, 20_000, 14))
    assert judged.filter("rule is not null").count() == len(range(0, 20_000, 7))


def test_url_rules_on_empty_tables(spark):
    rules = spark.createDataFrame([("net/", "block")], "rule string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    assert judge_urls(pages.limit(0), rules).collect() == []
    assert [r.verdict for r in judge_urls(pages, rules.limit(0)).collect()] == ["allow"]
    with pytest.raises(ValueError):
        judge_urls(pages, spark.createDataFrame([("net", "block")], "rule string, verdict string"))


def test_tiles_cover_what_is_shared_longest_first():
    words = np.arange(1, 41, dtype=np.uint64)
    assert tile(words, words) == [40]
    assert tile(words, np.concatenate([words[25:], words[:25]])) == [25, 15]
    assert tile(words[:4], words) == []
    assert tile(np.repeat(words[:1], 12), np.repeat(words[:1], 6)) == [6]  # a marked place is not used again


def tiles_by_hand(item, text):
    """Marks the longest run that is free in both, the first of several, until none has TILE_WORDS words."""
    free, tiles = ([True] * len(item), [True] * len(text)), []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] and free[0][i + n] and free[1][j + n]:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < TILE_WORDS:
            return tiles
        free[0][i : i + n] = free[1][j : j + n] = [False] * n
        tiles.append(n)


@pytest.mark.parametrize("seed", range(6))
def test_tiles_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    for _ in range(8):
        item = rng.integers(1, 4, 40).astype(np.uint64)
        text = np.concatenate([*rng.permutation(np.split(item, 4)), rng.integers(1, 4, rng.integers(0, 30)).astype(np.uint64)])
        assert tile(item, text) == tiles_by_hand(item.tolist(), text.tolist())


def test_items_in_scripts_without_spaces_are_found(spark):
    # Made-up sentences.
    items = [(1, "今天的天气很好我们去公园散步"), (2, "วันนี้อากาศดีมากเราไปเดินเล่น"), (3, "𠀀𠀁𠀂𠀃𠀄𠀅𠀆")]
    docs = [(1, f"他说：{items[0][1]}。然后回家"), (2, f"x {items[1][1]} y"), (3, "明天会下雨所以不出门"), (4, "我们去公园散步。今天的天气很好"), (5, items[2][1]), (6, "今")]
    found = contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, ITEMS))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (2, 2), (4, 1), (5, 3)}


def test_benchmark_items_are_found_in_any_order(spark):
    say = lambda a, b: " ".join(f"word{i}" for i in range(a, b))  # made-up items
    items = [(1, f"{say(0, 12)}. {say(12, 24)}."), (2, say(50, 60)), (3, "too short an item"), (4, None), (5, ""), (None, say(80, 95))]
    docs = [(1, f"intro {items[0][1]} outro"), (2, f"{say(12, 24).upper()}! then, {say(0, 12)}"), (3, say(0, 12) + " and more"),
            (4, "clean text, " * 50), (5, None), (6, ""), (7, "too short an item"), (8, "filler " * 50_000 + say(50, 60)), (None, say(50, 60)),
            (9, say(80, 95)), (1, "clean again")]
    rows, docs = docs, spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, item_id int, coverage int")
    found = contaminated(docs, spark.createDataFrame(items, ITEMS))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (2, 1), (8, 2), (None, 2), (9, -1)}
    clean = without_contaminated(docs, spark.createDataFrame(items, ITEMS))
    assert clean.columns == docs.columns
    # Rows are judged by their own text: without an id, or with another row's, as well.
    assert sorted(((r.doc_id, r.text) for r in clean.collect()), key=str) == sorted((d[:2] for d in rows if d[0] in (3, 4, 5, 6, 7) or d[1] == "clean again"), key=str)
    assert contaminated(docs.limit(0), spark.createDataFrame(items, ITEMS)).collect() == []
    assert contaminated(docs, spark.createDataFrame([], ITEMS)).collect() == []


def test_pipeline_stages_follow_each_other(spark, data_dir):
    import corpus_pipeline

    folder = os.path.join(data_dir, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        docs = spark.createDataFrame(out.collect(), docs.schema)
        left.append(docs.count())
        assert 0 < left[-1] < left[-2]
    kept = {r.doc_id for r in docs.collect()}
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()} == kept


def test_pipeline_on_empty_tables_and_without_language_labels(spark, data_dir, scratch):
    import corpus_pipeline

    given = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{given}/documents.parquet")
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    for language in (None, {"de"}):
        assert corpus_pipeline.language(spark, unlabelled, given, language).count() == docs.filter(r"text rlike '\\p{L}'").count()
    docs.limit(0).write.parquet(f"{scratch}/documents.parquet")
    spark.read.parquet(f"{given}/benchmark.parquet").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).isEmpty()
