"""Language and quality models by held-out accuracy; token counts against the tokenizers library."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from graphweave.llm import jobs
from graphweave.llm.language_id import UNDETERMINED, identify_languages
from graphweave.llm import quality as quality_model
from graphweave.llm.quality import score_quality
from graphweave.llm.token_counts import Counts, Merger, count_tokens, single_tokens, token_counts


def ranking(score, label):
    """Share of (good, bad) pairs that the scores put in the right order."""
    good, bad = score[label == 1], score[label == 0]
    return ((good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2)


def test_languages_of_texts_kept_from_training(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    truth = jobs.read(spark, folder, "documents").select("doc_id", "lang")
    got = jobs.document_languages(spark, folder).join(truth, "doc_id").filter("held_out and lang is not null").toPandas()
    assert len(got) > 100
    assert (got.lang_pred == got.lang).mean() > 0.95
    assert got.score.between(0, 1).all()


def test_language_of_odd_texts(spark):
    # Made-up sentences: two languages, told apart by their letters.
    rows = [(i, ("der die das und " if i % 2 else "le la les et ") * 9, "de" if i % 2 else "fr", "mine") for i in range(40)]
    odd = [(100, None, "de", "x"), (101, "", None, "x"), (102, "12 34 !?", "fr", "x"), (103, "und das " * 40_000, None, "x"), (None, "le la les", None, "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score string")
    got = {r.doc_id: r for r in identify_languages(docs).collect()}
    assert len(got) == 45
    assert [got[i].lang_pred for i in (100, 101, 102, 103, None)] == [UNDETERMINED] * 3 + ["de", "fr"]
    assert got[100].score == 0


def test_only_texts_in_wanted_languages_stay(spark):
    import corpus_pipeline

    # Made-up sentences, as above.
    rows = [(i, "der schöne grüne Käse" if i % 2 else "le café très élégant", "de" if i % 2 else "fr") for i in range(60)]
    docs = spark.createDataFrame([*rows, (100, "12 !", None)], "doc_id long, text string, lang string")
    kept = lambda *wanted: {r.doc_id for r in corpus_pipeline.language(spark, docs, "", *wanted).collect()}
    assert kept({"de"}) == set(range(1, 60, 2))
    assert kept() == set(range(60))


def test_language_with_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "words", None)], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in identify_languages(docs).collect()] == [UNDETERMINED]
    assert identify_languages(docs.limit(0)).collect() == []


def test_quality_of_texts_kept_from_training(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    truth = jobs.read(spark, folder, "labels").select("doc_id", "quality")
    got = jobs.document_quality(spark, folder).join(truth, "doc_id").filter("held_out and quality is not null").toPandas()
    assert ranking(got.score.to_numpy(), got.quality.to_numpy()) > 0.9
    # Calibrated: the mean probability is near the share of good texts.
    assert abs(got.score.mean() - got.quality.mean()) < 0.05


def test_quality_of_odd_texts_and_labels(spark):
    good, bad = "a calm and orderly sentence about rivers . ", "$$$ ### click !!! 999 "
    docs = spark.createDataFrame(
        [(i, (good if i % 2 else bad) * (1 + i % 5), 0) for i in range(200)] + [(900, None, 1), (901, "", 1), (None, good, 1), (902, good * 9000, 1)],
        "doc_id long, text string, label int")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(3, 1), (5, None), (None, 1), (7777, 0), (900, None)],
                                   "doc_id long, quality int")
    got = {r.doc_id: r.score for r in score_quality(docs, labels).collect()}
    assert len(got) == 204 and all(0 <= s <= 1 for s in got.values())
    assert got[902] > 0.7 > 0.3 > got[0]
    assert got[900] == pytest.approx(got[901])


def test_word_contexts_match_a_plain_loop(spark, monkeypatch):
    texts = ["a b c a b", "b", None, "", "c c c, d 12 a!", "long tail of words " * 50, "a b c a b"]
    index = quality_model.random_vectors()
    want = np.zeros(index.shape)
    for text in texts:
        block = next(quality_model.text_blocks(quality_model.pa.array([text], quality_model.pa.string())))
        tokens = quality_model._tokens(block)[0].tolist()
        for i, token in enumerate(tokens):
            for j in range(max(0, i - quality_model.REACH), min(len(tokens), i + quality_model.REACH + 1)):
                if i != j:
                    want[token] += index[tokens[j]]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, token int").repartition(3)
    assert np.array_equal(quality_model.word_contexts(docs), want)
    # The same when a text's tokens are taken a few at a time.
    block = next(quality_model.text_blocks(quality_model.pa.array(texts)))
    tokens, offsets = quality_model._tokens(block)
    monkeypatch.setattr(quality_model, "_SPAN", 3)
    sums = np.zeros(index.shape, dtype=np.int64)
    quality_model._add_contexts(sums, index, tokens, np.repeat(np.arange(len(block)), np.diff(offsets)))
    assert np.array_equal(sums, want)
    assert not quality_model.word_contexts(docs.limit(0)).any()


def test_scores_match_a_plain_computation():
    rng = np.random.default_rng(1)
    model = quality_model.Scorer(rng.normal(size=(quality_model.TOKENS, 4)).astype(np.float32), rng.normal(size=4), rng.normal(size=4), 0.3, 1.7)
    texts = ["a b c", "", "one two two 3 !"]
    block = next(quality_model.text_blocks(quality_model.pa.array(texts)))
    tokens, offsets = quality_model._tokens(block)
    for i, score in enumerate(model.scores(block)):
        rows = [model.table[t].astype(float) for t in tokens[offsets[i]:offsets[i + 1]]]
        hidden = [np.tanh(sum(r[k] for r in rows) / max(len(rows), 1) + model.bias[k]) for k in range(4)]
        margin = sum(h * w for h, w in zip(hidden, model.output)) + model.output_bias
        assert score == pytest.approx(1 / (1 + np.exp(-margin / model.temperature)), rel=1e-4)


@pytest.mark.parametrize("quality, low, high", [([], 0.5, 0.5), ([1, 1, 1], 0.6, 0.99)])
def test_quality_without_two_kinds_of_labels(spark, quality, low, high):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(3)], "doc_id long, text string")
    labels = spark.createDataFrame(list(enumerate(quality)), "doc_id long, quality int")
    assert all(low <= r.score <= high for r in score_quality(docs, labels).collect())
    assert score_quality(docs.limit(0), labels).collect() == []


@pytest.fixture(scope="module")
def vocabulary():
    with open(jobs.vocabulary_path(), encoding="utf-8") as file:
        spec = file.read()
    return Tokenizer.from_file(jobs.vocabulary_path()), Counts(single_tokens(spec), Merger(spec))


@settings(max_examples=300, deadline=None)
@given(text=st.text(max_size=80) | st.text("ab' s\t\n\x0b\x1c\x85\u00a0\u2028é9٣!_", max_size=40))
def test_tokens_of_any_text(vocabulary, text):
    tokenizer, counts = vocabulary
    assert count_tokens(text, counts, None) == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_tokens_match_the_library(spark, vocabulary):
    tokenizer, _ = vocabulary
    specials = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    texts = ["plain words, it's we'll", " leading", "tail ", "a  b   c\n\n d", "日本語 ümläut 🙂🙂", "x" * 60_000, "no vowels " * 9000,
             *[f"before {s} after{s}" for s in specials], *[f"{s[:-1]}" for s in specials], "1234567 3.14", "", "\u0000"]
    docs = spark.createDataFrame([*enumerate(texts), (99, None), (None, "no id")], "doc_id long, text string")
    got = {r.doc_id: r for r in token_counts(docs, jobs.vocabulary_path()).collect()}
    for i, text in enumerate(texts):
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (n, len(text.encode()), n > 1024), text[:40]
    assert (got[99].n_tokens, got[99].n_bytes) == (0, 0)
    assert token_counts(docs.limit(0), jobs.vocabulary_path()).collect() == []


def test_tokens_of_the_documents(spark, vocabulary, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = jobs.document_tokens(spark, folder).toPandas().set_index("doc_id").n_tokens
    texts = jobs.read(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text")).toPandas().set_index("doc_id").text
    want = [len(vocabulary[0].encode(t, add_special_tokens=False).ids) for t in texts]
    assert np.array_equal(got.loc[texts.index], want)
