from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from hearth.llm.toxicity import Tagger, WordScores, fit_field, forward_backward, held_out, score_texts, tag_texts, train_tagger
from tests.llm.corpus import SCHEMA, documents, prose, with_clashing_columns

def test_marginals_are_sums_over_all_taggings():
    score, first, stay = np.array([0.3, -1.2, 0.8, 2.0, -0.5]), np.array([True, False, False, True, False]), 0.7
    toxic, both, log_sums = forward_backward(score, first, stay)
    for begin, end, log_sum in ((0, 3, log_sums[0]), (3, 5, log_sums[1])):
        total, single, joint = 0.0, np.zeros(end - begin), np.zeros(end - begin)
        for tags in itertools.product((0, 1), repeat=end - begin):
            after = np.array(tags) * np.array((0, *tags[:-1]))
            weight = np.exp(score[begin:end] @ np.array(tags) + stay * after.sum())
            total, single, joint = total + weight, single + weight * np.array(tags), joint + weight * after
        assert log_sum == pytest.approx(np.log(total))
        assert toxic[begin:end] == pytest.approx(single / total) and both[begin:end] == pytest.approx(joint / total)
    assert [len(part) for part in forward_backward(np.zeros(0), np.zeros(0, bool), stay)] == [0, 0, 0]


def test_context_decides_about_an_ambiguous_word():
    """Made-up runs: one word is toxic after "you" and harmless after "the"."""
    runs = [([["grolch", "<you"]], 1, 40), ([["grolch", "<the"]], 0, 40), ([["vleek", "<the"]], 1, 40), ([["vleek", "<rare"]], 1, 2)]
    weights, base, stay = fit_field(runs)
    assert "<rare" not in weights and weights["vleek"] > weights["grolch"] and weights["<you"] > weights["<the"]
    tagger = Tagger(weights, base, stay)
    odds, places = tag_texts(["you grolch", "the grolch", "the vleek", "nothing", ""], tagger, WordScores(tagger))
    assert [p.tolist() for p in places] == [[1], [], [1], [], []]
    assert odds[0] > 0 > odds[1] > odds[3] == odds[4]


def test_fitted_weights_are_at_the_peak_of_the_likelihood():
    runs = [([["a"], ["b"]], 1, 7), ([["a"], ["b"]], 0, 2), ([["a"]], 0, 5), ([["a"]], 1, 4), ([["b"]], 1, 3)]

    def likelihood(a, b, base, stay):
        total = -0.05 * (a * a + b * b + base * base + stay * stay)
        for words, tag, n in runs:
            score = np.array([base + {"a": a, "b": b}[w] for w, in words])
            log_sum = forward_backward(score, np.arange(len(words)) == 0, stay)[2][0]
            total += n * (tag * (score.sum() + stay * (len(words) - 1)) - log_sum)
        return total

    weights, base, stay = fit_field(runs, steps=300, prior=0.1)
    peak = [weights["a"], weights["b"], base, stay]
    for axis in range(4):
        for way in (-0.05, 0.05):
            assert likelihood(*(w + way * (k == axis) for k, w in enumerate(peak))) < likelihood(*peak)


def made_up(spark, n=400):
    """Made-up texts, every fourth with invented swear words, and their labels."""
    rng = random.Random(2)
    texts = []
    for i in range(n):
        words = prose(rng, 40).split()
        if i % 4 == 0:
            words[10:10] = rng.sample(["Grolch", "grolched", "snurfer", "vleek"], 2)
        texts.append(" ".join(words))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(n)], "doc_id long, toxic int")
    return texts, labels


def test_finds_offending_words(spark):
    texts, labels = made_up(spark)
    docs = with_clashing_columns(documents(spark, texts))
    scored = score_texts(docs, train_tagger(docs, labels.where(~held_out())))
    assert scored.columns == [*docs.columns, "toxicity", "toxic_spans"]
    for r in scored.collect():
        assert (r["toxicity"] >= 0.5) == (r["doc_id"] % 4 == 0) and r["_text"] == f"own _text {r['doc_id']}"
        marked = " ".join(r["text"][s["begin"]:s["end"]] for s in r["toxic_spans"]).lower().split()
        assert marked == [w.lower() for w in r["text"].split() if w.lower() in {"grolch", "grolched", "snurfer", "vleek"}]


def test_held_out_accuracy(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    tagger = train_tagger(docs, labels.where(~held_out()))
    judged = score_texts(docs.join(labels, "doc_id").where(held_out()), tagger).select("toxic", "toxicity").collect()
    right = {kind: np.mean([(r["toxicity"] >= 0.5) == (kind == 1) for r in judged if r["toxic"] == kind]) for kind in (0, 1)}
    assert right[0] >= 0.97 and right[1] >= 0.85, right


def test_odd_rows(spark):
    texts, labels = made_up(spark, 80)
    docs = documents(spark, [None, "", "\n", "12", "grolch " * 30_000, "İSTANBUL grolch"], [1, None, 2, 2, 3, 4])
    for tagger in (Tagger(), train_tagger(documents(spark, texts), labels)):
        rows = score_texts(docs, tagger).collect()
        assert len(rows) == 6 and all(0 <= r["toxicity"] <= 1 for r in rows)
        assert all(r["toxicity"] < 0.5 and not r["toxic_spans"] for r in rows if r["doc_id"] in (1, 2, None))
    spans = [r["toxic_spans"] for r in rows if r["doc_id"] in (3, 4)]
    assert sorted(len(s) for s in spans) == [1, 1]
    empty = spark.createDataFrame([], SCHEMA)
    assert score_texts(empty, train_tagger(empty, labels)).count() == 0
