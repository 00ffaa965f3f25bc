"""The trained scorers on held-out rows of small made-up corpora, and on odd rows."""

from __future__ import annotations

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from storefunnel.llm import language, quality_classifier, toxicity

ODD = [(9001, None), (9002, ""), (9003, " \n "), (9004, "12 + 3 = 15 !"), (9005, "y" * 300_000), (9006, "日本語")]


def held_out(i: int) -> bool:
    return zlib.crc32(str(i).encode()) % 5 == 0


def words(rng: random.Random, syllables: str, n: int) -> str:
    return " ".join("".join(rng.choices(syllables.split(), k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def marked(spark, documents):
    """Texts of which a third hold made-up insults and a third are made-up junk."""
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(900):
        text = words(rng, "the of an re ti on er ea", rng.choice([20, 90]))
        if i % 3 == 0:
            text = f"{text} {rng.choice(['grumbler', 'Grumbling', 'nitwit!'])} {text[:50]}"
        if i % 3 == 1:
            text = text.replace(" ", rng.choice(["### ", "!! ", " | "]))
        rows.append((i, text))
        labels.append((i, int(i % 3 != 1), int(i % 3 == 0)))
    return documents(rows + ODD), spark.createDataFrame([*labels, (None, 1, 1), (9001, None, None)], "doc_id bigint, quality int, toxic int")


def check(rows, truth) -> None:
    found = {r.doc_id: r for r in rows}
    assert len(found) == 900 + len(ODD)
    apart = [i for i in range(900) if held_out(i)]
    assert all(found[i].held_out == held_out(i) for i in found)
    assert np.mean([found[i].predicted == truth(i) for i in apart]) > 0.97
    assert all(0 <= r.score <= 1 for r in found.values())


def test_toxicity(marked):
    docs, labels = marked
    model = toxicity.fit_toxicity(docs, labels)
    assert 0 < len(model.index) < 2000
    check(toxicity.score_toxicity(docs, model).collect(), lambda i: int(i % 3 == 0))


def test_quality(marked):
    docs, labels = marked
    check(quality_classifier.score_quality(docs, quality_classifier.fit_quality(docs, labels)).collect(), lambda i: int(i % 3 != 1))


def test_models_without_labels(marked):
    docs, labels = marked
    none = labels.limit(0)
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, none)).count() == 906
    assert quality_classifier.score_quality(docs, quality_classifier.fit_quality(docs, none)).count() == 906


def test_interactions_equal_the_sum_over_pairs():
    rng = np.random.default_rng(0)
    model = quality_classifier.train([], np.zeros((0, len(quality_classifier.STRUCTURE))), np.zeros(0))
    model.table[:] = rng.normal(size=model.table.shape)
    features = quality_classifier.Features(rng.integers(0, 1 << 14, 7), rng.random(7), np.array([0, 4, 4, 7]))
    for d, (a, b) in enumerate([(0, 4), (4, 4), (4, 7)]):
        x, rows = features.value[a:b], model.table[features.index[a:b]]
        pairs = sum(x[i] * x[j] * rows[i, 1:] @ rows[j, 1:] for i in range(b - a) for j in range(i))
        assert np.isclose(model.margins(features)[0][d], model.bias + x @ rows[:, 0] + pairs)


def test_language(spark):
    rng = random.Random(3)
    syllables = {"aa": "the of wh ing", "bb": "der ung sch ein", "cc": "ción que ll os", "dd": "eau é oi que", "ee": "ska och å nde", "ff": "ij aar ooi het"}
    rows = [(i, words(rng, syllables[lang := "abcdef"[i % 6] * 2], rng.choice([6, 60])), lang) for i in range(900)]
    rows += [(i, text, "aa" if text else None) for i, text in ODD]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.fit_languages(docs)
    found = {r.doc_id: r for r in language.identify_language(docs, model).collect()}
    apart = [r for r in rows[:900] if held_out(r[0])]
    assert np.mean([found[i].lang_pred == lang for i, _, lang in apart]) > 0.97
    assert [found[i].lang_pred for i in (9001, 9002, 9003, 9004)] == ["und"] * 4
    assert found[9005].lang_pred in syllables and found[9006].lang_pred in syllables
    assert all(0 <= r.score <= 1 for r in found.values())
    empty = language.fit_languages(docs.limit(0))
    assert {r.lang_pred for r in language.identify_language(docs, empty).collect()} == {"und"}


def test_codewords_keep_their_distance():
    for n in (2, 4, 5, 9, 40):
        code = language.codewords(n)
        distances = [(a != b).sum() for i, a in enumerate(code) for b in code[:i]]
        assert min(distances) >= (1 if n == 2 else 2)
        assert (np.abs(code.sum(axis=0)) < n).all()


def test_trigrams_stay_within_their_text():
    texts = ["abc", "", "ab", "x", "bcd", "abcd"]
    bucket, ranges = language.trigrams(language.texts_of(pa.array(texts)))
    assert np.diff(ranges).tolist() == [1, 0, 0, 0, 1, 2]
    assert bucket[0] == bucket[2] and bucket[1] == bucket[3]


def test_toxicity_weights_equal_plain_ftrl_updates():
    rng = random.Random(9)
    examples = [sorted(rng.sample(range(30), rng.randrange(1, 9))) for _ in range(120)]
    labels = [int(3 in x or rng.random() < 0.1) for x in examples]
    alpha, beta, l1, l2 = 0.5, 1.0, 0.7, 0.3
    share = sum(labels) / len(labels)
    bias, z, n = math.log(share / (1 - share)), {}, {}

    def weight(i: int) -> float:
        if abs(z.get(i, 0)) <= l1:
            return 0.0
        return -(z[i] - math.copysign(l1, z[i])) / ((beta + math.sqrt(n[i])) / alpha + l2)

    for _ in range(2):
        for features, label in zip(examples, labels):
            own = {i: weight(i) for i in features}
            error = 1 / (1 + math.exp(-bias - sum(own.values()))) - label
            for i in features:
                before = n.get(i, 0)
                n[i] = before + error**2
                z[i] = z.get(i, 0) + error - (math.sqrt(n[i]) - math.sqrt(before)) / alpha * own[i]
    model = toxicity.train([np.array(x, dtype=np.int32) for x in examples], np.array(labels, dtype=float), alpha, beta, l1, l2)
    assert model.bias == pytest.approx(bias)
    assert dict(zip(model.index.tolist(), model.weight.tolist())) == pytest.approx({i: weight(i) for i in z if weight(i)}, rel=1e-5)
    assert 0 < len(model.index) < 30


def test_language_decoding_equals_a_plain_comparison_of_codewords():
    rng = np.random.default_rng(3)
    for n_languages in (2, 4, 9):
        code = language.codewords(n_languages)
        trust = rng.random(code.shape[1]) + 0.1
        model = language.LanguageModel([str(k) for k in range(n_languages)], code, np.zeros((code.shape[1], 1)), trust)
        margins, evidence = rng.normal(0, 0.3, (40, code.shape[1])), rng.integers(0, 90, 40)
        best, score = model.decode(margins, evidence)
        for row, grams, chosen, chance in zip(margins, evidence, best, score):
            losses = [
                sum(t * math.log(1 + math.exp(-m * bit * min(grams, 50))) for t, m, bit in zip(trust, row, word)) / sum(trust) for word in code
            ]
            assert losses[chosen] == pytest.approx(min(losses))
            assert chance == pytest.approx(math.exp(-min(losses)) / sum(math.exp(-x) for x in losses))
