"""All stages over a small made-up corpus with one case for each decision."""

from __future__ import annotations

import random

import corpus_pipeline


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choices(["the", "of", "and", "to"] * 60 + [f"word{i}" for i in range(400)], k=n)).capitalize() + "."


def test_every_decision_takes_effect(spark, documents, tmp_path):
    rng = random.Random(5)
    texts = {i: "\n".join(sentence(rng, 30) for _ in range(5)) for i in range(1, 60)}
    item = sentence(rng, 25)
    texts[60] = texts[1]  # a copy: its lines go, then it joins the group of empty texts
    texts[61] = f"{sentence(rng, 80)}\n{texts[2].splitlines()[0]}"
    texts[62] = f"{sentence(rng, 80)}\n{item}"
    texts[63] = texts[3].replace("\n", " ")  # a near duplicate without a common line
    texts[64] = "BUY NOW!! " * 60
    texts[65] = None
    documents(list(texts.items())).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(rows) == {*range(1, 60), 60, 61}
    assert all(r.lossless for r in rows.values())
    assert rows[60].n_tokens == 0 and 0 < rows[61].n_tokens < 800


def test_empty_corpus(spark, documents, tmp_path):
    documents([]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
