"""The whole pipeline on documents made up for the test, with nonsense words as insults."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    noise = random.Random(3)
    words = [a + b + c for a in ("ba", "do", "ki", "lu") for b in ("ra", "ne", "mi", "so") for c in ("t", "n", "s")]

    def text() -> str:
        return " ".join(noise.choices(words, k=60))

    clean = [text() for _ in range(300)]
    toxic = [f"{text()} you zabu zoku" for _ in range(60)]
    passage = " ".join(f"item{i}" for i in range(12))
    others = [clean[0], f"{text()} {passage}", f"{text()} mail ann@example.org", "", None]
    rows = list(enumerate(clean + toxic + others))
    copy, leak, mail = (len(clean) + len(toxic) + i for i in range(3))

    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(300 <= i < 360)) for i in range(360) if i % 6]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    got = {row.doc_id: row for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # NULL and empty texts are copies of each other, so one of them stays.
    assert set(got) == {*range(300), mail, mail + 1}
    assert copy not in got and leak not in got
    assert "ann@example.org" not in got[mail].text and got[mail].n_chars == len(got[mail].text)
    assert got[1].text == clean[1] and got[1].n_tokens == len(got[1].token_ids) > 0
