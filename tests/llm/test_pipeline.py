"""The corpus pipeline on a small folder of invented documents."""

from __future__ import annotations

import random

import corpus_pipeline


def words(seed: int, syllables: str, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(syllables.split()) for _ in range(rng.randint(2, 4))) for _ in range(n))


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    own, other, passage = "ka lo mi ra", "schu gen ter ung", words(99, "ka lo mi ra", 40)
    rows = [(i, words(i, own if i % 2 else other, 120), "aa" if i % 2 else "bb") for i in range(20)]
    rows += [(20, rows[3][1], "aa"), rows[5], (21, passage, "aa"), (22, None, "aa"), (23, "12 34", None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(i, t, lang, "web", len(t or "")) for i, t, lang in rows], schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in packed) == list(range(20))
    docs.limit(0).write.mode("overwrite").parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
