"""The whole corpus pipeline on a small table with nulls, copies and clashing columns (all texts are made up for the tests)."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F


def test_pipeline_keeps_one_of_each_group_and_packs_it(spark, documents, tmp_path):
    draw = random.Random(2)
    prose = lambda n: " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 9))) for _ in range(n)) + "."
    texts = [prose(draw.randint(60, 300)) for _ in range(60)]
    rows = [(i, t, "ab"[i % 2]) for i, t in enumerate(texts)]
    rows += [(100 + i, t, "c") for i, t in enumerate(texts[:20])] + [(200, None, "a"), (201, "", None), (7, texts[7], "b")]
    docs = documents(rows).withColumns({"id": F.lit("x"), "class": F.lit(1), "spans": F.lit("y"), "batch": F.lit(None).cast("int")})
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in packed}
    assert len(kept) > 40 and kept <= set(range(60)) | set(range(100, 120))
    assert not any(i in kept and 100 + i in kept for i in range(20))
    assert all(0 < r.n_tokens <= r.bucket for r in packed)
