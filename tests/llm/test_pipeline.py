"""The corpus pipeline on a small table of made-up documents."""

from __future__ import annotations

import os

import pytest

from .rows import documents


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a SentencePiece model")
def test_pipeline_keeps_clean_documents(spark, tmp_path):
    import corpus_pipeline
    clean = [f"The {a} farmer of {b} grows {c} on field {k} near the river" for k, (a, b, c) in enumerate((a, b, c) for a in ("old", "young", "tall") for b in ("Kent", "Bath", "York") for c in ("oats", "rye", "hops"))]
    foul = [f"you vile nasty {w} go away {k}" for k, w in enumerate(["worm", "toad", "louse", "slug"] * 3)]
    texts = [*clean, *foul, clean[0], None, "", "write to ann@example.com or 10.0.0.1 about the barn"]
    docs = documents(spark, texts)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, 1, int(k > len(clean))) for k in range(1, len(clean) + len(foul) - 4)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    stages = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == documents(spark, []).columns, name
        docs = spark.createDataFrame(docs.collect(), documents(spark, []).schema)
        stages[name] = [(r.doc_id, r.text) for r in docs.collect()]
    kept = {k for k, _ in stages["toxicity"]}
    assert set(range(1, len(clean) + 1)) <= kept and not kept & set(range(len(clean) + 1, len(clean) + len(foul) + 1))
    assert kept - {k for k, _ in stages["near_duplicates"]} == {len(clean) + len(foul) + 1, len(texts) - 1}
    assert dict(stages["personal_data"])[len(texts)] == "write to <email> or <ip> about the barn"
    assert {k for k, _ in stages["source_mixing"]} <= {k for k, _ in stages["personal_data"]}
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens.count() >= 2 * len(clean) // 3 and tokens.where("not restored").isEmpty()
