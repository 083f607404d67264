"""The pipeline over a small table of made-up documents."""

import corpus_pipeline


def test_every_stage(spark, tmp_path, made_up_texts):
    rows = [(i, t, "en", "ab"[i % 2] if i % 5 else None, len(t or ""), "extra") for i, t in enumerate(made_up_texts)] + [(None, made_up_texts[1], None, "a", 0, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, stats string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    columns, count = docs.columns, len(rows)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == columns and docs.count() > 0, name
        if name != "source mixture":
            assert docs.count() <= count
            count = docs.count()
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} <= {r[0] for r in rows}
    full = {}
    for r in packed:
        full.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in full.values():
        ends = 0
        for offset, length in sorted(pieces):
            assert offset == ends
            ends += length
        assert ends <= 2048


def test_every_stage_on_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).count() == 0


def test_different_texts_under_one_id_stay(spark, made_up_texts):
    a, b, c = (made_up_texts[i] + " " + made_up_texts[i + 1] for i in (0, 10, 20))
    rows = [(1, a), (1, b), (1, a), (2, a), (2, c), (3, c), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(1, a), (1, b), (2, c), (0, a)])
