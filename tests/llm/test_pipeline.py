"""The stages over a folder of small made-up tables."""

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_clean_documents_and_pack_them(spark, tmp_path):
    rng = random.Random(9)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    item = text(30)
    good = [text(120) for _ in range(120)]
    texts = [*good, good[5], good[6] + " end", text(50) + " " + item, *["$$ !! $$ !! " * 60 + text(5) for _ in range(60)]]
    rows = [(i, t, "en", "made up", len(t)) for i, t in enumerate(texts)]
    tables = {"documents": (rows, COLUMNS), "benchmark": ([(1, item)], "item_id long, text string"),
              "labels": ([(i, int(i < 123), 0) for i in range(len(texts))], "doc_id long, quality int, toxic int")}
    for name, (values, schema) in tables.items():
        spark.createDataFrame(values, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert [f.name for f in docs.schema] == [c.split()[0] for c in COLUMNS.split(", ")]
        kept.append({r.doc_id for r in docs.collect()})
    assert kept == [set(range(123)), set(range(120)) | {122}, set(range(120))]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(range(120))


def test_documents_that_share_an_id_are_judged_by_their_own_text(spark):
    rng = random.Random(2)
    a, b, c = (" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(40)) for _ in range(3))
    rows = [(1, a), (2, a), (2, b), (3, b + " more"), (3, c), (3, c), (4, None), (4, ""), (None, a)]
    docs = spark.createDataFrame([(i, t, "en", None, 1) for i, t in rows], COLUMNS)
    kept = corpus_pipeline.distinct_documents(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(1, a), (2, b), (3, c), (4, None), (4, ""), (None, a)], key=str)
