"""The corpus pipeline on a small folder of its own."""

from __future__ import annotations

import corpus_pipeline


def _folder(spark, documents, tmp_path, rows=None) -> str:
    docs = documents.withColumnRenamed("spans", "n_chars")
    words = " ".join(f"word{i}" for i in range(40))
    extra = spark.createDataFrame([
        (900, f"A quiet text of its own about {words} and the key AKIA{'Q7' * 8} in it.", "en", "s", 1),
        (901, f"Another start. {words} Another end of this text, which goes on for a while.", "en", "s", 1),
        (None, None, None, None, None)], docs.schema)
    table = docs.unionByName(extra) if rows is None else docs.limit(rows)
    table.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, words), (None, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_every_stage_works_on_what_the_one_before_kept(spark, documents, tmp_path):
    folder = _folder(spark, documents, tmp_path)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, [docs.count()]
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == columns, name
        kept.append(docs.count())
    assert kept[0] > kept[1] > kept[2] >= kept[3] == kept[4] > 0  # null text, near copies, mostly leaked texts
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert all("word7 word8" not in t for t in texts.values())
    assert all("AKIAQ7" not in t for t in texts.values())
    placed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in placed.select("doc_id").distinct().collect()} == set(texts)


def test_no_documents_give_no_sequences(spark, documents, tmp_path):
    assert corpus_pipeline.run(spark, _folder(spark, documents, tmp_path, rows=0)).count() == 0
