import os

import corpus_pipeline
from tests.llm.samples import documents, texts


def test_steps_keep_good_documents_and_one_copy(spark, scratch_dir):
    prose = [t for t in texts(200, seed=9) if len(t.split()) > 40]
    rows = [(i, t.replace(" ", "!! ").upper() if i % 10 == 0 else t) for i, t in enumerate(prose)] + [(9000, prose[1]), (9001, None), (9001, None), (9002, "42")]
    documents(spark, rows).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(0, len(prose))], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    columns, left = docs.columns, []
    for name, step in corpus_pipeline.STAGES[:-1]:
        step(spark, docs, scratch_dir).write.parquet(os.path.join(scratch_dir, name))
        docs = spark.read.parquet(os.path.join(scratch_dir, name))
        assert docs.columns == columns
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert left[0] == {*range(len(prose)), 9000}
    good = {i for i in range(len(prose)) if i % 10}
    assert left[1] - {9000} <= good and len(left[1]) > 0.95 * len(good)
    assert {docs.where("doc_id = 1").count(), docs.where("doc_id = 9000").count()} == {0, 1} or prose.count(prose[1]) > 1
    placed = corpus_pipeline.run(spark, scratch_dir)
    assert {r.doc_id for r in placed.select("doc_id").collect()} == left[2]
    empty = docs.limit(0)
    for _, step in corpus_pipeline.STAGES:
        assert step(spark, empty, scratch_dir).count() == 0
