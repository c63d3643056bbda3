from random import Random

import corpus_pipeline
from lakesteward.sources.dataset import Dataset
from lakesteward.sources.scratch import materialize
from tests.llm import corpora
from tests.llm.corpora import documents, prose
from tests.support import sample_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark):
    dataset = Dataset(spark, sample_dir("sf0.01"))
    rng = Random(0)
    labelled = dataset.table("documents").join(dataset.table("labels"), "doc_id")
    toxic = (
        labelled.filter("toxic = 1 AND text LIKE '%idiot%'")
        .orderBy("doc_id")
        .first()
        .text
    )
    original = prose(rng, 200)
    unique_text = prose(rng, 200)
    long_text = prose(rng, 30_000)
    texts = [
        original,
        toxic,
        original.replace(" ", "\n"),
        f"{unique_text}#{original[:400]}",
    ]
    texts += [None, "", long_text]
    rows = [(i, text, None, "web", len(text or "")) for i, text in enumerate(texts)]
    rows += [rows[0], (None, "no id", "en", None, None)]
    docs = corpora.with_conflicting_columns(documents(spark, rows, SCHEMA))
    docs = docs.selectExpr(
        "*", *(f"'mine' AS {name}" for name in ("score", "spans", "copies"))
    )

    schema, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, dataset.folder))
        stage_outputs.append(docs.orderBy("doc_id").collect())
        assert docs.dtypes == schema
        assert corpora.preserves_conflicting_columns(stage_outputs[-1])
    filtered, deduplicated, trimmed, mixed = stage_outputs
    assert [row.doc_id for row in filtered] == [None, 0, 0, 2, 3, 4, 5, 6]
    assert [row.doc_id for row in deduplicated] == [None, 0, 3, 4, 6]
    assert [row.text for row in trimmed] == [
        "no id",
        original,
        f"{unique_text}#",
        None,
        long_text,
    ]
    assert trimmed[2].n_chars == len(unique_text) + 1
    assert [row.text for row in mixed if row.source is None] == ["no id"] * 2

    chunks = corpus_pipeline.STAGES[-1][1](spark, docs, dataset.folder).filter(
        "start = 0"
    )
    assert [row.doc_id for row in chunks.orderBy("doc_id").collect()] == [
        r.doc_id for r in mixed
    ]


def test_empty_tables(spark, tmp_path):
    documents(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    labels = documents(spark, [], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
