import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import collect_as_dict, rows
from tests.llm.helpers import (
    assert_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tillmark.llm.corpus import read_table
from tillmark.operators.frames import create_local_df
from tillmark.storage.workspace import materialize

FOOTER = "Subscribe to our letter for more of the same"
PASSAGE = generate_text(500, 90)

# All data is synthetic. Low-quality text is uppercased with exclamation marks; each duplicate targets one stage.
CLEAN_DOCS = {doc_id: generate_text(doc_id, 200) for doc_id in range(30)} | {
    30: generate_text(30, 50_000)
}
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 200).upper().replace(" ", "!!! ")
    for doc_id in range(40, 70)
} | {70: None, 71: ""}
DUPLICATE_DOCS = {
    100: CLEAN_DOCS[0],
    101: f"{generate_text(101, 200)}\n{FOOTER}",
    102: f"{generate_text(102, 200)}\n{FOOTER}!",
    103: f"{CLEAN_DOCS[1]} {generate_text(103, 5)}",
    104: f"{generate_text(104, 200)}({PASSAGE}",
    105: f"{generate_text(105, 200)}[{PASSAGE}",
}


def write_source(spark, folder, docs, labels):
    docs.withColumns(
        {"lang": F.lit(None).cast("string"), "n_chars": F.length("text").cast("long")}
    ).write.parquet(f"{folder}/documents.parquet")
    create_local_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


@pytest.fixture
def source(spark, tmp_path):
    ids, texts = zip(
        *(CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS).items(),
        (2, CLEAN_DOCS[2]),
        (None, CLEAN_DOCS[3]),
    )
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
    ] + [(None, 1), (100, None)]
    return write_source(
        spark,
        tmp_path,
        with_conflicting_columns(documents(spark, texts, ids), "score"),
        labels,
    )


def test_each_stage_removes_targeted_content_and_preserves_clean_documents(
    spark, source
):
    docs = original_docs = read_table(spark, source, "documents")
    expected = CLEAN_DOCS | DUPLICATE_DOCS | {None: CLEAN_DOCS[3]}
    without_passage = {
        doc_id: DUPLICATE_DOCS[doc_id].removesuffix(PASSAGE) for doc_id in (104, 105)
    }
    expected_changes = [
        {},
        {100: None, 102: generate_text(102, 200)},
        {103: None},
        without_passage,
    ]
    for (name, stage), stage_changes in zip(corpus_pipeline.STAGES, expected_changes):
        docs = materialize(stage(spark, docs, source))
        expected = {
            doc_id: text for doc_id, text in (expected | stage_changes).items() if text
        }
        assert collect_as_dict(docs, "doc_id", "text") == expected, name
        assert docs.dtypes == original_docs.dtypes
    assert collect_as_dict(docs, "doc_id", "n_chars") == {
        doc_id: len(text) for doc_id, text in expected.items()
    }
    assert rows(docs, "score") == [("mine",)] * len(expected)
    assert_columns_preserved(docs)

    packed = corpus_pipeline.pack_into_batches(spark, docs, source)
    assert {
        doc_id for (doc_id,) in rows(packed.where("batch_id IS NOT NULL"), "doc_id")
    } == set(expected)


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert (
        rows(
            corpus_pipeline.run(
                spark, write_source(spark, tmp_path, documents(spark, []), [])
            ),
            "batch_id",
        )
        == []
    )
