import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_as_dict, rows
from tests.llm.helpers import (
    assert_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tillmark.llm.corpus import read_table
from tillmark.llm.jobs import quality_scores, with_quality_scores
from tillmark.llm.quality import TrainingConfig, score_quality, train_quality_model
from tillmark.operators.frames import create_local_df


def make_labels_df(spark, pairs):
    return create_local_df(spark, pairs, "doc_id long, label int")


def good_or_junk(seed, count=40):
    # Even seeds produce synthetic low-quality text: the same kind of prose, uppercased with exclamation marks.
    return (
        generate_text(seed, count)
        if seed % 2
        else generate_text(seed, count).upper().replace(" ", "!!! ")
    )


def test_classifies_holdout_documents_accurately_without_label_leakage(spark, sample):
    labels_df = read_table(spark, sample, "labels")
    true_labels = collect_as_dict(labels_df, "doc_id", "quality")
    scored_rows = rows(quality_scores(spark, sample))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, _, _ in scored_rows
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, _, score, predicted in scored_rows
    )
    holdout = {
        doc_id: predicted
        for doc_id, held_out, _, predicted in scored_rows
        if held_out and doc_id in true_labels
    }
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for doc_id, predicted in holdout.items()
                    if true_labels[doc_id] == label
                ]
            )
            > 0.85
        )

    flipped_labels_df = labels_df.withColumn(
        "quality", F.abs(F.col("quality") - F.col("doc_id").isin(*holdout).cast("int"))
    )
    rescored_df = with_quality_scores(
        read_table(spark, sample, "documents").repartition(3), flipped_labels_df
    )
    assert collect_as_dict(rescored_df, "doc_id", "score") == pytest.approx(
        {doc_id: score for doc_id, _, score, _ in scored_rows}
    )


def test_shard_averaging_trains_on_bounded_sample_with_edge_case_rows(spark):
    texts = [
        *map(good_or_junk, range(200)),
        None,
        "",
        good_or_junk(1, 100_000),
        "twice",
        "twice",
        good_or_junk(3),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [*range(204), 203, None]), "score"
    )
    edge_case_labels = [
        (None, 1),
        (5, None),
        (7, 9),
        (999, 0),
        (200, 0),
        (202, 1),
        (203, 1),
        (203, 0),
    ]
    labels_df = make_labels_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(100)] + edge_case_labels
    )
    result = score_quality(
        docs_df,
        train_quality_model(
            docs_df, labels_df, TrainingConfig(max_examples=90, shard_examples=30)
        ),
    )
    scored_rows = rows(result, "doc_id", "score", "predicted")
    assert [predicted for _, _, predicted in scored_rows[:201]] == [1, *[0, 1] * 100]
    null_row, empty_row, long_row, original_row, duplicate_row = scored_rows[201:]
    assert (
        null_row[1] == empty_row[1]
        and long_row[2] == 1
        and original_row == duplicate_row
    )
    assert_columns_preserved(result)


def test_untrained_model_scores_one_half_and_handles_empty_input(spark):
    model = train_quality_model(documents(spark, []), make_labels_df(spark, [(1, 1)]))
    assert rows(
        score_quality(documents(spark, ["text"]), model, threshold=0.5),
        "score",
        "predicted",
    ) == [(0.5, 1)]
    assert rows(score_quality(documents(spark, []), model), "score") == []
