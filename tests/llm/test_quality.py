import zlib
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickmill.llm import quality
from clickmill.llm.corpus import read_table
from tests.builders import frame
from tests.llm.texts import EDGE_CASE_TEXTS, TextGenerator, documents
from tests.support import connect, rows_of, collect_sorted_tuples


@pytest.fixture(scope="module")
def graded():
    """Return ``(doc_id, text)`` rows whose fraction of uppercase words increases with the ID."""
    generator = TextGenerator()
    return [
        (
            doc_id,
            f"{generator.prose(2 * doc_id).upper()} {generator.prose(200 - 2 * doc_id)}",
        )
        for doc_id in range(100)
    ]


def test_classifies_held_out_documents_and_keeps_clean_ones(spark, large_sample_dir):
    labels = dict(
        connect(large_sample_dir).sql("SELECT doc_id, quality FROM labels").fetchall()
    )
    rows = rows_of(quality.run_quality_scores(spark, large_sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    eval_pairs = [
        (labels[row["doc_id"]], row["predicted"])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert mean(predicted for label, predicted in eval_pairs if label) > 0.99
    assert mean(predicted for label, predicted in eval_pairs if not label) < 0.05


def test_scores_ignore_held_out_labels_and_extra_columns(spark, sample_dir, tmp_path):
    flipped_label = F.when(quality.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    read_table(spark, sample_dir, "labels").withColumn(
        "quality", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    docs = read_table(spark, sample_dir, "documents").select("doc_id", "text")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    actual, expected = (
        collect_sorted_tuples(quality.run_quality_scores(spark, data_dir))
        for data_dir in (str(tmp_path), sample_dir)
    )
    assert actual == expected


def test_preference_model_ranks_unseen_documents_and_quantile_sets_rejection_rate(
    spark, graded
):
    pairs = [
        (winner, loser)
        for winner in range(0, 100, 2)
        for loser in range(winner + 2, 100, 2)
    ]
    preferences = frame(
        spark, [*pairs, (None, 1), (1, 1000), (2, 2)], "winner long, loser long"
    )
    docs = documents(spark, graded)
    model = quality.fit_preferences(docs, preferences, quantile=0.25)
    _, scores, predicted = zip(
        *sorted(collect_sorted_tuples(quality.score_documents(docs, model)))
    )
    assert sum(predicted) == 75
    assert np.corrcoef(np.argsort(scores[1::2]), range(50))[0, 1] < -0.98

    filtered_df = quality.filter_by_quality(docs, model)
    assert (filtered_df.columns, filtered_df.count()) == (docs.columns, 75)


def test_scores_depend_only_on_text_with_edge_case_rows_and_labels(spark, graded):
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (None, graded[0][1]),
        graded[0],
        (200, TextGenerator().prose(200_000)),
    ]
    labels = [
        *((doc_id, int(doc_id < 50)) for doc_id in range(102)),
        (None, 1),
        (3, None),
        (3, 0),
        (999, 1),
    ]
    docs = documents(spark, graded + edge_cases)
    model = quality.fit_labels(
        docs, frame(spark, labels, "doc_id long, quality int"), max_labels=90
    )
    rows = collect_sorted_tuples(quality.score_documents(docs, model))
    scores = {doc_id: score for doc_id, score, _ in rows}
    assert len(rows) == len(graded + edge_cases) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (
        scores[None] == scores[0] > quality.QUALITY_THRESHOLD > scores[99]
        and scores[100] == scores[101]
    )


@pytest.mark.parametrize(
    ("rows", "grades"), [([], []), ([(1, "a"), (2, None)], [(1, 0)])]
)
def test_all_documents_pass_with_insufficient_training_data(spark, rows, grades):
    docs = documents(spark, rows)
    model = quality.fit_labels(docs, frame(spark, grades, "doc_id long, quality int"))
    assert quality.filter_by_quality(docs, model).count() == len(rows)
