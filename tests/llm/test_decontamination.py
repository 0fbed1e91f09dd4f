import numpy as np
import pyarrow as pa
import pytest

from clickmill.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    run_contamination,
)
from clickmill.llm.edit_index import EditIndex, EditTolerance, advance_walks
from clickmill.llm.words import word_hashes
from tests.builders import frame
from tests.llm.texts import EDGE_CASE_TEXTS, TextGenerator, documents
from tests.support import connect, collect_sorted_tuples

BENCHMARK_SCHEMA = "item_id long, text string, doc string"


def distance_to_closest_passage(item, text):
    costs = [0] * (len(text.split()) + 1)
    for i, item_word in enumerate(item.split(), 1):
        previous_costs, costs = costs, [i]
        for j, text_word in enumerate(text.split()):
            costs.append(
                min(
                    previous_costs[j] + (text_word != item_word),
                    previous_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return min(costs)


def search(items, texts, tolerance):
    matches = {}
    for columns in EditIndex(*word_hashes(pa.array(items)), tolerance).search(
        *word_hashes(pa.array(texts))
    ):
        for text_idx, item_idx, edits in zip(*columns):
            matches[text_idx, item_idx] = min(
                edits, matches.get((text_idx, item_idx), edits)
            )
    return matches


@pytest.mark.parametrize("recall", [0.95, 0.99])
def test_meets_target_recall_at_max_edit_distance(recall):
    generator = TextGenerator()
    items = [generator.prose(generator.randint(10, 70)) for _ in range(150)]
    edited_items = [
        generator.edited(item, len(item.split()) // 10) for item in items * 4
    ]
    texts = [
        f"{generator.prose(20)} {edited_item} {generator.prose(20)}"
        for edited_item in edited_items
    ]
    matches = search(items, texts, EditTolerance(recall=recall))
    assert sum(
        (text_idx, text_idx % len(items)) in matches
        for text_idx in range(len(edited_items))
    ) >= (recall - 0.02) * len(edited_items)


def test_matches_report_exact_edit_distance_within_tolerance():
    generator = TextGenerator(2)
    items = [generator.prose(generator.randint(3, 50)) for _ in range(60)]
    texts = [
        f"{generator.prose(5)} {generator.edited(item + ' x', edits)}"
        for edits in (0, 1, 2, 3)
        for item in items
    ]
    matches = search(items, texts, EditTolerance())
    assert all(matches[item_idx, item_idx] == 0 for item_idx in range(len(items)))
    for (text_idx, item_idx), edits in matches.items():
        assert (
            edits
            == distance_to_closest_passage(items[item_idx], texts[text_idx])
            <= len(items[item_idx].split()) // 10
        )


def replace_words(text, positions):
    return " ".join(
        "x" if position in positions else word
        for position, word in enumerate(text.split())
    )


def test_finds_long_items_with_ten_percent_edits_and_reports_exact_distance():
    generator = TextGenerator(5)
    items = [generator.prose(length) for length in (80, 81, 90, 161, 300, 700)]
    edited_items = [
        generator.edited(item, len(item.split()) // 10) for item in items * 10
    ]
    texts = [
        f"{generator.prose(generator.randrange(200))} {edited_item} {generator.prose(20)}"
        for edited_item in edited_items
    ]
    matches = search(items, texts, EditTolerance())
    assert len(matches) >= 0.93 * len(texts)
    for (text_idx, item_idx), edits in matches.items():
        assert (
            edits
            == distance_to_closest_passage(items[item_idx], texts[text_idx])
            <= len(items[item_idx].split()) // 10
        )


def test_tolerance_applies_to_entire_long_item_regardless_of_edit_positions(spark):
    generator = TextGenerator(6)
    item = generator.prose(300)
    edit_positions = [
        range(15, 285, 30),
        range(5, 300, 10),
        range(30),
        range(270, 300),
        range(100, 131),
        range(150, 300),
    ]
    texts = [
        f"{generator.prose(900)} {replace_words(item, positions)} {generator.prose(900)}"
        for positions in edit_positions
    ]
    report = find_contamination(
        documents(spark, enumerate(texts)), frame(spark, [(1, item)], BENCHMARK_SCHEMA)
    )
    assert collect_sorted_tuples(report["doc_id", "fewest_edits"]) == list(
        enumerate([9, 30, 30, 30, None, None])
    )


def test_scan_finds_every_window_whose_embedding_matches_on_sampled_coordinates():
    generator = TextGenerator(3)
    item = generator.prose(30)
    item_words, offsets = word_hashes(pa.array([item]))
    ((_, length_class),) = EditIndex(item_words, offsets, EditTolerance()).classes
    match_count = 0
    for table in length_class.tables:

        def sample_embedding(window):
            return [
                window.take(
                    advance_walks(window, np.array([0]), table.coins[:coordinate]),
                    mode="clip",
                )
                for coordinate in table.coordinates
            ]

        for _ in range(30):
            window, _ = word_hashes(pa.array([generator.edited(item, 3)]))
            if sample_embedding(window) == sample_embedding(item_words):
                match_count += 1
                assert any(len(items) for items, _ in table.collisions(window))
    assert match_count > 20


def test_handles_edge_case_rows_with_multi_block_benchmark(spark):
    generator = TextGenerator(4)
    first_item = generator.prose(40)
    second_item = generator.prose(12)
    midpoint = first_item.index(" ", len(first_item) // 2)
    benchmark = frame(
        spark,
        [
            (1, first_item),
            (1, first_item),
            (2, second_item),
            (None, second_item),
            (3, None),
            (4, "?!"),
        ],
        BENCHMARK_SCHEMA,
    )
    contaminated_rows = [
        (None, first_item),
        (20, first_item.upper().replace(" ", ",\n")),
        *[(21, f"{first_item} {second_item}")] * 2,
    ]
    contaminated_rows.append((22, f"{generator.prose(200_000)} {first_item}"))
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "clean text under a used id"),
        (30, first_item[:midpoint]),
        (31, first_item[midpoint:]),
    ]
    docs = (
        documents(spark, contaminated_rows + clean_rows)
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )

    report = find_contamination(docs, benchmark, block_bytes=600)
    assert report.count() == len(contaminated_rows + clean_rows)
    assert collect_sorted_tuples(
        report.filter("contaminated")["doc_id", "item_ids", "fewest_edits"]
    ) == [
        (doc_id, [None, 1, 2] if doc_id == 21 else [1], 0)
        for doc_id, _ in contaminated_rows
    ]
    assert collect_sorted_tuples(
        drop_contaminated(docs, benchmark)
    ) == collect_sorted_tuples(documents(spark, clean_rows))
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(
        contaminated_rows + clean_rows
    )
    assert find_contamination(docs.limit(0), benchmark).isEmpty()


def test_query_finds_all_verbatim_matches_in_sample_data(spark, sample_dir):
    verbatim_matches = connect(sample_dir).sql(
        "SELECT doc_id, item_id FROM documents JOIN benchmark ON contains(documents.text, benchmark.text)"
    )
    matches = set(
        collect_sorted_tuples(
            run_contamination(spark, sample_dir).selectExpr(
                "doc_id", "explode(item_ids)"
            )
        )
    )
    assert matches >= set(verbatim_matches.fetchall()) and 0 < len(
        matches
    ) <= 1.1 * len(verbatim_matches)
