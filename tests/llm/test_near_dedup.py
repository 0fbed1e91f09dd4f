import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from clickmill.llm import near_dedup
from clickmill.llm.shingle_vectors import SimilarityConfig
from clickmill.llm.weighted_minhash import consistent_samples
from tests.llm.texts import EDGE_CASE_TEXTS, TextGenerator, documents, sort_nulls_first
from tests.support import collect_sorted_tuples


def brute_force_clusters(rows):
    """Return each row's ID and the minimum ID in its connected component, linking at weighted Jaccard >= 0.8."""
    shingles = {}
    for text in {text or "" for _, text in rows}:
        words = re.findall(r"[^\W_]+", text.lower())
        shingles[text] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        )
    doc_freqs = Counter(shingle for counts in shingles.values() for shingle in counts)
    n_docs = len(shingles)

    def total_weight(counts):
        return sum(
            count * (1 + math.log(n_docs / doc_freqs[shingle], n_docs))
            for shingle, count in counts.items()
        )

    cluster_by_text = {text: {text} for text in shingles}
    for left, right in combinations(sorted(shingles, key=len), 2):
        intersection_weight = total_weight(shingles[left] & shingles[right])
        if intersection_weight and intersection_weight >= 0.8 * total_weight(
            shingles[left] | shingles[right]
        ):
            cluster_by_text |= dict.fromkeys(
                merged := cluster_by_text[left] | cluster_by_text[right], merged
            )

    def min_doc_id(members):
        return min(
            (
                doc_id
                for doc_id, text in rows
                if doc_id is not None and (text or "") in members
            ),
            default=None,
        )

    return sort_nulls_first(
        (doc_id, min_doc_id(cluster_by_text[text or ""])) for doc_id, text in rows
    )


@pytest.mark.parametrize("spread", [0.1, 0.5, 2.0])
def test_minhash_match_rate_approximates_weighted_jaccard_similarity(spread):
    rng, errors = np.random.default_rng(1), []
    for size in (3, 40, 1500) * 20:
        shingles = rng.integers(2**63, size=size, dtype=np.uint64)
        weights_a, weights_b = np.exp(
            rng.normal(size=size) + spread * rng.normal(size=(2, size))
        ).astype(np.float32)
        match_rate = np.mean(
            consistent_samples(shingles, weights_a, 144)
            == consistent_samples(shingles, weights_b, 144)
        )
        errors.append(
            match_rate
            - np.minimum(weights_a, weights_b).sum()
            / np.maximum(weights_a, weights_b).sum()
        )
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.055


def test_edge_cases_transitive_chains_and_large_cluster_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "TILE_TEXTS", 8)
    generator = TextGenerator()
    base_text = generator.prose(150)
    long_text = generator.prose(50_000)
    chain = [generator.prose(120)]
    for _ in range(25):
        chain.append(generator.edited(chain[-1], 2))
    texts = [
        *EDGE_CASE_TEXTS,
        "?!",
        "?!",
        "!?",
        "Two words",
        "two, WORDS!",
        "words two",
    ]
    texts += [long_text, generator.edited(long_text, 100), *chain]
    texts += [generator.edited(base_text, 1 + i % 4) for i in range(90)] + [
        base_text
    ] * 150
    generator.shuffle(texts)
    rows = [
        *enumerate(texts),
        (None, base_text),
        (None, generator.prose(9)),
        (0, generator.prose(30)),
    ]
    rows += [(-1, generator.prose(30))] * 2

    clusters_df = near_dedup.cluster_near_duplicates(documents(spark, rows))
    assert collect_sorted_tuples(
        clusters_df["doc_id", "class_id"]
    ) == brute_force_clusters(rows)


def test_tiled_comparison_finds_edges_missed_by_pivots(spark, monkeypatch):
    """With one sample per LSH band, nearly all texts share buckets, but only neighbours in a chain are similar."""
    monkeypatch.setattr(near_dedup, "TILE_TEXTS", 5)
    generator = TextGenerator(2)
    prefix = generator.prose(300)
    words = [f"w{i}" for i in range(2000)]
    rows = [
        (start, f"{prefix} {' '.join(words[start : start + 100])}")
        for start in range(0, 900, 20)
        if start != 400
    ]
    clusters_df = near_dedup.cluster_near_duplicates(
        documents(spark, rows), SimilarityConfig(bands=6, rows=1)
    )
    assert collect_sorted_tuples(
        clusters_df["doc_id", "class_id"]
    ) == brute_force_clusters(rows)
    assert collect_sorted_tuples(
        clusters_df.filter("NOT is_duplicate")["doc_id", "class_size"]
    ) == [(0, 20), (420, 24)]


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = TextGenerator().prose(200)
    rows = [
        (2, text),
        (2, text),
        (3, text + " more"),
        (None, text),
        (4, None),
        (5, ""),
        (6, "alone"),
    ]
    deduped_df = near_dedup.drop_near_duplicates(documents(spark, rows))
    assert collect_sorted_tuples(deduped_df) == collect_sorted_tuples(
        documents(spark, [(2, text), (4, None), (6, "alone")])
    )
