from collections import Counter
from statistics import mean

from clickmill.llm.fingerprints import (
    SLOT_DIGITS,
    OrderMinHash,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.builders import frame
from tests.llm.texts import EDGE_CASE_TEXTS, TextGenerator, documents, sort_nulls_first
from tests.support import collect_sorted_tuples

METHOD = OrderMinHash()


def compare_slots(left, right, hasher=METHOD):
    left, right = hasher.of_text(left), hasher.of_text(right)
    return [
        left[offset : offset + SLOT_DIGITS] == right[offset : offset + SLOT_DIGITS]
        for offset in range(0, len(left), SLOT_DIGITS)
    ]


def test_slots_match_iff_ordered_min_hash_kmer_tuples_match():
    hasher = OrderMinHash(k=4, tuple_size=3)
    generator = TextGenerator()
    kmer_hashes = {}

    def iter_min_hash_tuples(text):
        padded = f"___{text}___"
        kmer_counts = Counter()
        numbered_kmers = []
        for offset, kmer_hash in enumerate(hasher.numbered_kmers(text).tolist()):
            kmer_counts[kmer := padded[offset : offset + 4]] += 1
            numbered_kmers.append((kmer, kmer_counts[kmer]))
            assert kmer_hashes.setdefault(numbered_kmers[-1], kmer_hash) == kmer_hash
        for (multiplier,) in hasher.multipliers.tolist():
            min_hash_kmers = sorted(
                numbered_kmers, key=lambda kmer: kmer_hashes[kmer] * multiplier % 2**32
            )[:3]
            yield [kmer for kmer in numbered_kmers if kmer in min_hash_kmers]

    for _ in range(5):
        text = generator.prose(30)
        edited_text = generator.edited(text[40:] + text[:40], 1)
        assert compare_slots(text, edited_text, hasher) == [
            a == b
            for a, b in zip(
                iter_min_hash_tuples(text), iter_min_hash_tuples(edited_text)
            )
        ]
    assert len(set(kmer_hashes.values())) == len(kmer_hashes)


def test_similarity_decreases_with_edit_count():
    generator = TextGenerator()
    texts = [generator.prose(300) for _ in range(10)]
    similarities = [
        mean(mean(compare_slots(text, generator.edited(text, edits))) for text in texts)
        for edits in (0, 5, 30, 150)
    ]
    unrelated_similarity = mean(
        mean(compare_slots(*pair)) for pair in zip(texts, texts[1:])
    )
    assert (
        1
        == similarities[0]
        > similarities[1]
        > similarities[2]
        > similarities[3]
        > 0.1
        > unrelated_similarity
    )


def test_similarity_is_sensitive_to_kmer_order_and_repetition():
    first, second = (TextGenerator(seed).prose(500) for seed in (1, 2))
    assert mean(compare_slots(first + second, second + first)) < 0.7
    assert mean(compare_slots(first, first * 3)) < 0.3


def test_fingerprints_full_text_of_edge_case_rows(spark):
    long_text = TextGenerator().prose(100_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (3, "b"),
        (3, "b"),
        (20, long_text),
    ]
    assert collect_sorted_tuples(
        fingerprint_documents(documents(spark, rows))
    ) == sort_nulls_first((doc_id, METHOD.of_text(text or "")) for doc_id, text in rows)
    assert METHOD.of_text(long_text) != METHOD.of_text(
        long_text[: -len(long_text) // 10]
    )
    assert fingerprint_documents(documents(spark, [])).isEmpty()


def test_similarity_is_fraction_of_matching_slots(spark):
    pairs = [
        (1, "aaaabbbb", "aaaabbbb"),
        (2, "aaaabbbb", "aaaabbbc"),
        (3, "aaaabbbb", "bbbbaaaa"),
        (4, "aaaa", None),
    ]
    similarities = frame(spark, pairs, "id int, a string, b string").select(
        "id", fingerprint_similarity("a", "b")
    )
    assert collect_sorted_tuples(similarities) == [
        (1, 1.0),
        (2, 0.5),
        (3, 0.0),
        (4, None),
    ]
