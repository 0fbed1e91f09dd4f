import hashlib

import corpus_pipeline
from clickmill.llm import corpus
from tests.builders import frame
from tests.llm.texts import TextGenerator, documents
from tests.support import collect_sorted_tuples


def write_corpus(spark, output_dir, rows, labels, benchmark_items):
    docs = documents(spark, rows).selectExpr(
        "*", "string(NULL) AS lang", "bigint(length(text)) AS n_chars"
    )
    docs.write.parquet(f"{output_dir}/documents.parquet")
    frame(spark, labels, "doc_id long, quality int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    frame(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


def test_applies_all_stages_and_preserves_clean_documents(spark, tmp_path, monkeypatch):
    # A bitmap this small gives false positives on clean documents, as a saturated one does on a huge corpus.
    monkeypatch.setattr(corpus, "_BITMAP_WORDS", 1)
    generator = TextGenerator()
    footer = "\n".join(generator.prose(30) for _ in range(3))
    benchmark_item = generator.prose(30)
    clean_docs = {
        doc_id: "\n".join(generator.prose(90) for _ in range(1 + doc_id % 4))
        for doc_id in range(60)
    }
    low_quality_docs = {
        doc_id: generator.choice(
            [None, "", "BUY!! NOW!! " * doc_id, "menu | " * doc_id]
        )
        for doc_id in range(100, 140)
    }
    injected_docs = {
        200: f"{generator.prose(150)}\n{footer}",
        201: f"{(unique_text := generator.prose(150))}\n{footer}",
        202: clean_docs[3],
        203: generator.edited(clean_docs[1], 1),
        204: f"{generator.prose(60)} {benchmark_item} {generator.prose(60)}",
        None: clean_docs[0],
    }
    rows = [
        *clean_docs.items(),
        *low_quality_docs.items(),
        *injected_docs.items(),
        (4, clean_docs[4]),
    ]
    labels = [
        (doc_id, int(doc_id in clean_docs)) for doc_id in clean_docs | low_quality_docs
    ]

    result = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows, labels, [(1, benchmark_item)])
    )
    expected = clean_docs | {200: injected_docs[200], 201: unique_text}
    assert collect_sorted_tuples(result["doc_id", "decoded_sha256"]) == [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in expected.items()
    ]


def test_keeps_only_first_occurrence_of_short_passages_shared_by_distinct_documents(
    spark, tmp_path
):
    generator = TextGenerator(2)
    passages = [
        generator.prose(60),
        f"{generator.prose(30)}\n{generator.prose(30)}",
        generator.prose(5),
    ]
    unique_texts = {doc_id: generator.prose(150) for doc_id in range(30)}
    high_quality_docs = {
        doc_id: f"{text}\n{passages[doc_id % len(passages)]}"
        for doc_id, text in unique_texts.items()
    }
    low_quality_docs = {doc_id: "BUY!! NOW!! " * doc_id for doc_id in range(100, 130)}
    labels = [
        (doc_id, int(doc_id in high_quality_docs))
        for doc_id in high_quality_docs | low_quality_docs
    ]

    result = corpus_pipeline.run(
        spark,
        write_corpus(
            spark, tmp_path, (high_quality_docs | low_quality_docs).items(), labels, []
        ),
    )
    expected = unique_texts | {
        doc_id: high_quality_docs[doc_id] for doc_id in range(len(passages))
    }
    assert collect_sorted_tuples(result["doc_id", "decoded_sha256"]) == [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in expected.items()
    ]


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], []))
    assert result.isEmpty() and result.columns == [
        "doc_id",
        "n_tokens",
        "ids",
        "decoded_sha256",
    ]
