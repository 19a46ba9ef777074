from collections import Counter
from threading import Event, Thread

from pyspark.sql.functions import lit

import corpus_pipeline
from reelmill.llm.queries import read_corpus_table
from reelmill.runtime.scratch import materialize
from tests.llm.support import TextGenerator, with_conflicting_columns, write_corpus
from tests.support import as_multiset

FOOTER = "All rights reserved."


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # Synthetic documents: every fifth is garbled. 200 and 201 are exact and near duplicates of the first good one.
    generator = TextGenerator(1)
    texts = {
        doc_id: generator.prose(9) if doc_id % 5 else generator.junk()
        for doc_id in range(150)
    }
    texts |= {200: texts[1], 201: " ".join(generator.edited(texts[1].split(), 3))}
    documents = [
        {
            "doc_id": doc_id,
            "text": f"{text}\n{FOOTER}",
            "source": "ab"[doc_id % 2],
            "n_chars": -1,
        }
        for doc_id, text in texts.items()
    ]
    documents += [
        documents[2],
        {"doc_id": 300},
        {"doc_id": 301, "text": ""},
        {"text": generator.prose(9)},
    ]
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id % 5 > 0)} for doc_id in range(100)
    ] + [{"doc_id": 101}, {}]
    corpus_dir = write_corpus(tmp_path, documents=documents, labels=labels + labels[:9])

    docs = with_conflicting_columns(read_corpus_table(spark, corpus_dir, "documents"))
    docs = docs.withColumns(
        dict.fromkeys(
            ["size", "copies", "copy", "target", "lines_removed"], lit("extra")
        )
    )
    input_dtypes, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, corpus_dir))
        stage_outputs.append([row for row in docs.collect() if row.doc_id in texts])
    high_quality, cleaned, deduplicated, mixed, packed = stage_outputs

    assert {row.doc_id for row in high_quality} == {
        doc_id for doc_id in texts if doc_id % 5 or doc_id == 200
    }
    assert len(cleaned) == len(high_quality)
    assert all(
        row.text == texts[row.doc_id] and row.n_chars == len(row.text)
        for row in cleaned
    )
    assert sorted(row.doc_id for row in deduplicated) == [
        doc_id for doc_id in range(150) if doc_id % 5
    ]
    source_counts = Counter(row.source for row in mixed)
    assert source_counts["b"] > 1.4 * source_counts["a"]
    assert Counter(row.doc_id for row in packed) == Counter(row.doc_id for row in mixed)


def test_output_is_unchanged_after_repeated_shuffle_file_loss(spark, data_dir):
    expected = as_multiset(corpus_pipeline.run(spark, data_dir))
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    finished = Event()

    def simulate_executor_loss():
        for _ in range(25):
            if not finished.wait(0.7):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    fault_injector = Thread(target=simulate_executor_loss)
    fault_injector.start()
    try:
        assert as_multiset(corpus_pipeline.run(spark, data_dir)) == expected
    finally:
        finished.set()
        fault_injector.join()


def test_empty_corpus_returns_no_batches(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
