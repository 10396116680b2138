"""End-to-end tests for the corpus pipeline, running each stage on the previous stage's output."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df
from tillwatch.session import materialize
from tillwatch.sources.folder import table_path

# Fake credential, for testing only.
SECRET = "password=not-a-real-one"


def test_each_stage_applies_its_transformation(spark, sample_dir, sample_documents):
    words = " ".join(
        document["text"] for document in sample_documents if document["lang"] == "en"
    ).split()
    short_words = [
        word for word in words if word.isalpha() and word.islower() and len(word) < 4
    ]
    rng = random.Random(25)
    base_text, long_text = (
        " ".join(rng.choices(short_words, k=count)) for count in (500, 200_000)
    )
    injected = [
        (8000, f"{base_text} {SECRET}"),
        (8001, f"{base_text} {SECRET}".upper()),
        (8002, "1234 5678"),
        (8003, long_text),
    ]
    rows = [
        *(
            (row["doc_id"], row["text"], row["lang"], row["source"], row["n_chars"])
            for row in sample_documents
        ),
        *(
            (doc_id, text, None, None, None)
            for doc_id, text in [*injected, injected[0], *EDGE_CASE_DOCUMENTS]
        ),
    ]
    df = input_df = create_documents_df(
        spark, rows, ", lang string, source string, n_chars long"
    )
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_df.dtypes
        df = materialize(stage(spark, df, sample_dir), name)
        stage_outputs.append(df.collect())
    identified, deduplicated, redacted, mixed, packed = (
        [row.doc_id for row in output] for output in stage_outputs
    )

    assert (
        not {8002, 9001, 9002, 9003} & set(identified) and identified.count(8000) == 2
    )
    assert len(
        set(identified) & {document["doc_id"] for document in sample_documents}
    ) >= 0.995 * len(sample_documents)
    assert (
        deduplicated.count(8000) == 1
        and 8001 not in deduplicated
        and set(deduplicated) < set(identified)
    )
    assert sorted(redacted, key=str) == sorted(deduplicated, key=str)
    assert [row.text for row in stage_outputs[2] if row.doc_id == 8000] == [
        f"{base_text} [REDACTED]"
    ]
    assert set(mixed) < set(redacted) and len(mixed) > 0.6 * len(redacted)
    assert (
        set(packed) == set(mixed)
        and max(row.offset + row.length for row in stage_outputs[4]) == 2048
    )


@pytest.fixture
def empty_dir(spark, sample_dir, tmp_path):
    for table in ("documents", "labels"):
        spark.read.parquet(table_path(sample_dir, table)).limit(0).write.parquet(
            table_path(str(tmp_path), table)
        )
    return str(tmp_path)


def test_empty_corpus_returns_no_rows(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).collect() == []
