"""Tests for suffix sorting, anchor selection and substring deduplication against brute-force references."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.comparing import assert_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text
from tillwatch.llm import anchors, queries, substring_dedup
from tillwatch.llm.arrays import lengths_to_offsets
from tillwatch.llm.substring_dedup import remove_repeated_substrings
from tillwatch.llm.suffix_sort import COVER, PERIOD, SuffixSorter
from tillwatch.sources.folder import table_path


def reference_substring_dedup(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[pos : pos + window]
        for text in texts
        for pos in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        duplicate_mask = bytearray(len(text))
        for pos in range(len(text) - window + 1):
            if counts[text[pos : pos + window]] > 1:
                duplicate_mask[pos : pos + window] = b"\1" * window
        kept_bytes = bytes(
            byte
            for byte, is_duplicate in zip(text, duplicate_mask, strict=True)
            if not is_duplicate
        )
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"\1+", duplicate_mask)
        ], kept_bytes


def assert_dedup_matches_reference(spark, rows, window, **options):
    result_rows = remove_repeated_substrings(
        create_documents_df(spark, rows), window, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in result_rows
    ]
    assert_rows(actual, reference_substring_dedup(rows, window))


def test_sample_offsets_form_a_difference_cover():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize("bucket_size", [1, 50, 10_000])
@pytest.mark.parametrize(
    "text",
    [
        b"",
        b"a",
        b"\0" * 300,
        b"ab" * 400,
        b"\xff\0" * 99 + b"\0" * 99,
        random.Random(6).randbytes(333) * 4 + b"!",
    ],
    ids=["empty", "one byte", "zeros", "periodic", "extreme bytes", "long repeats"],
)
def test_sorted_buckets_concatenate_to_suffix_array(text, bucket_size):
    buckets = list(SuffixSorter(text).sorted_buckets(np.arange(len(text)), bucket_size))
    assert max(map(len, buckets)) <= bucket_size
    assert np.concatenate(buckets).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@pytest.mark.parametrize("avoid_common", [False, True])
@pytest.mark.parametrize("anchor_length", [8, 13, 20])
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(
    monkeypatch, anchor_length, avoid_common
):
    monkeypatch.setattr(anchors, "_WINDOWS_AT_ONCE", 37)
    passage = random.Random(7).randbytes(90)
    texts = [
        b"",
        passage,
        b"short",
        passage[30:] + b"abc" * 30,
        passage[:20],
        b"",
        passage[:19],
    ]
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = lengths_to_offsets(list(map(len, texts)))
    runs = anchors.AnchorSelector(
        20, anchor_length, data if avoid_common else data[:0]
    ).runs(data, offsets)

    window_positions, anchor_by_content = [], {}
    for row, start, num_windows, anchor, recurs in zip(*runs, strict=True):
        contents = [
            texts[row][pos : pos + 20] for pos in range(start, start + num_windows)
        ]
        assert all(
            anchor_by_content.setdefault(content, anchor) == anchor
            for content in contents
        )
        assert recurs or len(set(contents)) == num_windows
        window_positions += [(row, pos) for pos in range(start, start + num_windows)]
    assert window_positions == [
        (row, pos) for row, text in enumerate(texts) for pos in range(len(text) - 19)
    ]


def test_periodic_texts_of_varying_length_produce_few_distinct_runs():
    texts = [(b"ho ho hum. " * 400)[: 1000 + 7 * n] for n in range(400)]
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = lengths_to_offsets(list(map(len, texts)))
    runs = anchors.AnchorSelector(200, 64, data).runs(data, offsets)
    snippets = {
        texts[row][start : start + num_windows + 199]
        for row, start, num_windows, *_ in zip(*runs, strict=True)
    }
    assert sum(map(len, snippets)) < len(data) / 10


def test_dedup_handles_boundary_conditions_and_long_documents(spark):
    rng = random.Random(8)
    full_repeat, short_repeat, split_repeat, intra_doc_repeat, utf8_repeat = (
        rng.randbytes(100).hex() for _ in range(5)
    )
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, f"<{full_repeat}> <{short_repeat[:199]}>"),
        (2, f"[{full_repeat}] [{short_repeat[:199]}] {split_repeat[:100]}"),
        (3, f"{split_repeat[100:]} spans two documents"),
        (4, f"{split_repeat} {intra_doc_repeat}, and again: {intra_doc_repeat}"),
        (5, "a" * 200),
        (6, "b" * 201),
        (7, f"é{utf8_repeat}é"),
        (None, f"©{utf8_repeat}è"),
        *[(8, generate_text(rng, 50))] * 2,
        (9, f"{generate_text(rng, 30_000)} {full_repeat} {'ha ' * 50_000}"),
    ]
    assert_dedup_matches_reference(spark, rows, 200)


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize(
    "sampled", [0, 100], ids=["split into finer buckets", "avoided as an anchor"]
)
def test_dedup_handles_boilerplate_shared_across_documents(spark, monkeypatch, sampled):
    monkeypatch.setattr(substring_dedup, "_SAMPLED_EXCERPTS", sampled)
    rng = random.Random(9)
    rows = [
        (
            n,
            f"{generate_text(rng, 9)} a line that nearly all pages have {generate_text(rng, 9)}",
        )
        for n in range(300)
    ]
    assert_dedup_matches_reference(spark, rows, 40, block_bytes=600)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(create_documents_df(spark, [])).collect() == []


def test_query_matches_reference_on_sample_documents(spark, sample_documents, tmp_path):
    rows = [
        (document["doc_id"], document["text"]) for document in sample_documents[:250]
    ]
    create_documents_df(spark, rows).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in reference_substring_dedup(rows, 200)
    ]
    assert any(row[2] for row in expected)
    assert_rows(queries.repeated_passages(spark, str(tmp_path)), expected)
