"""Tests for SimHash grouping against a brute-force reference implementation."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.building import create_dataframe
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    reference_component_ids,
)
from tillwatch.llm import queries, simhash
from tillwatch.llm.linking import label_components
from tillwatch.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    group_by_simhash,
)


def reference_fingerprint(text, shingle_size=3):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def reference_groups(rows):
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    return list(
        zip(
            ids,
            fingerprints,
            reference_component_ids(ids, find_close_pairs(fingerprints, 3)),
            strict=True,
        )
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    original = generate_text(rng, 600)
    near_duplicates = [
        (100 + n, f"{original} {generate_text(rng, n % 9)}") for n in range(60)
    ]
    unrelated = [(n, generate_text(rng, 40)) for n in range(100)]
    return [
        *EDGE_CASE_DOCUMENTS,
        (None, original.upper()),
        *near_duplicates,
        *unrelated,
        (500, generate_text(rng, 200_000)),
    ]


def test_groups_match_reference_for_edge_cases_and_large_cluster(spark, rows):
    actual = group_by_simhash(create_documents_df(spark, rows)).collect()
    assert_rows(
        [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual],
        reference_groups(rows),
    )


def test_deduplication_keeps_one_unchanged_row_per_group(spark, rows):
    documents_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    expected = {
        row
        for row, (doc_id, _, component) in zip(
            rows, reference_groups(rows), strict=True
        )
        if doc_id == component
    }
    assert_rows(
        deduplicated_df.filter("row = 'clash' AND document = 'clash'").select(
            "doc_id", "text"
        ),
        expected,
    )


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_edges_connect_close_fingerprints_regardless_of_which_bits_differ(
    spark, distance
):
    rng = random.Random(distance)
    fingerprints = {0, 1 << 63, 2**64 - 1}
    for base in (rng.getrandbits(64) for _ in range(150)):
        fingerprints |= {
            base,
            base
            ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            ),
        }
    fingerprints = list(
        fingerprints | {0xABCDEF << 40 | rng.getrandbits(18) for _ in range(150)}
    )
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges = find_fingerprint_edges(
        create_dataframe(spark, "node long", [(n,) for n in signed]),
        distance,
        block_size=16,
    ).collect()

    actual_pairs = [(signed.index(src), signed.index(dst)) for src, dst in edges]
    indices = range(len(fingerprints))
    assert reference_component_ids(indices, actual_pairs) == reference_component_ids(
        indices, find_close_pairs(fingerprints, distance)
    )


@pytest.mark.usefixtures("at_scale")
def test_merges_components_across_tasks(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 20})
    rng = random.Random(5)
    ids = rng.sample(range(1000), 150)
    edges = [
        *((n, n + 1) for n in range(40)),
        *((50, n) for n in range(51, 100)),
        (120, 121),
        (121, 120),
    ]
    rng.shuffle(edges)
    nodes_df = create_dataframe(spark, "node long, first_id long", list(enumerate(ids)))
    labelled_df = label_components(
        nodes_df,
        create_dataframe(spark, "node long, other long", edges),
        links_per_task=40,
    )
    assert_rows(
        labelled_df.select("node", "component_id"),
        enumerate(reference_component_ids(ids, edges)),
    )


@pytest.mark.parametrize("size", [1, 3, 5])
def test_chunked_fingerprint_matches_full_text_fingerprint(monkeypatch, size):
    monkeypatch.setattr(simhash, "_TEXT_BYTES_AT_ONCE", 4)
    for text in (
        "",
        "a",
        "alpha          beta ",
        generate_text(random.Random(size), 50),
    ):
        assert int.from_bytes(
            simhash._fingerprint(text.encode(), size), "little"
        ) == reference_fingerprint(text, size)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_query_matches_reference_on_sample_documents(
    spark, sample_dir, sample_documents
):
    expected = reference_groups(
        [(document["doc_id"], document["text"]) for document in sample_documents]
    )
    assert_rows(
        queries.simhash_duplicates(spark, sample_dir),
        [(n, f"{fingerprint:016x}", c) for n, fingerprint, c in expected],
    )
