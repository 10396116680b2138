"""Exact substring deduplication using suffix arrays (Lee et al., 2022).

Suffixes that begin with the same window of bytes are adjacent in a suffix array. A single array for the
whole corpus is too large to build, so suffixes are bucketed by the anchor of their first window. Identical
windows have the same anchor, which lets ``suffix_sort`` sort each bucket independently.

1. List runs of suffixes with their anchors. A run that is alone in its bucket has no possible match.
2. Extract the remaining runs as snippets. Identical snippets are counted and sorted only once.
3. Split oversized buckets using progressively longer anchors, up to the full window.
4. Sort the suffixes of a few megabytes of buckets at a time and compare adjacent suffixes bytewise.
5. Map the duplicate windows back to their documents and remove them.

Hashing and the bounded sample used to avoid anchoring on boilerplate only affect bucket assignment,
never whether a window is considered a duplicate.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    greatest,
    length,
    lit,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
    when,
)

from tillwatch.llm.anchors import SHORTEST_ANCHOR, AnchorSelector
from tillwatch.llm.arrays import (
    byte_view,
    enumerate_items,
    slice_by_weight,
    run_start_mask,
)
from tillwatch.llm.documents import KEY_TYPE, document_key, text_bytes
from tillwatch.llm.suffix_sort import SuffixSorter, substring_view
from tillwatch.llm.tasks import Batches, Columns, map_batches
from tillwatch.operators.skew import lookup
from tillwatch.session import materialize, releasing_shuffles, get_shuffle_partitions

WINDOW_BYTES = 200

_SUFFIXES_AT_ONCE = 1 << 17
_BYTES_AT_ONCE = 4 << 20
_SAMPLED_EXCERPTS = 1500
_EXCERPT_BYTES = 8192
_DOCUMENT = f"document {KEY_TYPE}"
_SNIPPETS = f"{_DOCUMENT}, start long, anchor long, text binary"


def remove_repeated_substrings(
    documents: DataFrame, window: int = WINDOW_BYTES, block_bytes: int = 1 << 20
) -> DataFrame:
    """Remove all occurrences of duplicate substrings of at least ``window`` bytes.

    For each input row, return ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (``start``, ``end``)
    and the ``kept`` bytes. Duplicates are matched within and across documents, and no copy is retained.
    Spans are UTF-8 byte offsets and may split a character. Null text is treated as empty, and text shorter
    than the window is unchanged. Each row is a separate document, so identical rows match each other;
    IDs may be null. Other columns are ignored, and empty input produces empty output.
    ``block_bytes`` is the approximate amount of text a task sorts at a time; it does not affect the result.
    """
    if window < SHORTEST_ANCHOR:
        raise ValueError(f"The window must have at least {SHORTEST_ANCHOR} bytes")
    # Short anchors produce long runs, which are cheap to shuffle. Longer anchors split oversized buckets.
    min_length, *longer_lengths = sorted(
        {max(SHORTEST_ANCHOR, int(window * ratio)) for ratio in (0.32, 0.64, 0.92, 1)}
    )
    texts = documents.select(document_key(), text_bytes())
    with releasing_shuffles(documents.sparkSession):
        snippets = _split_oversized_buckets(
            _extract_candidate_snippets(texts, window, min_length),
            window,
            longer_lengths,
            block_bytes,
        )
        spans = materialize(
            _find_repeated_spans(snippets, window, block_bytes), "spans"
        )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return map_batches(
        texts.join(spans, "document", "left").select(
            "document.doc_id", "text", "spans"
        ),
        _remove_spans,
        schema,
    )


def _extract_candidate_snippets(
    texts: DataFrame, window: int, anchor_length: int
) -> DataFrame:
    """Return ``document``, ``start``, ``anchor`` and ``text`` for each run whose anchor occurs more than once."""
    list_runs = partial(
        _list_runs, anchoring=_build_anchor_selector(texts, window, anchor_length)
    )
    runs = map_batches(
        texts,
        list_runs,
        f"{_DOCUMENT}, start int, windows int, anchor long, recurs boolean",
    )
    runs = materialize(runs, "runs")
    buckets = runs.groupBy("anchor").agg(
        F.sum(when(col("recurs"), 2).otherwise(1)).alias("occurrences")
    )
    candidates = lookup(
        runs, buckets.filter(col("occurrences") > 1), ["anchor"], "left_semi"
    )
    runs_by_doc = candidates.groupBy("document").agg(
        collect_set(struct("start", "windows", "anchor")).alias("runs")
    )
    runs_with_text = texts.join(materialize(runs_by_doc, "shared-runs"), "document")
    return _materialize_snippets(
        map_batches(runs_with_text, partial(_extract_runs, window=window), _SNIPPETS)
    )


def _build_anchor_selector(
    texts: DataFrame, window: int, anchor_length: int
) -> AnchorSelector:
    """Build an anchor selector that avoids substrings common in a bounded random sample of excerpts."""
    fraction = min(1.0, _SAMPLED_EXCERPTS / max(1, texts.count()))
    start = 1 + pmod(
        "document.text_hash", greatest(length("text") - _EXCERPT_BYTES, lit(1))
    )
    excerpts = texts.sample(fraction, seed=0).select(
        substring("text", start, _EXCERPT_BYTES)
    )
    sample, _ = byte_view(
        excerpts.limit(_SAMPLED_EXCERPTS).toArrow()[0].combine_chunks()
    )
    return AnchorSelector(window, anchor_length, sample)


def _split_oversized_buckets(
    snippets: DataFrame, window: int, anchor_lengths: list[int], block_bytes: int
) -> DataFrame:
    """Recursively split oversized buckets using longer anchors. All copies of a window stay in the same bucket."""
    if not anchor_lengths:
        return snippets
    sizes = (
        snippets.select("anchor", "digest", "size")
        .distinct()
        .groupBy("anchor")
        .agg(F.sum("size").alias("size"))
    )
    skewed_anchors = materialize(
        sizes.filter(col("size") > block_bytes).select("anchor"), "crowded-buckets"
    )
    if skewed_anchors.isEmpty():
        return snippets
    n_partitions = get_shuffle_partitions(snippets.sparkSession)
    skewed_snippets = lookup(snippets, skewed_anchors, ["anchor"], "left_semi")
    resplit = partial(
        _resplit_snippets,
        anchoring=_build_anchor_selector(skewed_snippets, window, anchor_lengths[0]),
    )
    split_snippets = map_batches(
        skewed_snippets.repartition(n_partitions, "document", "start"),
        resplit,
        _SNIPPETS,
    )
    rebucketed = _split_oversized_buckets(
        _materialize_snippets(split_snippets), window, anchor_lengths[1:], block_bytes
    )
    return lookup(snippets, skewed_anchors, ["anchor"], "left_anti").unionByName(
        rebucketed
    )


def _materialize_snippets(snippets: DataFrame) -> DataFrame:
    fingerprint_cols = {"digest": unhex(sha2("text", 256)), "size": length("text")}
    return materialize(snippets.withColumns(fingerprint_cols), "snippets")


def _find_repeated_spans(
    snippets: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Return the byte ``spans`` covered by duplicate windows in each ``document``. Spans may overlap."""
    buckets = (
        snippets.groupBy("anchor", "digest", "text")
        .agg(count("*").alias("copies"))
        .repartition(get_shuffle_partitions(snippets.sparkSession), "anchor")
        .sortWithinPartitions("anchor")
    )
    find_repeats = partial(_find_repeats, window=window, block_bytes=block_bytes)
    repeats = map_batches(buckets, find_repeats, "digest binary, first long, end long")
    document_repeats = lookup(
        snippets.select("document", "start", "digest"), repeats, ["digest"]
    )
    return document_repeats.groupBy("document").agg(
        collect_set(_span(col("start"))).alias("spans")
    )


def _span(snippet_start: Column) -> Column:
    return struct(
        (snippet_start + col("first")).alias("start"),
        (snippet_start + col("end")).alias("end"),
    )


def _list_runs(batches: Batches, anchoring: AnchorSelector) -> Iterator[Columns]:
    for batch in _split_batches(batches, _BYTES_AT_ONCE):
        runs = anchoring.runs(*byte_view(batch["text"]))
        yield batch["document"].take(
            runs.row
        ), runs.start, runs.windows, runs.anchor, runs.recurs


def _extract_runs(batches: Batches, window: int) -> Iterator[Columns]:
    for batch in _split_batches(batches, _BYTES_AT_ONCE):
        rows = enumerate_items(batch["runs"].value_lengths().to_numpy())[0]
        starts, window_counts, anchors = (
            field.to_numpy() for field in batch["runs"].flatten().flatten()
        )
        order = np.lexsort(
            (starts, rows)
        )  # Keep overlapping snippets adjacent so they compress well.
        texts = _extract_snippets(
            batch["text"], rows, starts[order], window_counts[order] + window - 1
        )
        yield batch["document"].take(rows), starts[order], anchors[order], texts


def _resplit_snippets(batches: Batches, anchoring: AnchorSelector) -> Iterator[Columns]:
    for batch in _split_batches(
        batches, _BYTES_AT_ONCE * anchoring.choices // anchoring.window
    ):
        runs = anchoring.runs(*byte_view(batch["text"]))
        texts = _extract_snippets(
            batch["text"], runs.row, runs.start, runs.windows + anchoring.window - 1
        )
        yield batch["document"].take(runs.row), batch["start"].to_numpy()[
            runs.row
        ] + runs.start, runs.anchor, texts


def _find_repeats(batches: Batches, window: int, block_bytes: int) -> Iterator[Columns]:
    """Yield the byte ranges in each snippet that are covered by duplicate windows."""
    for block in _regroup_into_blocks(batches, block_bytes):
        data, offsets = byte_view(block["text"])
        text = data.tobytes()
        snippet_indices, positions = enumerate_items(np.diff(offsets) - window + 1)
        suffixes = offsets[snippet_indices] + positions
        windows = substring_view(text, window)

        is_duplicate = np.zeros(len(text) + 1, bool)
        prev_suffix = suffixes[:0]
        is_duplicate[suffixes] = block["copies"].to_numpy()[snippet_indices] > 1
        for bucket in SuffixSorter(text).sorted_buckets(suffixes, _SUFFIXES_AT_ONCE):
            sorted_suffixes = np.concatenate([prev_suffix, bucket])
            match_indices = np.flatnonzero(~run_start_mask(windows[sorted_suffixes]))
            is_duplicate[sorted_suffixes[match_indices]] = is_duplicate[
                sorted_suffixes[match_indices - 1]
            ] = True
            prev_suffix = sorted_suffixes[-1:]

        starts, stops = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
        )
        rows = np.searchsorted(offsets, starts, side="right") - 1
        yield block["digest"].take(rows), starts - offsets[
            rows
        ], stops + window - 1 - offsets[rows]


def _regroup_into_blocks(
    batches: Batches, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup anchor-sorted snippets into blocks without splitting a bucket across blocks."""
    carryover = []
    for batch in _split_batches(batches, block_bytes):
        rows = pa.concat_batches([*carryover, batch])
        anchors = rows["anchor"].to_numpy()
        last_bucket_start = int(np.searchsorted(anchors, anchors[-1]))
        carryover = [rows[last_bucket_start:]]
        if last_bucket_start:
            yield rows[:last_bucket_start]
    yield from carryover


def _remove_spans(batches: Batches) -> Iterator[Columns]:
    for batch in _split_batches(batches, _BYTES_AT_ONCE):
        texts, removed_spans = batch["text"].to_pylist(), [[]] * len(batch)
        for row in np.flatnonzero(batch["spans"].is_valid()):
            starts, ends = (
                np.sort(field.to_numpy())
                for field in batch["spans"][row].values.flatten()
            )
            gaps = np.flatnonzero(starts[1:] > ends[:-1])
            starts, ends = (
                starts[np.append(0, gaps + 1)].tolist(),
                ends[np.append(gaps, -1)].tolist(),
            )
            removed_spans[row] = list(zip(starts, ends, strict=True))
            texts[row] = b"".join(
                texts[row][start:end]
                for start, end in zip([0, *ends], [*starts, None], strict=True)
            )
        yield batch["doc_id"], pc.binary_length(batch["text"]), removed_spans, texts


def _split_batches(batches: Batches, target_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield batch[rows]


def _extract_snippets(
    texts: pa.Array, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> list[bytes]:
    data, offsets = byte_view(texts)
    content = data.tobytes()
    abs_starts = offsets[rows] + starts
    return [
        content[start:stop]
        for start, stop in zip(
            abs_starts.tolist(), (abs_starts + lengths).tolist(), strict=True
        )
    ]
