"""Detect previously ingested data in sources that have no unique row key.

Sales lines can legitimately repeat and late arrivals can have any timestamp, so neither keys nor a high-water
mark work. Input is instead deduplicated by *delivery*: a whole DataFrame, or each of its input files.
Metadata is recorded for every ingested delivery. Only that metadata is collected, one record per file.
"""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    concat_ws,
    count,
    isnull,
    lit,
    min_by,
    xxhash64,
)

_FINGERPRINTS_PER_DELIVERY = 4
_NO_FILE_HASH = 0


class OverlappingDeliveryError(RuntimeError):
    """Raised when new files contain earlier deliveries but the source is not a full snapshot."""


class DeliveryMetadata(NamedTuple):
    """Metadata that identifies a delivery."""

    stamp: int
    """Hash of the file's path, size and modification time, used to skip the file without reading it."""
    content: str
    """Row count and checksum, used to recognize the same content under a different file name."""
    marks: list[int]
    """Fingerprints (hashes of a few sampled rows), used to detect the delivery inside a larger file."""

    @property
    def n_rows(self) -> int:
        """The row count, or zero for a named delivery, whose rows are not inspected."""
        return int(self.content.split()[0]) if self.marks else 0


class IngestBatch(NamedTuple):
    """Rows to ingest and their delivery metadata. If ``restates`` is set, they replace all earlier deliveries."""

    rows: DataFrame
    receipts: list[DeliveryMetadata]
    restates: bool = False


def get_named_delivery(
    source: DataFrame, name: str, ingested: Sequence[DeliveryMetadata]
) -> IngestBatch:
    """Return ``source`` as one named delivery. The batch has no metadata if that name was already ingested."""
    delivery = DeliveryMetadata(_NO_FILE_HASH, f"named {name}", [])
    return IngestBatch(source, [] if delivery in ingested else [delivery])


def find_new_deliveries(
    source: DataFrame,
    ingested: Sequence[DeliveryMetadata],
    existing_row_count: int,
    by_file: bool,
) -> IngestBatch:
    """Return the deliveries in ``source`` that have not been ingested yet.

    The source may contain only new deliveries, or a mix of new and ingested ones. It may also be a full
    snapshot, such as an appended file or a fresh export, in which case it replaces all earlier deliveries.
    A snapshot must have at least ``existing_row_count`` rows.
    ``by_file`` treats each file as a delivery and is only valid if the source includes every row of its files.
    """
    file_hash = (
        _file_metadata_hash() if by_file and source.inputFiles() else lit(_NO_FILE_HASH)
    )
    unread_df = source.filter(
        ~file_hash.isin(
            [delivery.stamp for delivery in ingested if delivery.stamp != _NO_FILE_HASH]
        )
    )
    ingested_checksums = {delivery.content for delivery in ingested}
    new_summaries = [
        (delivery, matches)
        for delivery, matches in _summarize_deliveries(unread_df, file_hash, ingested)
        if delivery.content not in ingested_checksums
    ]
    new_deliveries = [delivery for delivery, _ in new_summaries]
    if not any(_check_deliveries_contained(ingested, new_summaries)):
        return IngestBatch(
            source.filter(
                file_hash.isin([delivery.stamp for delivery in new_deliveries])
            ),
            new_deliveries,
        )

    all_summaries = _summarize_deliveries(source, file_hash, ingested)
    if (
        not all(_check_deliveries_contained(ingested, all_summaries))
        or sum(delivery.n_rows for delivery, _ in all_summaries) < existing_row_count
    ):
        raise OverlappingDeliveryError(
            "Pass only new rows or the whole table, or give the delivery a name"
        )
    return IngestBatch(
        source, [delivery for delivery, _ in all_summaries], restates=True
    )


def _summarize_deliveries(
    df: DataFrame, file_hash: Column, ingested: Sequence[DeliveryMetadata]
) -> list[tuple[DeliveryMetadata, list[int]]]:
    """Return each delivery's metadata and the previously ingested fingerprints found in its rows."""
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    hashes_df = df.select(
        file_hash.alias("stamp"),
        row_hash.alias("row_hash"),
        lit(None).cast("long").alias("mark"),
    )
    if fingerprints := sorted(
        {fingerprint for delivery in ingested for fingerprint in delivery.marks}
    ):
        fingerprints_df = broadcast(
            df.sparkSession.createDataFrame(pa.table({"mark": fingerprints}))
        )
        hashes_df = hashes_df.drop("mark").join(
            fingerprints_df, col("row_hash") == col("mark"), "left"
        )
    summaries_df = hashes_df.groupBy("stamp").agg(
        concat_ws(" ", count("*"), F.sum(col("row_hash").cast("decimal(28,0)"))),
        array(
            *(
                min_by("row_hash", xxhash64(lit(seed), "row_hash"))
                for seed in range(_FINGERPRINTS_PER_DELIVERY)
            )
        ),
        collect_set("mark"),
    )
    return [
        (DeliveryMetadata(*fields), matches)
        for *fields, matches in summaries_df.collect()
    ]


def _check_deliveries_contained(
    ingested: Sequence[DeliveryMetadata],
    summaries: Sequence[tuple[DeliveryMetadata, list[int]]],
) -> list[bool]:
    """Return, for each ingested delivery, whether all of its fingerprints were matched in ``summaries``."""
    matched_fingerprints = {
        fingerprint for _, matches in summaries for fingerprint in matches
    }
    return [
        bool(delivery.marks) and matched_fingerprints.issuperset(delivery.marks)
        for delivery in ingested
    ]


def _file_metadata_hash() -> Column:
    return xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
