"""Jobs that decode raw logs into stored tables."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from nearwake import schemas
from nearwake.filesystem import FileSystem, escape_glob
from nearwake.operators import (
    archive,
    decoding,
    identities,
    inspection,
    quality,
    sentences,
)
from nearwake.operators.frames import aggregate
from nearwake.operators.joins import join_lookup
from nearwake.outcome import Outcome
from nearwake.sources import logs
from nearwake.sources.store import KeyedTable, PartitionedTable
from nearwake.sources.tables import Source, is_table, read_requests, write_table
from nearwake.workspace import ScratchSpace, materialize


def decode_archive(
    spark: SparkSession, source: Source, store: str, format: str = "parquet"
) -> Outcome:
    """Decode raw logs and append every message to a ``parquet``, ``indexed`` or ``json`` store.

    Metrics never scan previously stored messages, so load cost does not grow with the store.
    """
    lines = logs.read_logs(spark, source)
    is_new_store = not FileSystem(spark, store).exists(store)
    logs.write_decoded(decoding.decode_archive(lines), store, format)
    messages = logs.scan_decoded(spark, store, format)
    if is_new_store:
        return Outcome(
            messages, quality.metrics_from_counts(lines.count(), messages.count())
        )
    return Outcome(messages, quality.compute_decode_metrics(lines))


def requested_messages(
    spark: SparkSession,
    store: str,
    requests: Source,
    output: str,
    mode: str = "errorifexists",
) -> Outcome:
    """Export the messages for each request's vessels and time range from an ``indexed`` store.

    The scan is pruned to the matching day partitions and the row groups of those vessels.
    """
    vessel_requests = inspection.requested_vessels(read_requests(spark, requests))
    messages = logs.scan_decoded(spark, store, "indexed")
    matched = inspection.join_requests(messages, vessel_requests, schemas.ARRIVAL_ORDER)
    columns = ["request_id", "track_no", *schemas.column_names(schemas.MESSAGE_SCHEMA)]
    return Outcome(write_table(matched.select(columns), output, mode))


def refile_logs_by_minute(spark: SparkSession, source: Source, output: str) -> Outcome:
    """Rewrite logs with backlogged, late or duplicate lines as one file per receive-time minute.

    Jobs that batch by file count assume this layout. The new files are written to ``logs`` under
    ``output``. Lines that are malformed or lack a receive time are quarantined in ``set_aside``.
    """
    valid_sql = "status != 'malformed' AND rx_s IS NOT NULL AS fit"
    raw_lines = logs.read_logs(spark, source)
    index = None
    with ScratchSpace() as scratch:
        if not sentences.has_receive_times(raw_lines):
            # These lines need a timestamp index anyway, so reuse it for the line count.
            index = scratch.keep(quality.index_logs(raw_lines).drop("n_decoded"))
        timestamped = sentences.stamp_sentences(raw_lines, index=index)
        flagged = timestamped.selectExpr(
            "file", "line_no", "line", "rx_s", "status", valid_sql
        )
        lines = scratch.keep_apart(flagged, "fit")
        rejected = write_table(
            lines.filter("NOT fit").drop("fit"), f"{output}/set_aside"
        )
        logs.write_logs(
            archive.refile_by_minute(lines.filter("fit")), f"{output}/logs", "new_file"
        )
        n_lines = (
            lines.count()
            if index is None
            else index.groupBy().sum("n_lines").first()[0] or 0
        )
    written_df = logs.scan_raw_logs(spark, escape_glob(f"{output}/logs"))
    metrics = {
        "n_lines": n_lines,
        "n_written": written_df.count(),
        "n_set_aside": rejected.count(),
    }
    metrics["n_echoes"] = n_lines - metrics["n_written"] - metrics["n_set_aside"]
    return Outcome(written_df, metrics)


def stamp_sentences(
    spark: SparkSession, source: Source, output: str, mode: str = "errorifexists"
) -> Outcome:
    """Write each log line's raw timestamp, receive time, payload and status."""
    timestamped = sentences.stamp_sentences(logs.read_logs(spark, source)).selectExpr(
        "file", "line_no", "own_stamp", "stamp", "rx_s", "payload", "fill", "status"
    )
    return Outcome(write_table(timestamped, output, mode))


def quarantine_rejected_lines(
    spark: SparkSession, source: Source, output: str, mode: str = "errorifexists"
) -> Outcome:
    """Write the log lines that fail to decode, and count them by rejection reason."""
    rejected = quality.rejected_lines(
        sentences.parse_sentences(logs.read_logs(spark, source))
    )
    written_df = write_table(rejected, output, mode)
    return Outcome(written_df, dict(written_df.groupBy("reason").count().collect()))


class MessageStore:
    """Decoded messages partitioned by run number, with a manifest of the files each run loaded.

    A run is committed once its manifest entries are written. Messages from an uncommitted run are
    ignored on read and overwritten by the next run.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._messages = PartitionedTable(
            spark,
            f"{path}/messages",
            f"{schemas.MESSAGE_SCHEMA}, run_no int",
            ["run_no"],
            layout="as_is",
        )
        self._record = PartitionedTable(
            spark,
            f"{path}/loaded_files",
            "file string, run_no int, n_lines bigint",
            ["run_no"],
        )

    def messages(self) -> DataFrame:
        return self._messages.read(self._record.partitions())

    def loaded_files(self) -> DataFrame:
        return self._record.read()

    def load(self, lines: DataFrame) -> int:
        """Decode ``lines``, commit them as the next run, and return the run number."""
        run_no = max(self._record.partitions(), default=0) + 1
        run_col = f"{run_no} AS run_no"
        self._messages.replace(
            decoding.decode_archive(lines).selectExpr("*", run_col), [run_no]
        )
        self._record.replace(
            aggregate(lines, ["file"], "count(*) AS n_lines").selectExpr("*", run_col)
        )
        return run_no

    def inventory(self) -> DataFrame:
        """Return each loaded file's run number, line and message counts, and receive-time range."""
        file_stats = aggregate(
            self.messages(),
            ["file"],
            "count(*) AS n_messages",
            "min(rx_s) AS first_rx_s",
            "max(rx_s) AS last_rx_s",
        )
        return (
            self.loaded_files()
            .join(file_stats, "file", "left")
            .fillna(0, ["n_messages"])
        )


def append_new_logs(spark: SparkSession, source: Source, store: str) -> Outcome:
    """Incrementally load log files that are not yet in the store, regardless of file name order."""
    message_store = MessageStore(spark, store)
    read_new_logs = (
        _read_new_from_table if is_table(spark, source) else _read_new_from_folder
    )
    metrics = {"n_new_files": 0}
    for n_files, lines in read_new_logs(spark, source, message_store.loaded_files()):
        metrics["n_new_files"] += n_files
        metrics["run_no"] = message_store.load(lines)
    return Outcome(message_store.inventory(), metrics)


def upsert_vessel_register(
    spark: SparkSession, source: Source, store: str, buckets: int | None = None
) -> Outcome:
    """Upsert static messages from raw logs into a register of vessel names, call signs and types.

    The store also keeps each vessel's history of identity claims. Vessels in the current load are
    recomputed from that history, so loads may overlap and arrive in any order.
    """
    claims = KeyedTable(
        spark, f"{store}/claims", identities.CLAIMS_SCHEMA, ["mmsi"], buckets
    )
    register = KeyedTable(
        spark, f"{store}/register", identities.REGISTER_SCHEMA, ["mmsi"], buckets
    )
    static_messages = identities.decode_static_messages(logs.read_logs(spark, source))
    new_claims = materialize(identities.aggregate_identity_claims(static_messages))
    affected_buckets = claims.append(new_claims)
    all_claims = claims.read(affected_buckets).join(new_claims, "mmsi", "left_semi")
    register.upsert(identities.build_vessel_register(all_claims))
    return Outcome(register.read())


def _read_new_from_table(
    spark: SparkSession, table: Source, loaded: DataFrame
) -> Iterator[tuple[int, DataFrame]]:
    """Yield the file count and lines of any new files, pruning the scan to their name range."""
    lines = logs.read_logs(spark, table)
    new_files = materialize(
        lines.select("file").distinct().join(loaded, "file", "left_anti")
    )
    n_files, min_file, max_file = new_files.selectExpr(
        "count(*)", "min(file)", "max(file)"
    ).first()
    if n_files:
        lines_in_range = lines.filter(lines.file.between(min_file, max_file))
        yield n_files, join_lookup(
            lines_in_range, new_files, ["file"], ["line_no"], "left_semi"
        )


def _read_new_from_folder(
    spark: SparkSession, folder: str, loaded: DataFrame
) -> Iterator[tuple[int, DataFrame]]:
    """Yield the file count and lines of new files in bounded batches, never opening loaded ones."""
    pending = new_files = materialize(
        logs.list_logs(spark, folder).join(loaded, "file", "left_anti")
    )
    while paths := [
        row.path for row in pending.orderBy("path").take(logs.FILES_PER_SCAN)
    ]:
        yield len(paths), logs.scan_stamped_logs(spark, list(map(escape_glob, paths)))
        pending = new_files.filter(new_files.path > paths[-1])
