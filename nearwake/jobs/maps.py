"""Jobs that write map layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearwake.functions import clock, geo
from nearwake.jobs.detection import first_batch_start
from nearwake.operators import archive, encounters, inspection, layers, quality, windows
from nearwake.operators.frames import build_in_predicate
from nearwake.operators.outline import LineMetadata
from nearwake.outcome import Outcome
from nearwake.sources.encounters import read_encounters, with_batch_label
from nearwake.sources.logs import list_log_names, read_logs, read_logs_between
from nearwake.sources.records import (
    FOLDER_PREFIX,
    parse_records,
    read_record_lines,
    write_records,
)
from nearwake.sources.store import PartitionedTable
from nearwake.sources.tables import Source, read_reports, read_requests, write_table
from nearwake.workspace import ScratchSpace, materialize

TILES_SCHEMA = "zoom int, tile_x int, tile_y int, n_points bigint, n_moving bigint, n_vessels bigint"


def observation_layer(
    spark: SparkSession,
    source: Source,
    output: str,
    every: int = 1,
    mode: str = "errorifexists",
) -> Outcome:
    """Write a world map layer of the positions in raw logs, sampling one in ``every`` lines."""
    lines = read_logs(spark, source)
    output_df = write_table(layers.observation_layer(lines, every), output, mode)
    return Outcome(
        output_df,
        {**quality.compute_decode_metrics(lines), "n_points": output_df.count()},
    )


def encounter_layer(
    spark: SparkSession,
    source: Source,
    output: str,
    first_label: int = 30,
    last_label: int = 1440,
    label_step: int = 30,
    folder_prefix: str = FOLDER_PREFIX,
    every: int = 1,
    mode: str = "errorifexists",
) -> Outcome:
    """Write a map layer from a range of encounter text files, sampling one in ``every`` lines."""
    labels = range(first_label, last_label + 1, label_step)
    lines = read_record_lines(spark, source, labels, folder_prefix)
    sampled = (
        lines if every == 1 else archive.sample_every_nth(lines, every, ["batch_label"])
    )
    points = layers.encounter_layer(parse_records(sampled)).selectExpr(
        "file",
        "line_no",
        "batch_label",
        "mmsi1",
        "mmsi2",
        "lat",
        "lon",
        "map_x",
        "map_y",
    )
    output_df = write_table(points, output, mode)
    return Outcome(output_df, _compute_parsing_stats(lines, output_df))


def detect_and_map_encounters(
    spark: SparkSession,
    source: Source,
    text_folder: str,
    output: str,
    origin_s: int | None = None,
    every: int = 1,
    mode: str = "errorifexists",
) -> Outcome:
    """Write encounters from raw logs to labelled text directories and build a map layer from them.

    Lines are assigned a ``sample_no`` in label and pair order, and one in ``every`` is sampled.
    """
    snapshots = encounters.snapshots_from_logs(read_logs(spark, source))
    metrics = {}
    if origin_s is None:
        snapshots = materialize(snapshots)
        metrics["origin_s"] = origin_s = first_batch_start(snapshots)
    encounters_df = with_batch_label(encounters.find_encounters(snapshots), origin_s)
    labels = write_records(encounters_df, f"{text_folder}/{FOLDER_PREFIX}")
    lines = read_record_lines(spark, text_folder, labels)
    sampled = archive.sample_every_nth(lines, every, ["batch_label"])
    points = layers.encounter_layer(parse_records(sampled)).selectExpr(
        "sample_no",
        "batch_label",
        "minute_s",
        "mmsi1",
        "mmsi2",
        "distance_m",
        "map_x",
        "map_y",
    )
    output_df = write_table(points, output, mode)
    return Outcome(output_df, metrics | _compute_parsing_stats(lines, output_df))


def encounter_file_parse_rate(
    spark: SparkSession,
    source: Source,
    output: str,
    first_label: int = 30,
    last_label: int = 1440,
    label_step: int = 30,
    folder_prefix: str = FOLDER_PREFIX,
    mode: str = "errorifexists",
) -> Outcome:
    """Write the cumulative parse success rate after each encounter text file."""
    labels = range(first_label, last_label + 1, label_step)
    records = parse_records(read_record_lines(spark, source, labels, folder_prefix))
    return Outcome(write_table(quality.running_parse_rate(records), output, mode))


def sample_saved_batches(
    spark: SparkSession,
    source: Source,
    output: str,
    last_batch_s: int | None = None,
    n_batches: int = 48,
    every: int = 5,
    mode: str = "errorifexists",
) -> Outcome:
    """Write a downsampled map layer of typed encounters, covering the latest day by default."""
    encounters_df = read_encounters(spark, source)
    if last_batch_s is None:
        last_batch_s = encounters_df.selectExpr(
            "coalesce(max(batch_start_s), 0)"
        ).first()[0]
    in_range = encounters_df.filter(
        f"batch_start_s > {last_batch_s - n_batches * clock.BATCH_S} "
        f"AND batch_start_s <= {last_batch_s}"
    )
    points = layers.project_mercator(layers.sample_encounters(in_range, every))
    columns = ["sample_no", "batch_start_s", "mmsi1", "mmsi2", "map_x", "map_y"]
    return Outcome(write_table(points.selectExpr(*columns), output, mode))


def vessel_tracks(
    spark: SparkSession,
    source: Source,
    output: str,
    requests: Source | None = None,
    mmsi1: int | None = None,
    mmsi2: int | None = None,
    batch_end_s: int | None = None,
    mode: str = "errorifexists",
) -> Outcome:
    """Write tracks around a batch from raw logs, for one vessel pair or a table of requests."""
    if (requests is None) == (mmsi1 is None):
        raise ValueError(
            "give either a table of requests or the vessels of one request"
        )
    if requests is None:
        requests = inspection.create_single_request(spark, mmsi1, mmsi2, batch_end_s)
    lines = read_logs(spark, source)
    requests = read_requests(spark, requests)
    bounds = inspection.RequestBounds(inspection.requested_vessels(requests))
    with ScratchSpace() as scratch:
        metadata = LineMetadata(lines, bounds.vessels, scratch)
        points = metadata.timed(bounds.spans, "mmsi IS NOT NULL", bounds.standing)
        output_df = write_table(
            inspection.requested_tracks(points, requests, bounds), output, mode
        )
        return Outcome(output_df, {**metadata.figures(), "n_points": output_df.count()})


def track_window(
    spark: SparkSession,
    source: Source,
    output: str,
    mmsi1: int,
    mmsi2: int | None = None,
    batch_label: int | None = None,
    batch_end_s: int | None = None,
    every: int = 1,
    files_per_batch: int = archive.FILES_PER_BATCH,
    mode: str = "errorifexists",
) -> Outcome:
    """Write two vessels' points in a window, sampling one in ``every`` lines, and report metrics.

    The window is either the files around ``batch_label``, in which case no other files are read,
    or the time range around the batch ending at ``batch_end_s``.
    """
    if (batch_label is None) == (batch_end_s is None):
        raise ValueError("give either a label or the end of a batch")
    vessel_filter = build_in_predicate("mmsi", {mmsi1, mmsi2} - {None})
    window_id_expr = (
        f"{batch_end_s if batch_label is None else batch_label}L AS window_id"
    )
    window_df = spark.sql(f"SELECT {window_id_expr}")
    with ScratchSpace() as scratch:
        if batch_label is None:
            metadata = LineMetadata(read_logs(spark, source), vessel_filter, scratch)
            timestamped = metadata.timed(
                inspection.track_time_ranges(window_df, "window_id")
            )
            window_lines = inspection.slice_around_batch(timestamped, batch_end_s)
        else:
            lines, _ = _read_label_with_neighbours(
                spark, source, batch_label, files_per_batch
            )
            window_lines = LineMetadata(lines, vessel_filter, scratch).timed()
        window_lines = window_lines.selectExpr("*", window_id_expr)
        numbered = scratch.keep(
            windows.number_in_windows(window_lines, scratch=scratch)
        )
        counts = windows.aggregate_window_counts(window_df, numbered, [every]).drop(
            "window_id", "every_n"
        )
        sampled = numbered.filter(f"sample_no % {every} = 0")
        points = layers.project_mercator(sampled, geo.TRACK_LON_LIMIT)
        columns = [
            "sample_no",
            "file",
            "line_no",
            "mmsi",
            "rx_s",
            "lat",
            "lon",
            "map_x",
            "map_y",
        ]
        return Outcome(
            write_table(points.select(columns), output, mode), counts.first().asDict()
        )


def tracks_by_batch_label(
    spark: SparkSession,
    source: Source,
    output: str,
    batch_label: int | None = None,
    mmsi1: int | None = None,
    mmsi2: int | None = None,
    every: int = 1,
    files_per_batch: int = archive.FILES_PER_BATCH,
    mode: str = "errorifexists",
) -> Outcome:
    """Write two vessels' tracks around a labelled file batch, sampling one in ``every`` lines.

    Only the files around that label are read and counted. If the label and vessels are omitted,
    tracks are written for every vessel under each label in which it has an encounter.
    """
    if (batch_label is None) != (mmsi1 is None):
        raise ValueError("give both a label and its vessels, or neither")
    if batch_label is None:
        lines = read_logs(spark, source)
        index = materialize(quality.index_logs(lines))
        labels = materialize(archive.label_file_batches(index, files_per_batch))
        encounters_df = encounters.detect_encounters_by_file_batch(
            lines, labels, index=index
        )
        targets = materialize(
            encounters_df.selectExpr("batch_label", "mmsi1 AS mmsi").distinct()
        )
    else:
        lines, labels = _read_label_with_neighbours(
            spark, source, batch_label, files_per_batch
        )
        index = materialize(quality.index_logs(lines))
        mmsi_sql = ", ".join(f"{mmsi}L" for mmsi in {mmsi1, mmsi2} - {None})
        targets = spark.sql(
            f"SELECT {batch_label}L batch_label, explode(array({mmsi_sql})) mmsi"
        )
    tracks = inspection.tracks_by_batch_label(
        lines, labels, targets, every, files_per_batch, index
    )
    output_df = write_table(tracks, output, mode)
    return Outcome(
        output_df,
        {**quality.compute_decode_metrics(lines, index), "n_points": output_df.count()},
    )


def observation_tiles(spark: SparkSession, source: Source, output: str) -> Outcome:
    """Write density tiles from decoded reports, partitioned by zoom level."""
    table = PartitionedTable(spark, output, TILES_SCHEMA, ["zoom"])
    table.replace(layers.observation_tiles(read_reports(spark, source)))
    return Outcome(table.read())


def _read_label_with_neighbours(
    spark: SparkSession, source: Source, label: int, files_per_batch: int
) -> tuple[DataFrame, DataFrame]:
    """Return the lines and file labels for a file batch and the adjacent batch on each side."""
    labelled = archive.label_file_batches(
        list_log_names(spark, source), files_per_batch
    )
    labels = materialize(
        labelled.filter(f"abs(batch_label - ({label})) <= {files_per_batch}")
    )
    first_file, last_file = labels.selectExpr("min(file)", "max(file)").first()
    return read_logs_between(spark, source, first_file, last_file), labels


def _compute_parsing_stats(lines: DataFrame, points: DataFrame) -> dict[str, int]:
    counts = parse_records(lines).selectExpr(
        "count(*) AS n_lines", "count_if(parsed) AS n_parsed"
    )
    return {**counts.first().asDict(), "n_points": points.count()}
