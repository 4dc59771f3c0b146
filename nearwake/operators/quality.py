"""Data quality metrics and audits for an AIS feed."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearwake.functions import clock, geo
from nearwake.operators.decoding import (
    POSITION_FIELDS,
    REPORT_FIELDS,
    decode_fields,
    decode_messages,
    decode_rare_types,
)
from nearwake.operators.encounters import find_encounters, snapshots_from_logs
from nearwake.operators.frames import aggregate, evaluate_once
from nearwake.operators.joins import join_lookup
from nearwake.operators.ordered import (
    preceding_max,
    window_over_blocks,
    window_over_ranges,
    running_sum,
    total,
)
from nearwake.operators.reports import (
    assign_batches,
    assign_region,
    bucket_minute,
    filter_timed,
    filter_valid_positions,
    is_usable,
)
from nearwake.operators.sentences import (
    parse_sentences,
    build_stamp_index,
    stamp_sentences,
    with_own_time,
)
from nearwake.workspace import materialize

LATENESS_ALLOWANCE_S = 120
STATION_TYPE = 4
OFFSETS_PER_BLOCK = 500_000


def rejected_lines(sentences: DataFrame) -> DataFrame:
    """Return the raw lines that fail to decode, with their ``status`` and ``reason``."""
    classified = sentences.selectExpr("file", "line_no", "line", "status", "reason")
    return evaluate_once(classified, "status", "reason").filter("status != 'ok'")


def decode_count_aggs(lon_limit: float | None = None) -> list[Column]:
    """Build aggregates for ``n_lines`` and ``n_decoded``, plus ``n_points`` if given ``lon_limit``."""
    is_decoded = F.expr("status = 'ok'")
    aggs = [F.expr("count(*) AS n_lines"), F.count_if(is_decoded).alias("n_decoded")]
    if lon_limit is not None:
        aggs.append(F.count_if(is_decoded & geo.is_on_map(lon_limit)).alias("n_points"))
    return aggs


def index_logs(lines: DataFrame) -> DataFrame:
    """Build a stamp index of raw logs with per-block :func:`decode_count_aggs` and line ranges.

    A job materializes it once so that its steps do not each rescan the logs. It contains parsed
    times but no raw stamps, because aggregating a string column would force a sort of every line.
    """
    parsed = parse_sentences(with_own_time(lines)).drop("own_stamp")
    line_range_aggs = "min(line_no) AS first_line_no", "max(line_no) AS last_line_no"
    return build_stamp_index(parsed, *decode_count_aggs(), *line_range_aggs)


def compute_decode_metrics(
    lines: DataFrame, index: DataFrame | None = None
) -> dict[str, Any]:
    """Compute :func:`metrics_from_counts` for raw logs in a separate scan, without a shuffle.

    Counters updated during the main job would double-count lines after an executor is lost. Pass
    a materialized ``index`` from :func:`index_logs` to skip the scan.
    """
    if index is None:
        return metrics_from_counts(
            *parse_sentences(lines).agg(*decode_count_aggs()).first()
        )
    totals = index.selectExpr(
        "coalesce(sum(n_lines), 0)", "coalesce(sum(n_decoded), 0)"
    )
    return metrics_from_counts(*totals.first())


def metrics_from_counts(n_lines: int, n_decoded: int) -> dict[str, Any]:
    """Return ``n_lines``, ``n_decoded`` and ``decode_rate``, which is None if there are no lines."""
    rate = n_decoded / n_lines if n_lines else None
    return {"n_lines": n_lines, "n_decoded": n_decoded, "decode_rate": rate}


def decode_summary(
    sentences: DataFrame, lon_limit: float = geo.WORLD_LON_LIMIT
) -> DataFrame:
    """Return one row with the decode rate and counts of files, lines, decoded lines and map points."""
    positions = decode_fields(sentences, POSITION_FIELDS)
    return aggregate(
        positions.groupBy("file").agg(*decode_count_aggs(lon_limit)),
        [],
        "count(*) AS n_files",
        "coalesce(sum(n_lines), 0) AS n_lines",
        "coalesce(sum(n_decoded), 0) AS n_decoded",
        "sum(n_decoded) / sum(n_lines) AS decode_rate",
        "coalesce(sum(n_points), 0) AS n_points",
    )


def running_decode_rate(sentences: DataFrame) -> DataFrame:
    """Return per-file counts, with running totals and decode rate in file name order."""
    totals = window_over_ranges(
        sentences.groupBy("file").agg(*decode_count_aggs()),
        [],
        ["file"],
        total_lines=running_sum("n_lines"),
        total_decoded=running_sum("n_decoded"),
    )
    return totals.selectExpr("*", "total_decoded / total_lines AS running_rate")


def running_parse_rate(records: DataFrame) -> DataFrame:
    """Count lines, parsed records and map points per encounter file.

    Running totals and the running parse rate are ordered by batch label, then path.
    """
    count_aggs = {
        "lines": F.count("*"),
        "parsed": F.count_if("parsed"),
        "points": F.count_if(geo.is_on_map()),
    }
    file_counts = records.groupBy("file", "batch_label").agg(
        *(agg.alias(f"n_{name}") for name, agg in count_aggs.items())
    )
    running_sums = {f"total_{name}": running_sum(f"n_{name}") for name in count_aggs}
    totals = window_over_ranges(
        file_counts, [], ["batch_label", "file"], **running_sums
    )
    return totals.selectExpr("*", "total_parsed / total_lines AS running_rate")


def stage_funnel(lines: DataFrame) -> DataFrame:
    """Count the rows remaining after each of the five stages of encounter detection."""
    positions = decode_fields(parse_sentences(lines), POSITION_FIELDS)
    valid_count = F.count_if(F.expr("status = 'ok'") & geo.is_valid_position()).alias(
        "n_valid"
    )
    row_level_counts = positions.agg(*decode_count_aggs(), valid_count).selectExpr(
        "stack(3, 1, 'read', n_lines, 2, 'decoded', n_decoded, 3, 'valid', n_valid) "
        "AS (stage_no, stage, n_rows)"
    )
    snapshots = snapshots_from_logs(lines)
    # Use count(lat, lon) rather than count(*) so both consumers of the snapshots reuse one shuffle.
    deduplicated_count = snapshots.selectExpr("4", "'deduplicated'", "count(lat, lon)")
    flagged_count = find_encounters(snapshots).selectExpr("5", "'flagged'", "count(*)")
    return row_level_counts.union(deduplicated_count).union(flagged_count)


def message_type_mix(lines: DataFrame) -> DataFrame:
    """Count messages, senders and usable reports per batch and type, with each type's batch share."""
    messages = decode_messages(stamp_sentences(lines), REPORT_FIELDS)
    type_counts = aggregate(
        assign_batches(messages, time="rx_s").withColumn("usable", is_usable()),
        ["batch_start_s", "msg_type"],
        "count(*) AS n_messages",
        "count(DISTINCT mmsi) AS n_senders",
        "count_if(usable) AS n_usable",
    )
    share = "n_messages / sum(n_messages) OVER (PARTITION BY batch_start_s) AS share"
    return type_counts.selectExpr("*", share)


def checksum_audit(sentences: DataFrame) -> DataFrame:
    """Count valid, invalid and missing checksums per file, and invalid ones on lines that decode.

    A checksum is the XOR of the bytes between ``!`` and ``*``. The bytes are XORed eight at a
    time, and the resulting 64-bit word is then XOR-folded into its lowest byte.
    """
    word_expr = "CAST(conv(hex(substr(body, i, 8)), 16, -10) AS BIGINT)"
    words_xor = (
        "aggregate(sequence(1, greatest(length(body), 1), 8), 0L, "
        f"(sum, i) -> sum ^ coalesce({word_expr}, 0L))"
    )
    checksum_fields = (
        sentences.selectExpr("file", "status", "line", "instr(line, '!') AS opening")
        .selectExpr("*", "locate('*', line, opening) AS closing")
        .selectExpr(
            "file",
            "status",
            "CAST(substr(line, opening + 1, closing - opening - 1) AS BINARY) AS body",
            "IF(closing > 0, substr(line, closing + 1, 2), '') AS digits",
        )
    )
    expected_checksum = (
        "IF(digits RLIKE '[0-9A-Fa-f]{2}', CAST(conv(digits, 16, 10) AS INT), NULL)"
    )
    residues = checksum_fields.selectExpr(
        "file", "status", f"{words_xor} ^ {expected_checksum} AS residue"
    )
    for bits in (32, 16, 8):
        residues = residues.withColumn(
            "residue", F.expr(f"residue ^ shiftright(residue, {bits})")
        )
    return aggregate(
        residues.selectExpr("file", "status", "residue & 255 = 0 AS good"),
        ["file"],
        "count_if(good) AS n_good",
        "count_if(NOT good) AS n_wrong",
        "count_if(good IS NULL) AS n_unchecked",
        "count_if(NOT good AND status = 'ok') AS n_wrong_decoded",
    )


def station_clock_offsets(lines: DataFrame) -> DataFrame:
    """Summarize each shore station's clock offset (receive time minus reported time).

    The median is exact. It is computed from a cumulative histogram of the offsets, so a station's
    messages never have to be collected in a single partition.
    """
    messages = decode_rare_types(lines, ["station_s"], [STATION_TYPE])
    offsets = messages.selectExpr("mmsi", "rx_s - station_s AS offset_s")
    histogram = materialize(
        aggregate(offsets, ["mmsi", "offset_s"], "count(*) AS n")
    ).selectExpr(
        "*",
        "IF(offset_s IS NULL, 0, n) AS compared",
        f"coalesce(offset_s DIV {OFFSETS_PER_BLOCK}, 0) AS block",
    )
    cumulative_counts = window_over_blocks(
        histogram,
        ["mmsi"],
        "block",
        ["offset_s"],
        upto=running_sum("compared"),
        overall=total("compared"),
    )
    is_median_bin = "2 * upto >= overall AND 2 * (upto - compared) <= overall"
    return aggregate(
        cumulative_counts,
        ["mmsi"],
        "sum(n) AS n_messages",
        "sum(compared) AS n_compared",
        "min(offset_s) AS min_offset_s",
        f"avg(IF({is_median_bin}, offset_s, NULL)) AS median_offset_s",
        "max(offset_s) AS max_offset_s",
    )


def with_lag(reports: DataFrame) -> DataFrame:
    """Add ``high_water_s``, the latest ``rx_s`` in all earlier files, and the ``lag_s`` behind it."""
    file_max_times = aggregate(reports, ["file"], "max(rx_s) AS latest_s")
    watermarks = window_over_ranges(
        file_max_times, [], ["file"], high_water_s=preceding_max("latest_s")
    )
    with_watermark = join_lookup(
        reports, watermarks.drop("latest_s"), ["file"], ["line_no"]
    )
    return with_watermark.selectExpr("*", "high_water_s - rx_s AS lag_s")


def split_late_reports(
    reports: DataFrame, allowed_lateness_s: int = LATENESS_ALLOWANCE_S
) -> tuple[DataFrame, DataFrame]:
    """Split reports into on-time and late (more than ``allowed_lateness_s`` behind earlier files)."""
    lagged = with_lag(reports)
    on_time = lagged.filter(f"lag_s IS NULL OR lag_s <= {allowed_lateness_s}")
    late = lagged.filter(f"lag_s > {allowed_lateness_s}")
    return on_time.selectExpr(*reports.columns), late.selectExpr(*reports.columns)


def late_report_audit(
    reports: DataFrame, allowed_lateness_s: int = LATENESS_ALLOWANCE_S
) -> DataFrame:
    """Count duplicate reports, late reports and reports without a receive time per file."""
    deduplicated = aggregate(
        with_lag(reports),
        ["file", "line_no", "rx_s", "high_water_s", "lag_s"],
        "count(*) AS n",
    )
    return aggregate(
        deduplicated,
        ["file"],
        "count(*) AS n_reports",
        "sum(n - 1) AS n_repeats",
        "count_if(rx_s IS NULL) AS n_untimed",
        "max(high_water_s) AS high_water_s",
        f"count_if(lag_s > {allowed_lateness_s}) AS n_late",
        "max(lag_s) AS max_lag_s",
    )


def region_coverage_gaps(reports: DataFrame, min_minutes: int = 5) -> DataFrame:
    """Find gaps of at least ``min_minutes`` empty minutes between a region's reports."""
    with_region = assign_region(
        bucket_minute(filter_timed(filter_valid_positions(reports)))
    )
    active_minutes = aggregate(
        with_region, ["region", "minute_s"], "count(DISTINCT mmsi) AS n_senders_before"
    )
    return (
        active_minutes.selectExpr(
            "*",
            f"minute_s + {clock.MINUTE_S} AS start_s",
            "lead(minute_s) OVER (PARTITION BY region ORDER BY minute_s) AS end_s",
        )
        .selectExpr("*", f"(end_s - start_s) DIV {clock.MINUTE_S} AS n_minutes")
        .filter(f"n_minutes >= {min_minutes}")
        .selectExpr("region", "start_s", "end_s", "n_minutes", "n_senders_before")
    )
