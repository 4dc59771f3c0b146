"""Extract both vessels' tracks around an encounter's batch for analyst review."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearwake.functions import clock, geo
from nearwake.operators.approaches import DISTANCE_MM_EXPR
from nearwake.operators.archive import FILES_PER_BATCH, sample_every_nth
from nearwake.operators.bounds import CoveringRanges, build_key_prefilter
from nearwake.operators.decoding import POSITION_FIELDS, POSITION_TYPES, decode_messages
from nearwake.operators.frames import aggregate
from nearwake.operators.joins import SaltedTable, join_lookup
from nearwake.operators.layers import project_mercator
from nearwake.operators.ordered import window_over_ranges, running_sum
from nearwake.operators.quality import index_logs
from nearwake.operators.reports import assign_batches, bucket_minute
from nearwake.operators.sentences import carry_forward_stamp, parse_sentences
from nearwake.schemas import ARRIVAL_ORDER
from nearwake.workspace import ScratchSpace, cached

# Time window of a track, in minutes before and after the end of its batch.
MINUTES_BEFORE = 60
MINUTES_AFTER = 30

_POINT_COLUMNS = [
    "track_no",
    "point_no",
    "mmsi",
    "rx_s",
    "lat",
    "lon",
    "map_x",
    "map_y",
]
_SLOT_S = (MINUTES_BEFORE + MINUTES_AFTER) * clock.MINUTE_S
_UNBOUNDED_TIME_SENTINEL = f"{-(2**63)}L"

# Partition columns of the report tables, mapped to their period length in seconds.
_PARTITION_PERIODS = {"day_s": clock.DAY_S, "batch_start_s": clock.BATCH_S}


class RequestBounds:
    """Bounded-size prefilter predicates that match a superset of the requested rows.

    ``vessels`` is the ``mmsi`` predicate for all requests and ``standing`` is the one for requests
    without a batch. Each is None if there are no such requests. ``spans`` covers the time windows
    of the requests that have a batch.
    """

    def __init__(self, vessel_requests: DataFrame):
        self.vessels = build_key_prefilter(vessel_requests, "mmsi")
        self.standing = build_key_prefilter(
            vessel_requests.filter("batch_end_s IS NULL"), "mmsi"
        )
        self.spans = track_time_ranges(vessel_requests, "batch_end_s")

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter by vessel, time and any time partition columns, allowing predicate pushdown."""
        time_predicates = [self.spans.hold("rx_s")]
        for column, period_s in _PARTITION_PERIODS.items():
            if column in df.columns:
                time_predicates.append(self.spans.whole(period_s).hold(column))
        time_filtered = df.filter(
            f"{' AND '.join(time_predicates)} OR {self.standing or 'false'}"
        )
        return time_filtered.filter(self.vessels or "false")


def track_time_ranges(df: DataFrame, batch_end_col: str) -> CoveringRanges:
    """Return time ranges covering the track window around each value of ``batch_end_col``."""
    start_expr = f"{batch_end_col} - {MINUTES_BEFORE * clock.MINUTE_S}"
    end_expr = f"{batch_end_col} + {MINUTES_AFTER * clock.MINUTE_S - 1}"
    return CoveringRanges.covering(df, start_expr, end_expr, _SLOT_S)


def filter_vessels(reports: DataFrame, mmsis: Sequence[int] | DataFrame) -> DataFrame:
    """Filter reports to ``mmsis`` and add ``track_no``, the vessel's 1-based index in the list.

    To apply several lists at once, pass a DataFrame like the output of :func:`requested_vessels`.
    """
    if isinstance(mmsis, DataFrame):
        prefiltered = reports.filter(build_key_prefilter(mmsis, "mmsi") or "false")
        return join_lookup(prefiltered, mmsis, ["mmsi"], ARRIVAL_ORDER)
    mmsi_array = F.lit(list(mmsis)).cast("array<bigint>")
    return (
        reports.filter(F.col("mmsi").isin(list(mmsis)))
        .select("*", F.posexplode(mmsi_array).alias("_place", "_listed"))
        .filter("mmsi = _listed")
        .selectExpr(*reports.columns, "_place + 1 AS track_no")
    )


def slice_around_batch(
    reports: DataFrame,
    batch_end_s: int | str,
    before_min: int = MINUTES_BEFORE,
    after_min: int = MINUTES_AFTER,
) -> DataFrame:
    """Filter to a batch and its adjacent batches. ``batch_end_s`` is a timestamp or column name."""
    return reports.filter(_batch_window_predicate(batch_end_s, before_min, after_min))


def vessel_tracks(
    reports: DataFrame, mmsis: Sequence[int], batch_end_s: int | None = None
) -> DataFrame:
    """Return the given vessels' projected points in arrival order, optionally around a batch."""
    in_range = (
        reports if batch_end_s is None else slice_around_batch(reports, batch_end_s)
    )
    return _number_points(filter_vessels(in_range, mmsis), [])


def requested_tracks(
    reports: DataFrame, requests: DataFrame, bounds: RequestBounds
) -> DataFrame:
    """Compute :func:`vessel_tracks` for a table of requests, tagging points with ``request_id``.

    ``reports`` should already be prefiltered with the requests' ``bounds``.
    """
    points = reports.selectExpr(*ARRIVAL_ORDER, "mmsi", "rx_s", "lat", "lon")
    vessel_requests = requested_vessels(requests)
    matched = range_join_periods(
        points, vessel_requests, ["mmsi"], ARRIVAL_ORDER, bounds.standing
    )
    return _number_points(matched, ["request_id"])


def tracks_by_batch_label(
    lines: DataFrame,
    labels: DataFrame,
    vessel_requests: DataFrame,
    every: int = 1,
    files_per_batch: int = FILES_PER_BATCH,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return the points for each requested ``batch_label, mmsi`` from that label's file window.

    ``labels`` maps each ``file`` to its ``batch_label``. A window spans the label's file group and
    the two adjacent groups. Its lines are numbered by ``sample_no`` and sampled at an interval of
    ``every``. ``index`` is an optional precomputed
    :func:`~nearwake.operators.quality.index_logs` result for ``lines``.
    """
    if every < 1:
        raise ValueError(f"the sampling interval must be at least 1, not {every}")

    def explode_window_labels(label: str) -> str:
        return f"explode(array({label} - {files_per_batch}, {label}, {label} + {files_per_batch}))"

    scratch = ScratchSpace()
    index = scratch.keep(index_logs(lines)) if index is None else index
    windows = vessel_requests.selectExpr(
        "*", f"{explode_window_labels('batch_label')} AS file_group"
    )
    file_groups = labels.selectExpr("file", "batch_label AS file_group")
    files = scratch.keep(file_groups.join(windows, "file_group", "semi"))
    window_lines = join_lookup(lines, files, ["file"], ["line_no"], scratch=scratch)
    blocks = index.join(files, "file")
    line_counts = aggregate(blocks, ["file_group"], "sum(n_lines) AS n")
    end_offsets = window_over_ranges(
        line_counts, [], ["file_group"], last_no=running_sum("n")
    )
    window_offsets = aggregate(
        end_offsets.selectExpr(
            "*", f"{explode_window_labels('file_group')} AS batch_label"
        ),
        ["batch_label"],
        "min(last_no - n) AS lines_before",
    )
    timestamped = carry_forward_stamp(window_lines, index=index)
    numbered = parse_sentences(sample_every_nth(timestamped, index=blocks))
    messages = decode_messages(numbered, POSITION_FIELDS, POSITION_TYPES)
    points = project_mercator(messages, geo.TRACK_LON_LIMIT)
    windows_with_offsets = windows.join(window_offsets, "batch_label")
    return (
        join_lookup(points, windows_with_offsets, ["file_group", "mmsi"], ARRIVAL_ORDER)
        .withColumn("sample_no", F.expr("sample_no - lines_before"))
        .filter(f"sample_no % {every} = 0")
        .select(
            "batch_label", "sample_no", *ARRIVAL_ORDER, "mmsi", "rx_s", "map_x", "map_y"
        )
    )


def create_single_request(
    spark: SparkSession, mmsi1: int, mmsi2: int | None, batch_end_s: int | None = None
) -> DataFrame:
    """Create a single-row request DataFrame."""
    values = {
        "request_id": 1,
        "mmsi1": mmsi1,
        "mmsi2": mmsi2,
        "batch_end_s": batch_end_s,
    }
    columns = (
        F.lit(value).cast("bigint").alias(name) for name, value in values.items()
    )
    return spark.range(0, 1, numPartitions=1).select(*columns)


def requested_vessels(requests: DataFrame) -> DataFrame:
    """Unpivot to one row per request and vessel: ``request_id, batch_end_s, track_no, mmsi``."""
    unpivot = "stack(2, 1, mmsi1, 2, mmsi2) AS (track_no, mmsi)"
    return requests.selectExpr("request_id", "batch_end_s", unpivot).filter(
        "mmsi IS NOT NULL"
    )


def watched_vessels(requests: DataFrame) -> DataFrame:
    """Return the lowest ``request_id`` per ``mmsi`` among requests without a batch."""
    standing_requests = requested_vessels(requests).filter("batch_end_s IS NULL")
    return aggregate(standing_requests, ["mmsi"], "min(request_id) AS request_id")


def join_requests(
    df: DataFrame, vessel_requests: DataFrame, salt_cols: Sequence[str]
) -> DataFrame:
    """Join each row to the requests for its ``mmsi`` whose time window contains its timestamp.

    A null ``batch_end_s`` matches all of a vessel's rows, even those without a timestamp. ``df``
    is prefiltered with :class:`RequestBounds` so that the scan skips other days and vessels.
    """
    bounds = RequestBounds(vessel_requests)
    return range_join_periods(
        bounds.narrow(df), vessel_requests, ["mmsi"], salt_cols, bounds.standing
    )


def range_join_periods(
    df: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    standing_predicate: str | None = None,
) -> DataFrame:
    """Range join ``df`` to ``periods`` on ``keys`` and the time window around ``batch_end_s``.

    Periods are bucketed into time slots that serve as join keys, which avoids comparing each row
    with every period. Rows matching ``standing_predicate`` also join to periods without a batch.
    """
    first_slot = clock.floor_to_period(
        f"batch_end_s - {MINUTES_BEFORE * clock.MINUTE_S}", _SLOT_S
    )
    slots = f"IF(_first IS NULL, array({_UNBOUNDED_TIME_SENTINEL}), array(_first, _first + {_SLOT_S}))"
    period_slots = periods.withColumn("_first", first_slot).selectExpr(
        *periods.columns, f"explode({slots}) AS _slot"
    )
    slot = clock.floor_to_period("rx_s", _SLOT_S)
    if standing_predicate:
        standing_slots = F.array(slot, F.expr(_UNBOUNDED_TIME_SENTINEL))
        slot = F.explode_outer(
            F.when(F.expr(standing_predicate), standing_slots).otherwise(F.array(slot))
        )
    matched = join_lookup(
        df.withColumn("_slot", slot), period_slots, [*keys, "_slot"], salt_cols
    )
    in_period = _batch_window_predicate("batch_end_s", MINUTES_BEFORE, MINUTES_AFTER)
    return matched.filter(f"batch_end_s IS NULL OR {in_period}").drop("_slot")


def pair_separation(fixes: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute the distance between the two vessels' earliest fixes, per request and minute.

    Requests for the same pair and period are deduplicated and computed once.
    """
    request_keys = ["mmsi1", "mmsi2", "period"]
    pair_requests = requests.filter("mmsi1 != mmsi2").selectExpr(
        "*", f"coalesce(batch_end_s, {_UNBOUNDED_TIME_SENTINEL}) AS period"
    )
    vessel_requests = (
        pair_requests.drop("request_id")
        .distinct()
        .selectExpr("*", "explode(array(mmsi1, mmsi2)) AS mmsi")
    )
    earliest_fix_exprs = (
        f"min_by({name}, rx_s) FILTER (WHERE mmsi = mmsi{side}) AS {name}{side}"
        for side in (1, 2)
        for name in ("lat", "lon", "sog")
    )
    matched = bucket_minute(join_requests(fixes, vessel_requests, ["rx_s"]))
    distance_window = (
        f"PARTITION BY {', '.join(request_keys)} ORDER BY {DISTANCE_MM_EXPR}, minute_s"
    )
    distances = (
        aggregate(matched, [*request_keys, "minute_s"], *earliest_fix_exprs)
        .filter("lat1 IS NOT NULL AND lat2 IS NOT NULL")
        .withColumn("distance_m", geo.distance_m("lat1", "lon1", "lat2", "lon2"))
        .selectExpr("*", f"row_number() OVER ({distance_window}) = 1 AS is_closest")
    )
    joined = SaltedTable(pair_requests, request_keys, ["request_id"]).join(distances)
    return joined.selectExpr(
        "request_id", "minute_s", "distance_m", "sog1", "sog2", "is_closest"
    )


def encounter_track_context(encounters: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the point counts and bounding box of the ``mmsi1`` track around each encounter.

    Points are pre-aggregated by vessel and minute, so each encounter joins to at most 90 rows.
    """
    bbox_aggs = {
        f"{agg}_{axis}": (agg, f"map_{axis}") for axis in "xy" for agg in ("min", "max")
    }
    points = project_mercator(
        reports.dropna(subset=["mmsi", "rx_s"]), geo.TRACK_LON_LIMIT
    )
    minute_stats = aggregate(
        bucket_minute(points),
        ["mmsi", "minute_s"],
        "count(*) AS n",
        *(f"{agg}({axis}) AS {name}" for name, (agg, axis) in bbox_aggs.items()),
    )
    step = clock.BATCH_S
    batches = f"sequence(batch_start_s - {step}, batch_start_s + {step}, {step})"
    track_context = assign_batches(minute_stats).selectExpr(
        "mmsi AS mmsi1",
        "minute_s AS track_s",
        "n",
        *bbox_aggs,
        f"explode({batches}) AS batch_start_s",
    )
    comparisons = {"n_before": "<", "n_during": "=", "n_after": ">"}
    return aggregate(
        encounters.join(track_context, ["mmsi1", "batch_start_s"], "left"),
        ["batch_start_s", "mmsi1", "mmsi2", "minute_s"],
        *(
            f"sum(IF(track_s {op} minute_s, n, 0)) AS {name}"
            for name, op in comparisons.items()
        ),
        *(f"{agg}({name}) AS {name}" for name, (agg, _) in bbox_aggs.items()),
    )


def _batch_window_predicate(
    batch_end_s: int | str, before_min: int, after_min: int
) -> str:
    end_expr = f"CAST({batch_end_s} AS BIGINT)"
    return (
        f"rx_s >= {end_expr} - {before_min * clock.MINUTE_S} "
        f"AND rx_s < {end_expr} + {after_min * clock.MINUTE_S}"
    )


def _number_points(reports: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    with cached(project_mercator(reports, geo.TRACK_LON_LIMIT)) as points:
        track_keys = [*group_keys, "track_no"]
        numbered = window_over_ranges(
            points, track_keys, ARRIVAL_ORDER, point_no=running_sum("1")
        )
    return numbered.selectExpr(*group_keys, *_POINT_COLUMNS)
