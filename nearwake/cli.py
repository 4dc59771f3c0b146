"""Command-line interface with one subcommand per job, generated from the job's signature."""

from __future__ import annotations

import argparse
import inspect
import json
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from nearwake.jobs import archive, detection, history, live, maps, models
from nearwake.outcome import Outcome
from nearwake.plans.catalog import QUERIES
from nearwake.session import build_session
from nearwake.sources.tables import write_table
from nearwake.streaming import encounters, reports, silence, traffic


def query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None = None,
    mode: str = "errorifexists",
) -> Outcome:
    """Run a predefined query on a data directory, and write the result or show its first rows."""
    result_df = QUERIES[name](spark, data_dir)
    if output is None:
        result_df.show(truncate=False)
        return Outcome(result_df)
    written_df = write_table(result_df, output, mode)
    return Outcome(written_df, {"n_rows": written_df.count()})


COMMANDS: Sequence[Callable[..., Outcome | StreamingQuery]] = (
    detection.detect_encounters,
    detection.detect_encounters_by_file_batch,
    detection.backfill_encounters,
    detection.minute_snapshots,
    detection.feed_disagreements,
    detection.screen_reports,
    live.merge_reports,
    live.compact_store,
    archive.decode_archive,
    archive.append_new_logs,
    archive.requested_messages,
    archive.refile_logs_by_minute,
    archive.stamp_sentences,
    archive.quarantine_rejected_lines,
    archive.upsert_vessel_register,
    maps.observation_layer,
    maps.observation_tiles,
    maps.encounter_layer,
    maps.detect_and_map_encounters,
    maps.encounter_file_parse_rate,
    maps.sample_saved_batches,
    maps.vessel_tracks,
    maps.tracks_by_batch_label,
    maps.track_window,
    history.import_flag_files,
    history.export_encounter_text,
    history.repair_saved_encounters,
    history.upsert_pair_history,
    history.count_vessels,
    models.learn,
    models.score,
    reports.stream_ingest,
    reports.stream_distinct_broadcasts,
    reports.stream_latest_positions,
    encounters.stream_encounters,
    encounters.stream_windowed_encounters,
    encounters.stream_watched_encounters,
    silence.stream_silence_alerts,
    traffic.stream_region_traffic,
    query,
)
_CHOICES = {"name": list(QUERIES), "model": list(models.MODELS)}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "nearwake", description="Vessel encounters from AIS logs."
    )
    parser.add_argument(
        "--master", help="Spark master URL; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in COMMANDS:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        _add_arguments(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a job to completion and print its metrics as JSON."""
    args = vars(build_parser().parse_args(argv))
    job, master = args.pop("job"), args.pop("master")
    result = job(spark or build_session(master), **args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result.figures:
        print(json.dumps(result.figures))


def _add_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    hints = typing.get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        # For a union such as ``int | None``, parse the argument as the first type.
        type_ = (typing.get_args(hints[name]) or [hints[name]])[0]
        if parameter.default is parameter.empty:
            parser.add_argument(name, type=type_, choices=_CHOICES.get(name))
            continue
        options = (
            {"action": argparse.BooleanOptionalAction}
            if type_ is bool
            else {"type": type_}
        )
        flag = f"--{name.replace('_', '-')}"
        parser.add_argument(
            flag, default=parameter.default, help="default %(default)s", **options
        )
