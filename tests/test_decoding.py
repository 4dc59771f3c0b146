from __future__ import annotations

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from nearwake.operators import (
    decoding,
    encounters,
    inspection,
    layers,
    quality,
    sentences,
)
from nearwake.sources.logs import scan_raw_logs
from tests.builders import (
    PAYLOAD_ALPHABET,
    MESSAGE_LAYOUTS,
    T0,
    encode,
    make_lines_df,
    sentence,
    values,
)

SIGNED_FIELDS = ("lat", "lon", "rot_raw")


@pytest.fixture(scope="module")
def lines(spark, known_logs):
    return scan_raw_logs(spark, known_logs)


def random_message(layout_key, rng: random.Random) -> dict:
    message = {
        "msg_type": layout_key,
        "mmsi": rng.choice([0, 2**30 - 1, rng.randrange(2**30)]),
    }
    for name, width, *scale in (
        field.split(":") for field in MESSAGE_LAYOUTS[layout_key].split()
    ):
        if name in ("name", "callsign"):
            char_codes = rng.choices(
                range(32, 96), k=rng.randrange(int(width) // 6 + 1)
            )
            message[name] = bytes(char_codes).decode().rstrip("@ ")
        elif name in decoding.ALL_FIELDS:
            raw = rng.choice([0, 2 ** int(width) - 1, rng.randrange(2 ** int(width))])
            raw -= 2 ** (int(width) - 1) * (name in SIGNED_FIELDS)
            message[name] = raw / int(scale[0]) if scale else raw
    if isinstance(layout_key, tuple):
        message["msg_type"], message["part_no"] = layout_key
    return message


def test_all_fields_round_trip_for_each_message_type(spark):
    rng = random.Random(1)
    messages = [
        random_message(key, rng)
        for key in MESSAGE_LAYOUTS
        if key != 5
        for _ in range(40)
    ]
    lines_df = make_lines_df(
        spark, (sentence(encode(**message)) for message in messages)
    )
    fields = ["msg_type", "mmsi", *decoding.ALL_FIELDS]
    decoded = values(decoding.decode_archive(lines_df), "line_no", *fields)
    assert [row[1:] for row in decoded] == [tuple(map(m.get, fields)) for m in messages]


def test_decodes_published_sample(lines):
    sample = decoding.decode_archive(lines).filter("line_no = 15").first()
    assert (sample.mmsi, sample.nav_status, sample.sog, sample.cog) == (
        477553000,
        5,
        0,
        51,
    )
    assert (sample.heading, sample.utc_second) == (181, 15)
    assert (sample.lat, sample.lon) == pytest.approx((47.582833, -122.345833), abs=1e-6)


def test_rejected_lines_set_timestamps_and_no_lines_are_skipped(lines):
    timestamped_df = sentences.stamp_sentences(lines.filter("file = 'm0000.txt'"))
    by_line_no = {
        n: rest
        for n, *rest in values(timestamped_df, "line_no", "status", f"rx_s - {T0}")
    }
    assert [by_line_no[n] for n in (1, 3, 8, 9, 10, 11, 12, 13)] == [
        ["ok", None],
        ["ok", 5],
        ["bad_payload", 5],
        ["nonzero_fill", 5],
        ["ok", 5],
        ["malformed", 5],
        ["malformed", 59],
        ["ok", 59],
    ]


def test_invalid_timestamp_resets_forward_fill(spark):
    timestamped_df = sentences.carry_forward_stamp(
        make_lines_df(spark, [str(T0), "!", "clock?", "!"])
    )
    assert values(timestamped_df, "line_no", "rx_s") == [
        (1, T0),
        (2, T0),
        (3, None),
        (4, None),
    ]


def test_invalid_station_timestamps_decode_to_null(spark):
    dates = [
        (2024, 2, 29, 59),
        (2023, 2, 29, 0),
        (2024, 1, 1, 60),
        (1969, 1, 1, 0),
        (0, 0, 0, 0),
    ]
    payloads = (encode(4, 1, year=y, month=m, day=d, second=s) for y, m, d, s in dates)
    decoded = decoding.decode_archive(make_lines_df(spark, map(sentence, payloads)))
    timestamps = [station_s for _, station_s in values(decoded, "line_no", "station_s")]
    assert timestamps == [T0 + 59 * 86400 + 59, None, None, None, None]


# Fuzz with synthetic corrupt input: arbitrary text, and arbitrary payloads in well-formed lines.
@given(
    st.lists(
        st.text() | st.text(PAYLOAD_ALPHABET + ",é🚢", max_size=80).map(sentence),
        min_size=50,
        max_size=80,
    )
)
def test_every_line_is_either_decoded_or_rejected(spark, texts):
    lines_df = make_lines_df(spark, texts)
    decoded = decoding.decode_archive(lines_df).collect()
    rejected = quality.rejected_lines(sentences.parse_sentences(lines_df)).collect()
    assert sorted(row.line_no for row in decoded + rejected) == list(
        range(1, len(texts) + 1)
    )


def test_raises_on_unknown_field(lines):
    with pytest.raises(ValueError, match="speed"):
        decoding.decode_messages(sentences.parse_sentences(lines), ["speed"])


def test_detects_encounters_in_known_logs(lines):
    distance = pytest.approx(55.615, abs=1e-3)
    assert values(encounters.detect_encounters(lines)) == [
        (T0, T0, 52.0, 4.0, 244000001, 244000002, distance),
        (T0, T0, 52.0005, 4.0, 244000002, 244000001, distance),
    ]
    assert encounters.detect_encounters(lines, same_region=False).count() == 4


def test_funnel_and_decode_counts_for_known_logs(lines):
    assert [n for _, _, n in values(quality.stage_funnel(lines))] == [19, 15, 13, 8, 2]
    rates = quality.running_decode_rate(sentences.parse_sentences(lines))
    assert values(rates, "total_decoded", "total_lines") == [(11, 15), (15, 19)]


def test_sampling_counts_all_lines_across_files(lines):
    points = layers.observation_layer(lines, every=4)
    assert values(points, "file", "line_no") == [("m0000.txt", 4), ("m0001.txt", 1)]


def test_builds_tracks_for_requested_vessels(lines):
    reports = decoding.decode_reports(lines)
    mmsis = [244000001, 244000002, 24400000, 244000002]
    track_sizes = (
        inspection.vessel_tracks(reports, mmsis).groupBy("track_no").max("point_no")
    )
    assert values(track_sizes) == [(1, 4), (2, 2), (4, 2)]
    early_track = inspection.vessel_tracks(
        reports, mmsis[:1], batch_end_s=T0 + 60 - 1800
    )
    assert values(early_track, "point_no", "lat") == [(1, 52.0), (2, 52.01)]
