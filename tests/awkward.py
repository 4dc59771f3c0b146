"""A small synthetic dataset covering as many edge cases as possible.

Vessels cluster around the poles, the date line and region boundaries, across midnight. Rows are
null, duplicated, late and deliberately corrupted, line numbers have gaps, and no table is sorted.
"""

from __future__ import annotations

import math
import random

from tests.builders import DEGREES_PER_METRE, T0, encode, make_encounter, sentence

PLACEHOLDER_MMSI = 999_999_999
HARBOUR = (52.005, 4.005)
OPEN_WATER = (45.5, -25.5)
DATE_LINE = (-10, 179.9995)
ORIGIN = (3e-4, -3e-4)
SITES = [
    HARBOUR,
    OPEN_WATER,
    DATE_LINE,
    (89.9992, 30),
    (-89.9992, -100),
    ORIGIN,
    (50, -20),
]
MALFORMED_LINES = [
    "",
    "   ",
    ",,,,,,",
    ",1,1,,A,13`dU0@01T0BCp0Mi1p3Q2lt0000,0*0C",
    "!AIVDM,1,1,,A,13`dU0@01T0BCp0Mi1p3Q2lt0000,",
    "!AIVDM,1,1,,A,13`dU0@01T0BCp0Mi1p3Q2lt000é,0*0c",
    "!AIVDM,1,1,,A,13`dU0@01T0BCp0Mi1p3Q2lt0000\u2028,0*0C",
    "!AIVDM,1,1,,A,,0*zz",
    "!AIVDM,1,1,,A,w3`dU0@01T,0,extra,fields*4",
    "!AIVDM,2,3,1,A,000,0*00",
    "*12!*00",
    "🚢" * 30 + "!AIVDM,1,1,,A,13`dU0@01T0BCp0Mi1p3Q2lt0000,0*0C",
    "１７０４０６７２００.５",
    "!" + "x" * 5000 + "*00",
]
COURSES = (0.0, 45.0, 135.0, 359.0, 360.0)
VESSEL_NAMES = [
    "",
    "ALPHA",
    " BRAVO  2",
    "C@D",
    "ECHO_[^]?!\"'",
    "ABCDEFGHIJKLMNOPQRST",
]


def tables() -> dict[str, list]:
    rng = random.Random(7)
    rows_by_table = {
        "position_reports": _inject_faults(_generate_reports(rng), rng),
        "log_lines": _generate_log_lines(_generate_reports(rng), rng),
        "saved_encounters": _generate_saved_encounters(rng),
        "flag_lines": _generate_flag_lines(),
        "track_requests": _generate_track_requests(rng),
    }
    for rows in rows_by_table.values():
        rng.shuffle(rows)
    return rows_by_table


def _generate_reports(rng: random.Random) -> list[dict]:
    reports = []
    for site_no, site in enumerate(SITES):
        for vessel in range(7):
            mmsi = PLACEHOLDER_MMSI if vessel == 6 else 100 * site_no + vessel + 1
            speeds = [0, 0.3, 1, 5, 8, 12, 102.3]
            if site in (HARBOUR, OPEN_WATER):
                speeds = (
                    [0, 0, 0.2, 0.4]
                    if site == HARBOUR and vessel < 4
                    else [0.5, 1, 1.5, 1.9]
                )
            rx_s = T0 - 2700 + rng.randrange(60)
            while rx_s < T0 + 2400 + 100 * vessel:
                lat, lon = _random_position_near(
                    site, 0 if rng.random() < 0.15 else 90, rng
                )
                if rng.random() < 0.02:
                    lat = rng.uniform(-80, 80)
                    lon = rng.uniform(-179, 179)
                delay_s = rng.choice([0] * 12 + [200, 900, 4000])
                reports.append(
                    {
                        "file": f"{(rx_s + delay_s - T0 + 3000) // 120:02}{rng.choice('aé')}.txt",
                        "msg_type": rng.choice([1, 2, 3, 18, 19, 9, 27]),
                        "mmsi": mmsi,
                        "rx_s": rx_s,
                        "utc_second": rng.choice([rx_s % 60, 60]),
                        "lat": lat,
                        "lon": lon,
                        "sog": float(rng.choice(speeds)),
                        "cog": rng.choice([*COURSES, rng.randrange(3600) / 10]),
                        "nav_status": rng.choice([0, 7, None]),
                    }
                )
                rx_s += rng.choice(
                    [0, 1, 30, 30, 31, 45, 60] * 15 + [300, 600, 601, 900, 1801]
                )
    rng.shuffle(reports)
    return [
        {**report, "line_no": 3 * index - 40} for index, report in enumerate(reports)
    ]


def _random_position_near(
    site: tuple[float, float], spread_m: float, rng: random.Random
) -> tuple[float, float]:
    lat = site[0] + rng.uniform(-spread_m, spread_m) * DEGREES_PER_METRE
    lon = site[1] + rng.uniform(-spread_m, spread_m) * DEGREES_PER_METRE / math.cos(
        math.radians(site[0])
    )
    return lat, (lon + 180) % 360 - 180


def _inject_faults(reports: list[dict], rng: random.Random) -> list[dict]:
    faults = [
        (name, None)
        for name in ("mmsi", "rx_s", "utc_second", "lat", "lon", "sog", "cog")
    ]
    faults += [("lat", value) for value in (0.0, 90.0, 91.0, -80.0, 80.0, -10.0)]
    faults += [("lon", value) for value in (0.0, 180.0, -180.0, 160.0, -20.0)]
    faults += [("rx_s", -61), ("rx_s", 0), ("sog", -1.0), ("cog", -5.0)]
    faults += [("mmsi", 2**40), ("mmsi", 0)]
    for report in rng.sample(reports, len(reports) // 12):
        report.update([rng.choice(faults)])
    return reports + rng.sample(reports, 100) + [reports[0]] * 50


def _generate_log_lines(reports: list[dict], rng: random.Random) -> list[tuple]:
    timestamp_formats = ["{}.000001", "{}123", "{} ", "00{}.05;", "[{}.123456]"] * 3 + [
        "",
        "",
        "",
        "clock?",
    ]
    lines = []
    for report in reports:
        file = rng.choice([report["file"]] * 30 + ["backlog.txt"] * 15 + ["stray.TXT"])
        timestamp = rng.choice(timestamp_formats).format(report["rx_s"])
        texts = [sentence(encode(**report, name=rng.choice(VESSEL_NAMES)), timestamp)]
        if rng.random() < 0.25:
            texts += _generate_other_message_lines(report, rng)
        for text in texts:
            lines.append((file, 2 * len(lines) - 25, text))
    return lines


def _generate_other_message_lines(report: dict, rng: random.Random) -> list[str]:
    fields = {
        **report,
        "part_no": rng.randrange(2),
        "name": rng.choice(VESSEL_NAMES),
        "destination": rng.choice(VESSEL_NAMES),
        "callsign": rng.choice(["", "XX1", "XX2345 "]),
        "ship_type": rng.choice([0, 30, 255]),
        "draught_m": rng.randrange(256) / 10,
        "year": rng.choice([2024] * 6 + [0, 1969, 1970, 9999, 10000]),
        "month": rng.choice([1, 1, 1, 2, 0, 13]),
        "day": rng.choice([1, 1, 1, 29, 30, 0]),
        "hour": rng.choice([0, 0, 0, 23, 24]),
        "minute": rng.choice([0, 0, 59, 60]),
        "second": rng.choice([0, 0, 59, 60]),
        "msg_type": rng.choice([4, 4, 4, 5, 5, 8, 11, 17, 21, 24, 24, 24]),
    }
    payload = encode(**fields)
    if fields["msg_type"] != 5:
        return [sentence(payload), *rng.sample(MALFORMED_LINES, rng.randrange(2))]
    first = sentence(payload[:60], framing="2,1,1,A")
    second = sentence(payload[60:], framing="2,2,1,A", fill=2)
    return rng.choice([[first, second], [first, "", second, second], [first], [second]])


def _generate_saved_encounters(rng: random.Random) -> list[dict]:
    pairs = [
        (rng.randrange(500), rng.randint(1, 11), rng.randint(1, 11)) for _ in range(300)
    ]
    pairs += [(rng.randrange(500), PLACEHOLDER_MMSI, 1000 + n) for n in range(40)]
    pairs += [(480 + n - n // 10, 2000 + n, 2001 + n) for n in range(14)] + [
        (470, 101, 2000)
    ]
    rows = []
    for batch_no, mmsi1, mmsi2 in pairs:
        lat, lon = _random_position_near(
            rng.choice([HARBOUR, DATE_LINE, ORIGIN]), 3000, rng
        )
        row = make_encounter(
            batch_no, mmsi1, mmsi2, lat=lat, lon=lon, distance_m=rng.uniform(0, 105)
        )
        rows += [row, {**row, "mmsi1": mmsi2, "mmsi2": mmsi1}][
            : rng.choice([1, 2, 2, 2])
        ]
    faults = [
        ("lat", None),
        ("lon", None),
        ("lat", 0.0),
        ("lon", -5e-05),
        ("minute_s", -60),
    ]
    faults += [("distance_m", value) for value in (None, 0.0, 100.0, 1e-300, 1e22)]
    corrupted = [
        dict([*row.items(), rng.choice(faults)]) for row in rng.sample(rows, 150)
    ]
    return (
        rows
        + corrupted
        + [make_encounter(499, 1, 2)] * 60
        + [make_encounter(499, -5, 2**62)]
    )


def _generate_flag_lines() -> list[tuple]:
    record = "Row(time=1704067200, y=52.0, x=4.0, mmsi1=1, mmsi2=2, distance=55.6)"
    lines = [
        record,
        record,
        f"  {record} ",
        f"\t{record}",
        f"{record}\u0085",
        record + record,
        record.lower(),
        record.replace("55.6", "None"),
        record.replace("52.0", "80.5"),
        record.replace("52.0", "5E1"),
        record.replace("52.0", "1e100"),
        record.replace("4.0", "0"),
        record.replace("4.0", "4."),
        record.replace("=1,", f"={'9' * 18},"),
        record.replace("=1,", f"={'9' * 19},"),
        "Row(time=1704067200L, y=-5e-05, x=-180, mmsi1=1L, mmsi2=1L, distance=1.5e+1)",
        "",
    ]
    folders = [
        "flags30",
        "flags1440",
        "flags1470",
        "flags030",
        "flags45",
        "flags60/_temporary",
    ]
    files = [
        f"a/{folder}/part-00000" for folder in [*folders, "flags", "flags1234567890"]
    ]
    files += ["flags90/part-00000", "a/flags90/part-00001"]
    return [(file, n, line) for file in files for n, line in enumerate(lines, 1)]


def _generate_track_requests(rng: random.Random) -> list[tuple]:
    vessels = [1, 2, 5, 101, 102, 103, 201, 202, 501, 502, 10, PLACEHOLDER_MMSI]
    end_times = [T0, T0, T0 + 1800, T0 - 1800 + 17, T0 + 5400 - 29, T0 + 10**6]
    requests = [
        (rng.choice(vessels), rng.choice(vessels), rng.choice(end_times))
        for _ in range(25)
    ]
    requests += [(101, 102, T0)] * 12 + [
        (101, 102, None),
        (101, None, None),
        (PLACEHOLDER_MMSI, 502, None),
    ]
    return [(request_id, *request) for request_id, request in enumerate(requests)]
