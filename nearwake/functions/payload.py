"""AIS payload layouts (ITU-R M.1371) and the SQL expressions that decode them.

Each payload character encodes six bits, a *sextet*, and the first is the message type. The rest
are unpacked eight at a time into 48-bit *words*, from which numeric fields are extracted with bit
shifts. Unlike one expression per character, this keeps Spark's generated method small enough for
the JVM to compile.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

MESSAGE_TYPES = range(1, 28)
CLASS_A_TYPES = (1, 2, 3)
CLASS_B_TYPES = (18, 19)
HEADER_BITS = 38

# Valid payload characters, ordered by their encoded value (0 to 63).
ALPHABET = "0123456789:;<=>?@ABCDEFGHIJKLMNOPQRSTUVW`abcdefghijklmnopqrstuvw"
# Java matches an enumerated character class with one table lookup, which is faster than ranges.
HAS_VALID_CHARACTERS = rf"payload RLIKE r'\A[{ALPHABET}]*\z'"
N_BITS = "6L * octet_length(payload)"

_TYPE_BITS = 6
_WORD_BITS = 48


def sextet(index: int | str) -> str:
    """Build SQL for the six-bit value of the ``payload`` character at a zero-based index."""
    # Map ASCII codes 48-87 to 0-39 and 96-119 to 40-63, evaluating the code only once.
    return f"((ascii(substr(payload, {index} + 1, 1)) + 48) % 72 + 40 & 63)"


def type_character(msg_type: int) -> str:
    """Return the first payload character for a message type."""
    return chr(ord("0") + msg_type)


def build_unpacking_steps(
    locations: Iterable[tuple[Field, Iterable[int]]],
) -> list[dict[str, str]]:
    """Build successive projections that unpack the word columns for the given fields and types.

    Each row loads only the words that its message type requires.
    """
    word_types: dict[int, set[int]] = {}
    for field, types in locations:
        for index in field.words:
            word_types.setdefault(index, set()).update(types)
    steps = {
        _word_column(i): _unpack_word(i, sorted(types))
        for i, types in word_types.items()
    }
    return [
        dict(zip(steps, step, strict=True))
        for step in zip(*steps.values(), strict=True)
    ]


def _word_column(index: int) -> str:
    return f"_word{index}"


def _unpack_word(index: int, types: Iterable[int]) -> list[str]:
    """Build SQL steps that load eight ASCII codes as a bigint and pack their sextets in 48 bits."""
    word = _word_column(index)
    ascii_codes = f"rpad(substr(CAST(payload AS BINARY), {8 * index + 2}, 8), 8)"
    # A sextet is (code + 16) modulo 64, minus 8 if bits 5 and 6 of the code are both set.
    correction = f"shiftright({word}, 2) & shiftright({word}, 3) & {0x0808080808080808}"
    sextets = f"({word} & {0x3F3F3F3F3F3F3F3F}) + {0x1010101010101010} - ({correction})"
    raw_word = f"CAST(conv(hex({ascii_codes}), 16, -10) AS BIGINT)"
    if index not in MMSI.words:
        raw_word = f"IF({is_type(types)}, {raw_word}, NULL)"
    return [
        f"coalesce({raw_word}, 0)",
        sextets,
        f"shiftright({word} & {0x3F003F003F003F00}, 2) | {word} & {0x003F003F003F003F}",
        f"shiftright({word} & {0x0FFF00000FFF0000}, 4) | {word} & {0x00000FFF00000FFF}",
        f"shiftright({word} & {0x00FFFFFF00000000}, 8) | {word} & {0x0000000000FFFFFF}",
    ]


@dataclass(frozen=True)
class NumericField:
    """An integer field, fixed-point if ``per_unit`` is set. ``part`` restricts it to a part_no."""

    offset: int
    width: int
    per_unit: int | None = None
    signed: bool = False
    part: int | None = None

    @property
    def words(self) -> range:
        start = self.offset - _TYPE_BITS
        return range(start // _WORD_BITS, (start + self.width - 1) // _WORD_BITS + 1)

    def sql(self) -> str:
        # Left-align the field in a bigint so that an arithmetic right shift sign-extends it.
        left_shift = 64 - _WORD_BITS + (self.offset - _TYPE_BITS) % _WORD_BITS
        aligned = f"shiftleft({_word_column(self.words[0])}, {left_shift})"
        if len(self.words) > 1:
            next_word = f"shiftleft({_word_column(self.words[1])}, {64 - _WORD_BITS})"
            aligned += f" | shiftrightunsigned({next_word}, {64 - left_shift})"
        shift_fn = "shiftright" if self.signed else "shiftrightunsigned"
        raw = f"{shift_fn}({aligned}, {64 - self.width})"
        return f"{raw} / {self.per_unit}D" if self.per_unit else f"CAST({raw} AS INT)"


@dataclass(frozen=True)
class TimestampField:
    """A UTC timestamp decoded to Unix seconds; null if invalid or outside years 1970 to 9999."""

    year: NumericField
    month: NumericField
    day: NumericField
    hour: NumericField
    minute: NumericField
    second: NumericField
    part: int | None = None

    @property
    def words(self) -> range:
        return range(self.year.words.start, self.second.words.stop)

    def sql(self) -> str:
        fields = (self.year, self.month, self.day, self.hour, self.minute, self.second)
        timestamp = (
            f"try_make_timestamp({', '.join(field.sql() for field in fields)}, 'UTC')"
        )
        in_range = (
            f"{self.year.sql()} BETWEEN 1970 AND 9999 AND {self.second.sql()} < 60"
        )
        return f"IF({in_range}, unix_seconds({timestamp}), NULL)"


@dataclass(frozen=True)
class TextField:
    """Six-bit text decoded directly from the payload, with trailing ``@`` and spaces trimmed."""

    offset: int
    width: int
    part: int | None = None
    words = range(0)

    def sql(self) -> str:
        start, bit_offset = divmod(self.offset, 6)
        sextet_pair = f"shiftleft({sextet('i')}, 6) | {sextet('i + 1')}"
        # Values 0-31 map to ASCII 64-95, and values 32-63 are unchanged.
        char = f"chr((shiftright({sextet_pair}, {6 - bit_offset}) + 32 & 63) + 32)"
        chars = (
            f"transform(sequence({start}, {start + self.width // 6 - 1}), i -> {char})"
        )
        return f"trim(TRAILING '@ ' FROM array_join({chars}, ''))"


Field = NumericField | TimestampField | TextField


def _fine_position(offset: int) -> dict[str, Field]:
    return {
        "lon": NumericField(offset, 28, 600_000, signed=True),
        "lat": NumericField(offset + 28, 27, 600_000, signed=True),
    }


def _coarse_position(offset: int) -> dict[str, Field]:
    return {
        "lon": NumericField(offset, 18, 600, signed=True),
        "lat": NumericField(offset + 18, 17, 600, signed=True),
    }


MMSI = NumericField(8, 30)

# Minimum and maximum payload length in bits by message type; other types only need the header.
PAYLOAD_BITS: dict[tuple[int, ...], tuple[int, int | None]] = {
    (1, 2, 3, 4, 9, 11, 18): (168, 168),
    (5,): (424, None),
    (17,): (80, 816),
    (19,): (312, 312),
    (21,): (272, 360),
    (24,): (160, 168),
    (27,): (96, 96),
}

# Bit offset and width of each field, by message type.
LAYOUTS: list[tuple[tuple[int, ...], dict[str, Field]]] = [
    (
        (1, 2, 3),
        {
            "nav_status": NumericField(38, 4),
            "rot_raw": NumericField(42, 8, signed=True),
            "sog": NumericField(50, 10, 10),
            **_fine_position(61),
            "cog": NumericField(116, 12, 10),
            "heading": NumericField(128, 9),
            "utc_second": NumericField(137, 6),
        },
    ),
    (
        (4, 11),
        {
            "station_s": TimestampField(
                year=NumericField(38, 14),
                month=NumericField(52, 4),
                day=NumericField(56, 5),
                hour=NumericField(61, 5),
                minute=NumericField(66, 6),
                second=NumericField(72, 6),
            ),
            **_fine_position(79),
        },
    ),
    (
        (9,),
        {
            "altitude": NumericField(38, 12),
            "sog": NumericField(50, 10, 1),
            **_fine_position(61),
            "cog": NumericField(116, 12, 10),
            "utc_second": NumericField(128, 6),
        },
    ),
    ((17,), _coarse_position(40)),
    (
        (18, 19),
        {
            "sog": NumericField(46, 10, 10),
            **_fine_position(57),
            "cog": NumericField(112, 12, 10),
            "heading": NumericField(124, 9),
            "utc_second": NumericField(133, 6),
        },
    ),
    ((19,), {"name": TextField(143, 120), "ship_type": NumericField(263, 8)}),
    (
        (21,),
        {
            "aid_type": NumericField(38, 5),
            "name": TextField(43, 120),
            **_fine_position(164),
            "utc_second": NumericField(253, 6),
        },
    ),
    (
        (24,),
        {
            "part_no": NumericField(38, 2),
            "name": TextField(40, 120, part=0),
            "ship_type": NumericField(40, 8, part=1),
            "callsign": TextField(90, 42, part=1),
        },
    ),
    (
        (27,),
        {
            "nav_status": NumericField(40, 4),
            **_coarse_position(44),
            "sog": NumericField(79, 6, 1),
            "cog": NumericField(85, 9, 1),
        },
    ),
]

# Type 5 messages span two lines, so their fields are only decoded after reassembly.
VOYAGE_TYPE = 5
VOYAGE_LAYOUT: dict[str, Field] = {
    "callsign": TextField(70, 42),
    "name": TextField(112, 120),
    "ship_type": NumericField(232, 8),
    "draught_m": NumericField(294, 8, 10),
    "destination": TextField(302, 120),
}


def types_with_fields(*names: str) -> tuple[int, ...]:
    """Return the message types that contain all the named fields."""
    return tuple(
        msg_type
        for msg_type in MESSAGE_TYPES
        if all(field_locations(name, [msg_type]) for name in names)
    )


def field_locations(name: str, types: Iterable[int]) -> dict[Field, list[int]]:
    """Map each payload location of the named field to the given message types that use it."""
    requested = set(types)
    result: dict[Field, list[int]] = {}
    for layout_types, fields in LAYOUTS:
        if name in fields and requested.intersection(layout_types):
            result.setdefault(fields[name], []).extend(
                sorted(requested.intersection(layout_types))
            )
    return result


def is_type(types: Iterable[int]) -> str:
    return f"msg_type IN ({', '.join(map(str, types))})"


def decode_field_by_type(locations: dict[Field, list[int]]) -> str:
    """Build a CASE expression that decodes a field by ``msg_type``; null if no branch matches."""
    part_no = f"(shiftright({sextet(6)}, 2) & 3)"
    branches = []
    for field, types in locations.items():
        part_check = "" if field.part is None else f" AND {part_no} = {field.part}"
        branches.append(f"WHEN {is_type(types)}{part_check} THEN {field.sql()}")
    return f"CASE {' '.join(branches)} END"


def has_valid_length() -> str:
    """Build a predicate that validates the ``payload`` length for the row's ``msg_type``."""
    branches = []
    for types, (min_bits, max_bits) in PAYLOAD_BITS.items():
        max_check = f" AND {N_BITS} <= {max_bits}" if max_bits else ""
        branches.append(f"WHEN {is_type(types)} THEN {N_BITS} >= {min_bits}{max_check}")
    return f"CASE {' '.join(branches)} ELSE {N_BITS} >= {HEADER_BITS} END"
