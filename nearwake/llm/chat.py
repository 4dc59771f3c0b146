"""Formatting conversations of typed content parts for training, in built-in functions.

A turn's content is an array of ``PART`` structs. A visitor turns each part into escaped text or a
placeholder, and notes what each placeholder refers to and how many tokens it will expand to.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearwake.llm.columns import let, prefix_scan
from nearwake.operators.frames import aggregate, evaluate_once
from nearwake.operators.joins import join_lookup
from nearwake.operators.ordered import window_over_ranges, running_sum
from nearwake.workspace import ScratchSpace

PART_SCHEMA = (
    "struct<type: string, text: string, uri: string, "
    "width: int, height: int, seconds: double, pages: int>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings: those that mark turns and attachments, and others to keep out of texts.

    A control string inside a text gets a backslash after its first character, and so does one that
    already has backslashes there. All other text stays as it is, and the change can be undone.
    """

    turn_start: str = "<|turn|>"
    body_start: str = "<|body|>"
    turn_end: str = "<|end|>"
    image: str = "<|image|>"
    audio: str = "<|audio|>"
    document: str = "<|document|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        endings = self._endings()
        barred = {*endings, "\\", "\n"}
        rests = [rest for group in endings.values() for rest in group]
        if len(barred) < len(endings) + 2 or any(
            not rest or barred & {*rest} for rest in rests
        ):
            raise ValueError(
                "control strings need two characters, and may hold no backslash, no line feed and, "
                "after their start, no character that one of them starts with"
            )

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(F.coalesce(text, F.lit("")), self._opening(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._opening() + r"\\", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """The ``role`` and unescaped ``text`` of each turn of a formatted conversation."""

        def read(turn: Column) -> Column:
            pieces = F.split(turn, _escape_regex(self.body_start), 2)
            body = F.substring_index(pieces[1], self.turn_end, 1)
            return F.struct(
                self.unescape(pieces[0]).alias("role"),
                self.unescape(body).alias("text"),
            )

        return F.transform(
            F.array_remove(F.split(formatted, _escape_regex(self.turn_start)), ""), read
        )

    def read_spans(self, formatted: Column, spans: Column) -> Column:
        """The unescaped text under each span."""
        return F.transform(
            spans,
            lambda at: self.unescape(formatted.substr(at.start + 1, at.end - at.start)),
        )

    def _endings(self) -> dict[str, list[str]]:
        *marks, reserved = astuple(self)
        endings = defaultdict(list)
        for control in (*marks, *reserved):
            endings[control[:1]].append(control[1:])
        return endings

    def _opening(self) -> str:
        """A pattern for the first character of a control string, escaped or not."""
        choices = (
            rf"{_escape_regex(first)}(?=\\*+(?:{'|'.join(map(_escape_regex, rests))}))"
            for first, rests in self._endings().items()
        )
        return f"({'|'.join(choices)})"


@dataclass(frozen=True)
class PartVisitor:
    """What each type of part becomes. Subclass it for a model that counts tokens differently."""

    template: ChatTemplate = ChatTemplate()
    patch_pixels: int = 28
    tokens_per_second: float = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """The part's ``text`` in the output and, for an attachment, ``type, uri, n_tokens``."""
        return (
            F.when(part["type"] == "image", self.visit_image(part))
            .when(part["type"] == "audio", self.visit_audio(part))
            .when(part["type"] == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        nothing = F.lit(None).cast("string")
        return _build_fragment(
            self.template.escape(part["text"]), nothing, nothing, F.lit(0)
        )

    def visit_image(self, part: Column) -> Column:
        across, down = (
            F.ceil(part[side] / self.patch_pixels) for side in ("width", "height")
        )
        return self.placeholder(
            self.template.image, part, F.greatest(across, F.lit(0)) * down
        )

    def visit_audio(self, part: Column) -> Column:
        frames = F.ceil(part["seconds"] * self.tokens_per_second).try_cast("int")
        return self.placeholder(self.template.audio, part, frames)

    def visit_document(self, part: Column) -> Column:
        tokens = part["pages"].cast("bigint") * self.tokens_per_page
        return self.placeholder(self.template.document, part, tokens)

    def placeholder(self, mark: str, part: Column, n_tokens: Column) -> Column:
        """An attachment takes one token at least, and just that if its size is not known."""
        return _build_fragment(
            F.lit(mark), part["type"], part["uri"], F.greatest(n_tokens, F.lit(1))
        )


def text_parts(text: str = "text") -> Column:
    """The content of a turn that is a plain text."""
    unused = [F.lit(None)] * 5
    return F.array(F.struct(F.lit("text"), F.col(text), *unused).cast(PART_SCHEMA))


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor | None = None,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_segment: int = 512,
) -> DataFrame:
    """Format rows of ``conv_id, turn, role, parts`` as training texts; other columns are ignored.

    No row of the result holds more than ``turns_per_segment`` turns. There is one per ``conv_id``
    and ``segment``, the turn number divided by that size. Where repeated or missing numbers crowd a
    segment, it goes on in further rows, which ``sequel`` counts from 0. A row has:

    - ``formatted``: per turn the start mark, role, body mark, parts with line feeds between them,
      end mark and a line feed; and ``n_turns``
    - ``loss_spans``: the ``start`` and exclusive ``end`` of each body of a trained role
    - ``attachments``: ``type, uri, n_tokens`` and ``start`` of each placeholder, in order; and
      their sum ``attachment_tokens``

    Positions count code points. Null roles, texts and parts are empty, and a part of unknown type
    is text. Rows with a null ``conv_id`` are one conversation. Unnumbered turns are its null
    segment, which comes last. Turns of one number are ordered by role and text, and all are kept.
    """
    visitor = visitor or PartVisitor()
    template = visitor.template
    parts = F.coalesce(F.array_compact("parts"), F.array())
    segment = f"(turn - pmod(turn, {turns_per_segment})) DIV {turns_per_segment}"
    visited = turns.select(
        F.expr(f"struct(conv_id, {segment} AS segment) AS place"),
        "turn",
        template.escape(F.col("role")).alias("role"),
        F.coalesce(F.col("role").isin(*trained_roles), F.lit(False)).alias("trained"),
        F.transform(parts, lambda part: visitor.visit(part)).alias("pieces"),
    )
    pieces = F.col("pieces")
    attached = F.zip_with(
        pieces,
        _start_offsets(F.transform(pieces, lambda piece: F.length(piece["text"]) + 1)),
        lambda piece, start: piece.dropFields("text").withField("start", start),
    )
    rendered = F.struct(
        "turn",
        "role",
        F.array_join("pieces.text", "\n").alias("body"),
        "trained",
        F.filter(attached, lambda piece: piece["type"].isNotNull()).alias(
            "attachments"
        ),
    )
    placed = evaluate_once(visited, "pieces").select("place", rendered.alias("turn"))
    sizes = aggregate(visited, ["place"], "count(*) AS n_turns")
    segments = aggregate(
        _split_oversized_segments(placed, sizes, turns_per_segment),
        ["place", "sequel"],
        "sort_array(collect_list(turn)) AS turns",
    )
    return _assemble_segments(segments, template)


def digest_conversations(
    segments: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Read :func:`format_conversations` back, to prove that it lost nothing: a row per ``conv_id``.

    ``turns_sha256`` digests each turn's role and text, each ended by a line feed. ``loss_sha256``
    digests the unescaped text under the loss spans, which is ``loss_chars`` long. An empty table
    gives no rows.
    """
    template = template or ChatTemplate()
    formatted = F.col("formatted")
    listed = F.transform(
        template.read_turns(formatted),
        lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit("")),
    )
    read_back = F.struct(
        F.isnull("segment"),
        "segment",
        "sequel",
        listed.alias("turns"),
        template.read_spans(formatted, F.col("loss_spans")).alias("trained"),
    )
    segments = evaluate_once(segments, "formatted")
    # One digest covers a whole conversation, so its segments have to meet here.
    whole = aggregate(
        segments.withColumn("read_back", read_back),
        ["conv_id"],
        "sort_array(collect_list(read_back)) AS segments",
        "sum(length(formatted)) AS formatted_chars",
        "sum(size(attachments)) AS n_attachments",
        "sum(attachment_tokens) AS attachment_tokens",
    )
    trained = "array_join(flatten(segments.trained), '')"
    return whole.selectExpr(
        "conv_id",
        "bigint(size(flatten(segments.turns))) AS n_turns",
        "sha2(array_join(flatten(segments.turns), ''), 256) AS turns_sha256",
        f"bigint(length({trained})) AS loss_chars",
        f"sha2({trained}, 256) AS loss_sha256",
        "formatted_chars",
        "n_attachments",
        "attachment_tokens",
    )


def _split_oversized_segments(
    turns: DataFrame, sizes: DataFrame, limit: int
) -> DataFrame:
    """Number the runs of ``limit`` turns in each ``place``. Only crowded places need ranking."""
    first = "0L AS sequel"
    with ScratchSpace() as scratch:
        crowded = scratch.keep(sizes.filter(f"n_turns > {limit}"))
        if crowded.isEmpty():
            return turns.selectExpr("*", first)
        marked = join_lookup(turns, crowded, ["place"], ["turn"], "left")
        # A stored row number lets even identical turns fall into different ranges.
        crowd = marked.filter("n_turns IS NOT NULL")
        crowd = scratch.keep(
            crowd.withColumn("row_no", F.monotonically_increasing_id())
        )
        ranked = window_over_ranges(
            crowd, ["place"], ["turn", "row_no"], rank=running_sum("1")
        )
    roomy = marked.filter("n_turns IS NULL").selectExpr("place", "turn", first)
    return roomy.union(ranked.selectExpr("place", "turn", f"(rank - 1) DIV {limit}"))


def _assemble_segments(segments: DataFrame, template: ChatTemplate) -> DataFrame:
    def written(turn: Column) -> Column:
        marks = map(
            F.lit, (template.turn_start, template.body_start, f"{template.turn_end}\n")
        )
        opening, middle, closing = marks
        return F.concat(opening, turn.role, middle, turn.body, closing)

    def placed(turn: Column, start: Column) -> Column:
        start += F.length(turn.role) + len(template.turn_start + template.body_start)
        moved = F.transform(
            turn.attachments, lambda one: one.withField("start", start + one.start)
        )
        span = F.struct(
            start.alias("start"), (start + F.length(turn.body)).alias("end")
        )
        return F.struct(
            F.when(turn.trained, span).alias("loss"), moved.alias("attachments")
        )

    texts = evaluate_once(
        segments.withColumn("texts", F.transform("turns", written)), "texts"
    )
    starts = _start_offsets(F.transform("texts", lambda text: F.length(text)))
    laid_out = texts.withColumn("turns", F.zip_with("turns", starts, placed))
    return evaluate_once(laid_out, "turns").selectExpr(
        "place.*",
        "sequel",
        "bigint(size(turns)) AS n_turns",
        "array_join(texts, '') AS formatted",
        "array_compact(turns.loss) AS loss_spans",
        "flatten(turns.attachments) AS attachments",
        "aggregate(flatten(turns.attachments), 0L, (n, a) -> n + a.n_tokens) AS attachment_tokens",
    )


def _build_fragment(
    text: Column, kind: Column, uri: Column, n_tokens: Column
) -> Column:
    fields = {
        "text": text,
        "type": kind,
        "uri": uri,
        "n_tokens": n_tokens.cast("bigint"),
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _start_offsets(lengths: Column) -> Column:
    """Where each of several strings of these lengths starts when they are joined."""
    return let(
        lengths,
        lambda sizes: F.zip_with(
            prefix_scan(sizes, lambda a, b: a + b), sizes, lambda end, n: end - n
        ),
    )


def _escape_regex(text: str) -> str:
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)
