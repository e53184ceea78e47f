"""Render canonical turns as training text with a loss mask, and parse that text back into turns."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import batched, groupby, product
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationflow.session import ship_package

# Opening and closing turn markers for each common role.
ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}

_REGEX_GROUPS = ("marker", "role", "text")
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


@dataclass(frozen=True)
class ChatTemplate:
    r"""Control strings that delimit turns. Roles not in ``markers`` are written by name using ``other_role``.

    Escaping inserts a backslash after the first character of a control string, as in ``<\/s>``, and doubles
    existing backslashes. This prevents turn injection and is fully reversible.
    """

    begin: str = "<s>"
    markers: Mapping[str, tuple[str, str]] = field(default_factory=ROLE_MARKERS.copy)
    other_role: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        controls = self.controls
        has_overlap = any(
            (left != right and right in left)
            or any(right.startswith(left[i:]) for i in range(1, len(left)))
            for left, right in product(controls, repeat=2)
        )
        if (
            has_overlap
            or len(set(controls)) < len(controls)
            or any(len(c) < 2 or "\\" in c for c in controls)
        ):
            raise ValueError(
                "control strings need two characters or more and no backslash, and must not overlap"
            )

    @property
    def controls(self) -> list[str]:
        """All control strings used by the template."""
        return [
            self.begin,
            *(marker for pair in self.markers.values() for marker in pair),
            *self.other_role,
        ]

    def escape(self, text: Column) -> Column:
        """Escape control strings and backslashes in ``text``."""
        return F.regexp_replace(
            text, rf"(?s)(?=\\|{_alternation_pattern(self.controls)}).", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        """Restore the original text from the output of ``escape``."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def frame(self, role: Column) -> tuple[Column, Column]:
        """Return the prefix and suffix for a turn with the given role."""
        opening, separator, closing = map(F.lit, self.other_role)
        prefixes = [
            F.when(role == name, pair[0]) for name, pair in self.markers.items()
        ]
        suffixes = [
            F.when(role == name, pair[1]) for name, pair in self.markers.items()
        ]
        return F.coalesce(
            *prefixes, F.concat(opening, self.escape(role), separator)
        ), F.coalesce(*suffixes, closing)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns, each with ``role`` and ``text``."""
        opening, separator, closing = self.other_role
        prefixes = _alternation_pattern(pair[0] for pair in self.markers.values())
        suffixes = _alternation_pattern(
            [*(pair[1] for pair in self.markers.values()), closing]
        )
        pattern = F.lit(
            f"(?s)(?:({prefixes})|{re.escape(opening)}(.*?){re.escape(separator)})(.*?)(?:{suffixes})"
        )
        groups = [
            F.regexp_extract_all(formatted, pattern, i).alias(name)
            for i, name in enumerate(_REGEX_GROUPS, 1)
        ]

        def to_turn(match: Column) -> Column:
            role_cases = [
                F.when(match.marker == pair[0], name)
                for name, pair in self.markers.items()
            ]
            role = F.coalesce(*role_cases, self.unescape(match.role))
            return F.struct(role.alias("role"), self.unescape(match.text).alias("text"))

        return F.transform(F.arrays_zip(*groups), to_turn)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_positions: int = 1024,
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Render the output of ``normalize_turns`` as ``conv_id``, ``part``, ``formatted`` and ``loss_spans``.

    ``loss_spans`` are the half-open code-point ranges of ``formatted`` that contain text from the trained roles.
    A typical conversation produces one row. Longer ones are split at turn boundaries, every ``part_positions``
    positions and ``part_chars`` characters, to distribute them across tasks and rows; ``part`` is the sort key.

    Turns are ordered by position, nulls last, with ties broken by place, role and text. Duplicate turns are kept,
    and turns with a null ``conv_id`` form one conversation. Empty input produces an empty result.
    """
    prefix, suffix = template.frame(F.col("role"))
    block = F.coalesce(F.expr(f"position div {part_positions}"), F.lit(2**63 - 1))
    text_cols = [
        prefix.alias("before"),
        template.escape(F.col("text")).alias("text"),
        suffix.alias("after"),
    ]
    df = turns.select(
        "conv_id", block.alias("block"), "position", "place", "role", *text_cols
    )

    rendered = F.concat("before", "text", "after")
    window = Window.partitionBy("conv_id", "block").orderBy(
        "position", "place", "role", "text"
    )
    offset = F.sum(F.length(rendered)).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.length(rendered)
    start = F.col("offset") + F.length("before")
    span = F.struct(start.alias("start"), (start + F.length("text")).alias("end"))
    parts = df.withColumn("offset", offset).groupBy(
        "conv_id", "block", F.expr(f"offset div {part_chars} AS piece")
    )
    parts = parts.agg(
        (len(template.begin) - F.min("offset")).alias("shift"),
        F.sort_array(
            F.collect_list(F.struct("offset", rendered.alias("written")))
        ).written.alias("written"),
        F.sort_array(
            F.collect_list(F.when(F.col("role").isin(*template.trained_roles), span))
        ).alias("spans"),
    )
    loss_spans = F.expr(
        "transform(spans, span -> struct(span.start + shift AS start, span.end + shift AS end))"
    )
    return parts.select(
        "conv_id",
        F.struct("block", "piece").alias("part"),
        F.concat(F.lit(template.begin), F.array_join("written", "")).alias("formatted"),
        loss_spans.alias("loss_spans"),
    )


def audit_formatted_conversations(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation counts and checksums of the parsed turns and the text in the loss spans.

    Returns ``n_turns``, ``turns_sha256`` (of role, newline, text, newline for each turn), ``loss_chars`` and
    ``loss_sha256`` (of the loss spans, unescaped and concatenated), and ``formatted_chars``. Parts are parsed
    in parallel. SHA-256 is sequential, so each conversation's parts are then hashed incrementally, in order.
    """
    ship_package(parts.sparkSession)
    formatted = F.col("formatted")
    lines = F.transform(
        template.parse(formatted),
        lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit("")),
    )
    masked = F.transform(
        "loss_spans",
        lambda s: template.unescape(formatted.substr(s.start + 1, s.end - s.start)),
    )
    parsed_df = parts.select(
        "conv_id",
        "part",
        lines.alias("turns"),
        F.array_join(masked, "").alias("loss"),
        F.length(formatted).alias("n"),
    )
    sorted_df = parsed_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    schema = StructType([parts.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)])
    return sorted_df.mapInArrow(
        partial(_digest_batches, schema=to_arrow_schema(schema)), schema
    )


def _digest_batches(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    parts = (row for batch in batches for row in batch.to_pylist())
    results = (
        _digest_conversation(*conversation)
        for conversation in groupby(parts, itemgetter("conv_id"))
    )
    for rows in batched(results, 10_000):
        yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)


def _digest_conversation(conv_id: object, parts: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for part in parts:
        turns_hash.update("".join(part["turns"]).encode())
        loss_hash.update(part["loss"].encode())
        n_turns += len(part["turns"])
        loss_chars += len(part["loss"])
        formatted_chars += part["n"]
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _alternation_pattern(strings: Iterable[str]) -> str:
    return "|".join(map(re.escape, strings)) or "(?!)"
