"""Normalize prompt, instruction and message records in various layouts to a canonical turn schema.

A record's schema *fingerprint* is a hash of its leaf JSON paths. Layouts are matched once per distinct
fingerprint, and each record is then converted using its matched layout. Layouts are declarative definitions
that are compiled to Spark expressions.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.errors import DataQualityError
from stationflow.llm.frames import with_computed_columns
from stationflow.llm.runtime import settle
from stationflow.session import BROADCAST_ROWS


@dataclass(frozen=True)
class Fields:
    """One turn with a fixed role: the value at ``path`` and any non-empty ``extras``, separated by blank lines."""

    role: str
    path: str
    extras: tuple[str, ...] = ()
    required: bool = True

    @property
    def needs(self) -> list[str]:
        """The JSON paths required to match this layout."""
        return [self.path] if self.required else []

    def turns(self, record: Column) -> Column:
        """Return a single-turn array, or null if the turn is optional and its value is missing or null."""
        main_text, *extras = (
            _extract_text(record, path) for path in (self.path, *self.extras)
        )
        text = F.concat_ws(
            "\n\n", main_text, *(F.nullif(extra, F.lit("")) for extra in extras)
        )
        return F.when(
            main_text.isNotNull() | self.required,
            F.array(_turn_struct(F.lit(self.role), text)),
        )


@dataclass(frozen=True)
class Messages:
    """One turn for each object in the array at ``path``, or for the record itself if ``path`` is None."""

    path: str | None
    role: str
    text: str
    renamed_roles: Mapping[str, str] = field(default_factory=dict)

    @property
    def needs(self) -> list[str]:
        """The JSON paths required to match this layout."""
        return [
            name if self.path is None else f"{self.path}[].{name}"
            for name in (self.role, self.text)
        ]

    def turns(self, record: Column) -> Column:
        """Return an array of turns in message order."""

        def to_turn(message: Column) -> Column:
            role = _extract_text(message, self.role)
            role_cases = (
                F.when(role == old, new) for old, new in self.renamed_roles.items()
            )
            return _turn_struct(
                F.coalesce(*role_cases, role), _extract_text(message, self.text)
            )

        if self.path is None:
            return F.array(to_turn(record))
        return F.transform(
            F.try_variant_get(record, f"$.{self.path}", "array<variant>"), to_turn
        )


Layouts = Mapping[str, Sequence[Fields | Messages]]

_SYSTEM = Fields("system", "system", required=False)

# Layouts of common public chat and instruction datasets. The first matching layout is used.
LAYOUTS: Layouts = {
    "messages": [_SYSTEM, Messages("messages", "role", "content")],
    "dialogue": [
        _SYSTEM,
        Messages(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ],
    "instruction": [
        _SYSTEM,
        Fields("user", "instruction", extras=("input",)),
        Fields("assistant", "output"),
    ],
    "completion": [
        _SYSTEM,
        Fields("user", "prompt"),
        Fields("assistant", "completion"),
    ],
    "response": [_SYSTEM, Fields("user", "prompt"), Fields("assistant", "response")],
    "question": [
        _SYSTEM,
        Fields("user", "question", extras=("context",)),
        Fields("assistant", "answer"),
    ],
    "single_turn": [Messages(None, "role", "text")],
}


def to_json_record(*fields: Column | str) -> Column:
    """Serialize flat or nested columns as one JSON record. Null fields are included to preserve their paths."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def layout_catalogue(records: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Return ``paths``, ``n_records`` and ``layout`` for each schema ``fingerprint`` in the JSON ``record`` column.

    ``layout`` is null if no layout matches. This includes null or malformed JSON, which has no paths, and
    input beyond Spark's JSON parser limits: a record over 128 MB, or a string of over 20 million characters.
    """
    grouped = _with_schema_fingerprint(records.select("record")).groupBy(
        "fingerprint", "paths"
    )
    layout_cases = (
        F.when(
            F.forall(F.lit([path for spec in specs for path in spec.needs]), _has_path),
            name,
        )
        for name, specs in layouts.items()
    )
    return grouped.agg(F.count("*").alias("n_records")).withColumn(
        "layout", F.coalesce(*layout_cases)
    )


def normalize_turns(
    records: DataFrame, layouts: Layouts = LAYOUTS, skip_unknown: bool = False
) -> DataFrame:
    """Convert rows of ``conv_id``, ``position`` and a JSON ``record`` to one row per turn.

    The result has ``conv_id``, ``position``, ``place`` (zero-based index within the record), ``role`` and
    ``text``; other columns are dropped. A conversation may span several records, ordered by ``position``. Null
    roles and texts become empty strings, null IDs and positions stay null, and records are not deduplicated.
    Records that match no layout raise ``DataQualityError`` listing their paths, unless ``skip_unknown`` is set.
    """
    catalogue = settle(layout_catalogue(records, layouts))
    if not skip_unknown and (
        unmatched := catalogue.filter(F.col("layout").isNull()).take(3)
    ):
        raise DataQualityError(
            f"no layout fits records with these paths: {[row.paths for row in unmatched]}"
        )
    lookup_df = catalogue.filter(F.col("layout").isNotNull()).select(
        "fingerprint", "layout"
    )
    lookup_df = lookup_df.hint(
        "broadcast" if catalogue.count() <= BROADCAST_ROWS else "merge"
    )
    df = _with_schema_fingerprint(records.select("conv_id", "position", "record")).join(
        lookup_df, "fingerprint"
    )
    turn_cases = (
        F.when(
            F.col("layout") == name,
            F.concat(*(F.coalesce(s.turns(F.col("record")), F.array()) for s in specs)),
        )
        for name, specs in layouts.items()
    )
    turns = F.posexplode(F.coalesce(*turn_cases)).alias("place", "turn")
    df = df.withColumn("record", F.try_parse_json("record")).select(
        "conv_id", "position", turns
    )
    return df.select("conv_id", "position", "place", "turn.role", "turn.text")


def _with_schema_fingerprint(records: DataFrame) -> DataFrame:
    # Treat records that Spark cannot parse as unknown; otherwise they would be converted to empty turns.
    valid_json = F.when(
        F.try_parse_json("record").isNotNull(), F.make_valid_utf8("record")
    ).otherwise("null")

    def list_paths(texts: pa.Array) -> list[pa.Array]:
        values = (
            json.JSONDecoder().raw_decode(text.lstrip())[0]
            for text in texts.to_pylist()
        )
        return [
            pa.array(
                [sorted(set(_iter_json_paths(value))) for value in values],
                pa.list_(pa.string()),
            )
        ]

    paths_df = with_computed_columns(
        records, valid_json, "paths array<string>", list_paths
    )
    return paths_df.withColumn("fingerprint", F.sha2(F.to_json("paths"), 256))


def _iter_json_paths(value: Any, path: str = "") -> Iterator[str]:
    if isinstance(value, dict):
        for key, child in value.items():
            segment = key if key.replace("-", "_").isidentifier() else json.dumps(key)
            yield from _iter_json_paths(child, f"{path}.{segment}" if path else segment)
    elif isinstance(value, list):
        for child in value:
            yield from _iter_json_paths(child, f"{path}[]")
    elif path:
        yield path


def _has_path(path: Column) -> Column:
    return F.array_contains("paths", path)


def _extract_text(value: Column, path: str) -> Column:
    return F.try_variant_get(value, f"$.{path}", "string")


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )
