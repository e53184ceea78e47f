"""Convert archived feed files to bronze rows without data loss, keeping all primitive values as strings."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationflow.functions.columns import to_aliased_columns
from stationflow.functions.parsing import parse_timestamp
from stationflow.operators.documents import filter_files_by_prefix, parse_documents
from stationflow.operators.rows import with_columns_evaluated_once
from stationflow.schemas import BRONZE_LINEAGE, POLL_METADATA, Feed

NO_STATION_INDEX = -1
NEW_FIELD = "new_field"
WRONG_SHAPE = "wrong_shape"
UNREADABLE_FILE = "unreadable_file"

# Stations are first read as JSON strings so that one malformed element does not affect the others.
ENVELOPE_SCHEMA = """
    fetched_at: string, feed_last_updated: string, version: string, git_sha: string,
    payload: struct<last_updated: string, data: struct<stations: array<string>>>
"""

# Expected fields at each nesting level down to the stations array. The last field of each level contains the next level.
_ENVELOPE_FIELDS = {
    "root": ("fetched_at", "feed_last_updated", "version", "git_sha", "payload"),
    "payload": ("last_updated", "ttl", "data"),
    "data": ("stations",),
}

# Matches a numeric field value with a fraction or exponent. In valid JSON, a quote not preceded by one of the
# lookbehind characters closes a string, so the colon after it cannot be inside a string.
_DECIMAL_VALUE_PATTERN = r'("(?<=[^\\\s,:\[{]")\s*+:)\s*+(?=-?\d++[.eE])(-?(?:0|[1-9]\d*+)(?:\.\d+)?(?:[eE][+-]?\d+)?)'
# An opening brace directly after a quote can only occur inside a string.
_QUOTED_BRACE_PATTERN = r'"(?=\{|\\u007[bB])'

# Column metadata key that stores the source field name of a column added by schema evolution.
SOURCE_FIELD = "feed_field"
_METADATA_COLUMNS = ("station_index", *POLL_METADATA, *BRONZE_LINEAGE)


def parse_feed_polls(files: DataFrame, feed: Feed) -> DataFrame:
    """Parse each feed file into one row with its envelope fields and ``stations`` as an array of JSON strings.

    An element starts with a brace only if it is an object. ``envelope_misfits`` stores, as JSON, any envelope
    content that does not match the expected schema.
    """
    # Quote decimals to preserve their original formatting; the parser would otherwise serialize 40.70 as 40.7.
    quoted_df = with_columns_evaluated_once(
        filter_files_by_prefix(files, feed.name),
        text=F.regexp_replace("body", _DECIMAL_VALUE_PATTERN, '$1"$2"'),
    )
    json_text = F.col("text")
    stations = F.col("document.payload.data.stations")
    polls = parse_documents(quoted_df, ENVELOPE_SCHEMA, json_text).select(
        "file_path",
        "modified_at",
        "is_readable",
        *to_aliased_columns(
            unreadable_text="if(is_readable, NULL, body)",
            fetched_at_raw="document.fetched_at",
            feed_ts="document.feed_last_updated",
            poller_version="document.version",
            git_sha="document.git_sha",
            fetched_at=parse_timestamp("document.fetched_at"),
            payload_ts="document.payload.last_updated",
            stations=_quote_object_like_strings(json_text, stations),
            envelope_misfits=F.when(
                F.col("is_readable"), _envelope_schema_mismatches(json_text, stations)
            ),
        ),
    )
    return polls.withColumn("snapshot_date", F.to_date("fetched_at"))


def _quote_object_like_strings(json_text: Column, elements: Column) -> Column:
    """Restore the quotes the parser strips from string elements that would otherwise be mistaken for objects."""
    padded_elements = F.from_json(
        F.regexp_replace(json_text, _QUOTED_BRACE_PATTERN, '" '),
        f"struct<{ENVELOPE_SCHEMA}>",
    ).payload.data.stations

    def restore_quotes(element: Column, padded_element: Column) -> Column:
        quoted = F.btrim(F.to_json(F.array(element)), F.lit("[]"))
        return F.when(
            ~padded_element.startswith("{") & element.rlike(r"\A\s*\{"), quoted
        ).otherwise(element)

    return F.zip_with(
        elements,
        F.when(json_text.rlike(_QUOTED_BRACE_PATTERN), padded_elements).otherwise(
            elements
        ),
        restore_quotes,
    )


def _envelope_schema_mismatches(json_text: Column, stations: Column) -> Column:
    """Return JSON with each level's unknown fields, or its whole value on a type mismatch. Null if all levels match."""
    mismatches = {}
    for level, known_fields in _ENVELOPE_FIELDS.items():
        fields = F.from_json(json_text, "map<string, string>")
        unknown_fields = F.to_json(
            F.map_filter(fields, lambda name, _: ~name.isin(*known_fields))
        )
        mismatches[level] = F.nullif(F.coalesce(unknown_fields, json_text), F.lit("{}"))
        json_text = fields[known_fields[-1]]
    mismatches["stations"] = F.when(stations.isNull(), json_text)
    return F.nullif(
        F.to_json(
            F.struct(*to_aliased_columns(**mismatches)), {"ignoreNullFields": "true"}
        ),
        F.lit("{}"),
    )


def explode_station_records(files: DataFrame, feed: Feed) -> DataFrame:
    """Explode each poll into one row per ``element``, with ``fields`` and ``misfits`` map columns.

    ``fields`` holds every field; ``misfits`` holds those that the feed does not declare or that have the wrong type.
    A file without stations still produces one row, so empty polls and unreadable files are recorded.
    """
    elements = parse_feed_polls(files, feed).select(
        "*", F.posexplode_outer("stations").alias("station_index", "element")
    )
    fields = F.when(
        F.col("element").startswith("{"), F.from_json("element", "map<string, string>")
    )
    records = with_columns_evaluated_once(elements.drop("stations"), fields=fields)
    mismatches = F.map_filter(
        "fields", lambda name, value: _is_schema_mismatch(feed, name, value)
    )
    return with_columns_evaluated_once(records, misfits=mismatches).fillna(
        {"station_index": NO_STATION_INDEX}
    )


def _is_schema_mismatch(feed: Feed, name: Column, value: Column) -> Column:
    expected_type = F.lit("primitive")
    for field, data_type in feed.fields.items():
        if data_type != "string":
            expected_type = F.when(
                name == field, data_type.partition("<")[0]
            ).otherwise(expected_type)
    # A string can also start with a bracket or brace, but only a real array or object appears unquoted after its key.
    is_unquoted = F.contains("element", F.concat(F.lit('"'), name, F.lit('":'), value))
    actual_type = F.when(value.startswith("[") & is_unquoted, "array").when(
        value.startswith("{") & is_unquoted, "struct"
    )
    is_type_mismatch = value.isNotNull() & (
        actual_type.otherwise("primitive") != expected_type
    )
    return F.when(name.isin(*feed.fields), is_type_mismatch).otherwise(
        ~name.isin(*feed.added)
    )


def content_columns(feed: Feed) -> list[str]:
    """Return the bronze columns that depend only on the source files, not on ingestion time or schema evolution."""
    return ["_source_file", "station_index", *feed.fields, *POLL_METADATA]


def column_for(field: str) -> str:
    """Return the column name for a new feed field, sanitizing names that are reserved or not plain snake_case.

    A sanitized name ends with a double underscore, which no plain name contains, and a hash of the field name.
    It is therefore stable across runs, and fields that differ only in case or punctuation do not collide.
    """
    if re.fullmatch(r"[a-z](_?[a-z0-9])*", field) and field not in _METADATA_COLUMNS:
        return field
    base_name = "_".join(re.findall(r"[a-z][a-z0-9]*", field.lower())) or "field"
    return f"{base_name}__{hashlib.sha256(field.encode()).hexdigest()[:16]}"


def added_fields(bronze_schema: StructType, feed: Feed) -> list[str]:
    """Return the source field names of the columns added to a bronze table by schema evolution."""
    added_columns = (
        column
        for column in bronze_schema
        if column.name not in (*feed.fields, *_METADATA_COLUMNS)
    )
    return [column.metadata.get(SOURCE_FIELD, column.name) for column in added_columns]


def build_bronze_rows(files: DataFrame, feed: Feed) -> DataFrame:
    """Build the feed's bronze rows, storing data that does not match the schema in the ``_rescued_data`` JSON object.

    It contains the station's mismatched fields by name, ``_element`` for a non-object element, ``_unreadable_text``
    for a file that is not valid JSON and, on each file's first row, ``_envelope`` for envelope mismatches.
    """
    valid_fields = F.expr(
        "if(size(misfits) = 0, fields, map_filter(fields, (name, value) -> misfits[name] IS NULL))"
    )
    field_columns = []
    for name, data_type in feed.fields.items():
        raw_value = F.col("fitting")[name]
        field_columns.append(
            (
                raw_value
                if data_type == "string"
                else F.from_json(raw_value, data_type)
            ).alias(name)
        )
    field_columns += [
        F.col("fitting")[name].alias(column_for(name), metadata={SOURCE_FIELD: name})
        for name in feed.added
    ]
    extra_rescued_fields = {
        "_element": F.expr("if(fields IS NULL, element, NULL)"),
        "_unreadable_text": F.col("unreadable_text"),
        "_envelope": F.expr("if(station_index <= 0, envelope_misfits, NULL)"),
    }
    rescued_objects = [
        F.to_json("misfits"),
        F.to_json(
            F.struct(*to_aliased_columns(**extra_rescued_fields)),
            {"ignoreNullFields": "true"},
        ),
    ]
    rescued_entries = F.concat_ws(
        ",",
        *(
            F.regexp_substr(json_text, F.lit(r'(?s)".*(?=\})'))
            for json_text in rescued_objects
        ),
    )
    has_rescued_data = (F.size("misfits") > 0) | F.coalesce(
        *extra_rescued_fields.values()
    ).isNotNull()
    return (
        explode_station_records(files, feed)
        .withColumn("fitting", valid_fields)
        .select(
            F.col("file_path").alias("_source_file"),
            "station_index",
            *field_columns,
            *POLL_METADATA,
            *to_aliased_columns(
                _rescued_data=F.when(
                    has_rescued_data, F.format_string("{%s}", rescued_entries)
                ),
                _ingested_at=F.current_timestamp(),
            ),
        )
    )


def detect_schema_drift(files: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per new field, type mismatch or unreadable file, with the raw text as ``value``."""
    mismatches = F.expr("if(is_readable, misfits, map('', unreadable_text))")
    finding = (
        F.when(~F.col("is_readable"), UNREADABLE_FILE)
        .when(F.col("field_name").isin(*feed.fields), WRONG_SHAPE)
        .otherwise(NEW_FIELD)
    )
    drift_df = explode_station_records(files, feed).select(
        "*", F.explode(mismatches).alias("field_name", "value")
    )
    return drift_df.select(
        *to_aliased_columns(
            feed=F.lit(feed.name), finding=finding, station_id="fields['station_id']"
        ),
        "field_name",
        "value",
        "file_path",
        "modified_at",
        "station_index",
    )


def summarize_drift(findings: DataFrame) -> DataFrame:
    """Count affected files and station records per feed, finding and field, with first and last seen times."""
    keys = ["feed", "finding", "field_name"]
    per_file = findings.groupBy(*keys, "file_path", "modified_at").agg(
        F.count_if(F.col("station_index") != NO_STATION_INDEX).alias("records")
    )
    return per_file.groupBy(*keys).agg(
        *to_aliased_columns(
            files="count(*)",
            records="sum(records)",
            first_seen_at="min(modified_at)",
            last_seen_at="max(modified_at)",
        )
    )


def summarize_column_usage(bronze: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the non-null count, null count and earliest poll time with a value for each given string column."""
    values_by_column = F.create_map(
        *[part for name in columns for part in (F.lit(name), F.col(name))]
    ).cast("map<string, string>")
    return (
        bronze.select(
            "fetched_at", F.explode(values_by_column).alias("column_name", "value")
        )
        .groupBy("column_name")
        .agg(
            *to_aliased_columns(
                rows_with_value="count(value)",
                null_rows="count_if(value IS NULL)",
                first_value_at="min(fetched_at) FILTER (WHERE value IS NOT NULL)",
            )
        )
    )
