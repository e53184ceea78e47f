"""Filter and parse archived JSON files, stored as rows with ``file_path`` and ``body`` columns."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.operators.rows import with_columns_evaluated_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "rejected",
}


def filter_files_by_prefix(
    files: DataFrame, prefix: str, path_prefix: str = ""
) -> DataFrame:
    """Return files named ``<prefix>_*.json*``, optionally limited to paths starting with ``path_prefix``."""
    name_matches = F.col("file_path").rlike(
        rf"(\A|/){re.escape(prefix)}_[^/]*\.json[^/]*\z"
    )
    return files.filter(
        F.col("file_path").startswith(path_prefix) & name_matches
        if path_prefix
        else name_matches
    )


def parse_documents(
    files: DataFrame, schema: str, json_text: Column | None = None
) -> DataFrame:
    """Add ``is_readable`` (whether the file is valid JSON) and ``document`` (the parsed content, or null if invalid).

    ``schema`` declares the fields as ``name: type`` pairs, and ``json_text`` defaults to the ``body`` column.
    A value of the wrong type becomes null without affecting the rest of the document. Files that match the
    schema are parsed once; only those the parser marks as corrupt are parsed again.
    """
    json_text = F.col("body") if json_text is None else json_text
    # The parser ignores trailing content after the first value, so wrap the text in an array and append a
    # sentinel. The sentinel is the second element only if the text is exactly one JSON value.
    wrapped_json = F.concat(F.lit('{"parts":['), json_text, F.lit(',{"_end":true}]}'))
    wrapper_schema = f"parts array<struct<{schema}, _end: boolean>>, rejected string"
    parsed_df = with_columns_evaluated_once(
        files, _parsed=F.from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS)
    )

    matches_schema = F.col("_parsed.rejected").isNull()
    variant_sentinel = F.try_variant_get(
        F.try_parse_json(wrapped_json), "$.parts[1]._end", "boolean"
    )
    is_readable = (
        F.when(matches_schema, F.get("_parsed.parts", 1)["_end"])
        .otherwise(variant_sentinel)
        .isNotNull()
    )
    string_schema = re.sub(r"\b(double|bigint)\b", "string", schema)
    fallback_document = F.from_json(json_text, f"struct<{string_schema}>").try_cast(
        f"struct<{schema}>"
    )
    document = F.when(
        is_readable,
        F.when(matches_schema, F.get("_parsed.parts", 0).dropFields("_end")).otherwise(
            fallback_document
        ),
    )
    return with_columns_evaluated_once(
        parsed_df, is_readable=is_readable, document=document
    ).drop("_parsed")
