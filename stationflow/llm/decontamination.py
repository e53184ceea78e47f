"""Detect benchmark contamination in a corpus by winnowing, using only built-in DataFrame functions.

Winnowing keeps the minimum k-gram hash of each sliding window (Schleimer, Wilkerson and Aiken, "Winnowing: Local
Algorithms for Document Fingerprinting", 2003). Two texts that share a full window of words therefore share a
fingerprint, while most k-grams are never joined. Each hit is then expanded to the windows that produced it, and
these are compared exactly with the benchmark windows, so a hash collision cannot change the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions.columns import to_aliased_columns
from stationflow.llm.frames import row_key, text_or_empty, with_lookup
from stationflow.llm.runtime import settle, workspace
from stationflow.operators.rows import with_columns_evaluated_once, union_all
from stationflow.session import BROADCAST_ROWS

_WORD_PATTERN = r"[a-z\x80-\x{10FFFF}A-Z0-9]++"
_BROADCAST_BYTES = 32 << 20


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_share: float = 0.05
) -> DataFrame:
    """Flag document words covered by a match of ``window`` consecutive words from a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``; a shorter, non-empty item is treated as a single window. Words are
    runs of ASCII letters, digits and non-ASCII characters, with only A to Z lowercased. Adds:

    - ``n_words`` and ``n_hit``: the total and matched word counts;
    - ``hit_spans``: the maximal runs of matched words, as zero-based, half-open word offsets;
    - ``item_ids``: the sorted, distinct IDs of the matched items;
    - ``contaminated``: whether the fraction of matched words is nonzero and at least ``min_share``.

    Null text has no words. An item with a null ID still matches but is not listed. Duplicate items count once,
    and duplicate documents each get a result. With an empty benchmark, nothing is contaminated.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    with workspace(docs.sparkSession) as store:
        windows = store(_benchmark_windows(benchmark, window))
        spans = sorted(
            row.span for row in windows.select("span").distinct().collect()
        ) or [window]
        n_rows, n_bytes = windows.agg(
            F.count("*"), F.coalesce(F.sum(F.octet_length("passage")), F.lit(0))
        ).first()
        strategy = (
            "broadcast"
            if n_rows <= BROADCAST_ROWS and n_bytes <= _BROADCAST_BYTES
            else "merge"
        )

        texts = docs.select(row_key().alias("key"), text_or_empty().alias("text"))
        hits_df = store(
            _find_fingerprint_matches(
                texts,
                store(_benchmark_fingerprints(windows, spans)).hint(strategy),
                spans,
            )
        )
        candidates = _expand_candidate_windows(
            texts.join(hits_df.filter("size(hits) > 0"), "key")
        )
        matches = candidates.join(
            windows.select("passage", "item_id").hint(strategy), "passage"
        )
        matched_offsets = F.collect_set(
            F.sequence("start", F.col("start") + F.col("length") - 1)
        )
        doc_matches = matches.groupBy("key").agg(
            F.sort_array(F.array_distinct(F.flatten(matched_offsets))).alias("words"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        results = settle(hits_df.drop("hits").join(doc_matches, "key", "left"))

    numerator, denominator = (
        Fraction(min_share).limit_denominator(1_000_000).as_integer_ratio()
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        hit_offsets = F.coalesce(result.words, F.array())
        n_hit = F.size(hit_offsets).cast("long")
        return {
            "n_words": result.n_words,
            "n_hit": n_hit,
            "hit_spans": _consecutive_ranges(hit_offsets),
            "item_ids": F.coalesce(result.item_ids, F.array()),
            "contaminated": (n_hit > 0)
            & (n_hit * denominator >= result.n_words * numerator),
        }

    return with_lookup(docs, row_key(), results, build_output_columns)


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def _lowercase_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _with_min_hashes(rows: DataFrame, span: int) -> DataFrame:
    """Add ``minima``: the minimum k-gram hash of each ``span`` consecutive ``words``, with k about ``span / 2``."""
    gram_length = span // 2 + 1
    # Lowercasing all letters is much faster than lowercasing only A to Z, and can only add candidate hits.
    hashed = rows.withColumn(
        "minima", F.transform("words", lambda word: F.xxhash64(F.lower(word)))
    )
    grams = _sliding_reduce(
        hashed, "minima", gram_length, lambda left, right: F.xxhash64(left, right)
    )
    return _sliding_reduce(
        grams,
        "minima",
        span - gram_length + 1,
        lambda left, right: F.least(left, right),
    )


def _sliding_reduce(
    rows: DataFrame, name: str, width: int, combine: Callable[[Column, Column], Column]
) -> DataFrame:
    """Reduce each sliding window of ``width`` array elements, in passes that each double the width covered."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        length = F.greatest(F.size(name) - step, F.lit(0))
        rows = rows.withColumn(
            name,
            F.zip_with(
                F.slice(name, 1, length), F.slice(name, step + 1, length), combine
            ),
        )
        covered += step
    return rows


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's distinct windows: the ``passage``, its ``length``, and the ``span`` used for winnowing.

    The corpus is winnowed once per span. Spans of short items are rounded down to a power of two to limit
    the number of passes, while long items keep their sparse fingerprints.
    """
    items = with_columns_evaluated_once(
        benchmark.select("item_id", "text"),
        words=_extract_words(_lowercase_ascii(text_or_empty())),
    )
    items = items.filter("size(words) > 0")
    length = F.least(F.size("words"), F.lit(window))
    span = F.when(length == window, length).otherwise(
        F.pow(2, F.length(F.bin(length)) - 1).cast("int")
    )
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    passages = F.explode(
        F.transform(
            starts, lambda start: F.array_join(F.slice("words", start, length), " ")
        )
    )
    return items.select(
        "item_id", length.alias("length"), span.alias("span"), passages.alias("passage")
    ).distinct()


def _benchmark_fingerprints(windows: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Fingerprint the first ``span`` words of each window and collect the window ``lengths`` per fingerprint."""
    tokenized_df = windows.withColumn("words", F.split("passage", " "))
    df = union_all(
        _with_min_hashes(tokenized_df.filter(F.col("span") == span), span)
        for span in spans
    )
    return df.groupBy("span", F.get("minima", 0).alias("fingerprint")).agg(
        F.collect_set("length").alias("lengths")
    )


def _find_fingerprint_matches(
    texts: DataFrame, index: DataFrame, spans: Sequence[int]
) -> DataFrame:
    """Return ``n_words`` and the fingerprint ``hits`` for each text, in a single pass over its words."""
    is_hit = F.col("lengths").isNotNull()
    joined_df = _winnow_fingerprints(texts, spans).join(
        index, ["span", "fingerprint"], "left"
    )
    hits = F.collect_set(F.when(is_hit, F.struct("first", "last", "lengths")))
    # Always keep each text's first row so that texts without hits retain their word count.
    grouped = joined_df.filter(is_hit | (F.coalesce("first", F.lit(0)) == 0)).groupBy(
        "key"
    )
    return grouped.agg(F.max("n_words").alias("n_words"), hits.alias("hits"))


def _winnow_fingerprints(texts: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Return each winnowed fingerprint with the ``first`` and ``last`` start offsets of the windows that produce it.

    A text that is too short to fingerprint yields one row with null fingerprint columns.
    """
    df = texts.withColumn("words", _extract_words(F.col("text"))).withColumn(
        "n_words", F.size("words").cast("long")
    )
    minima, starts = F.col("minima"), F.col("firsts")
    run_boundaries = F.transform(
        minima, lambda value, i: F.when(~F.get(minima, i - 1).eqNullSafe(value), i)
    )

    def build_runs(span: int) -> Column:
        def build_run(first: Column, i: Column) -> Column:
            last = F.coalesce(F.get(starts, i + 1), F.size(minima)) - 1
            return F.struct(
                *to_aliased_columns(
                    span=F.lit(span),
                    fingerprint=F.get(minima, first),
                    first=first,
                    last=last,
                )
            )

        return F.transform(starts, build_run)

    for span in spans:
        df = _with_min_hashes(df, span).withColumn(
            "firsts", F.array_compact(run_boundaries)
        )
        df = df.withColumn(f"by_{span}", build_runs(span))
    return df.select(
        "key",
        "n_words",
        F.inline_outer(F.flatten(F.array(*(f"by_{span}" for span in spans)))),
    )


def _expand_candidate_windows(hit_texts: DataFrame) -> DataFrame:
    """Expand each hit into candidate passages, one per window start and benchmark length for its fingerprint."""

    def get_passage(start: Column, length: Column) -> Column:
        words = F.slice("words", start + 1, length)
        return F.struct(
            *to_aliased_columns(
                start=start, length=F.size(words), passage=F.array_join(words, " ")
            )
        )

    def expand_hit(hit: Column) -> Column:
        starts = F.sequence(hit["first"], hit["last"])
        return F.flatten(
            F.transform(
                hit.lengths,
                lambda n: F.transform(starts, lambda start: get_passage(start, n)),
            )
        )

    df = with_columns_evaluated_once(
        hit_texts, words=_extract_words(_lowercase_ascii(F.col("text")))
    )
    return df.select("key", F.inline(F.flatten(F.transform("hits", expand_hit))))


def _consecutive_ranges(numbers: Column) -> Column:
    """Collapse an ascending array of distinct integers into half-open ranges of consecutive values."""
    starts = F.filter(
        numbers, lambda number, i: ~F.get(numbers, i - 1).eqNullSafe(number - 1)
    )
    lasts = F.filter(
        numbers, lambda number, i: ~F.get(numbers, i + 1).eqNullSafe(number + 1)
    )
    return F.zip_with(
        starts,
        lasts,
        lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
    )
