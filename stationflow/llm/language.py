"""Language identification using a bidirectional recurrent network over UTF-8 bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.errors import DataQualityError
from stationflow.llm.arrays import flatten_bytes, group_indices, concat_ranges
from stationflow.llm.frames import text_or_empty, with_computed_columns
from stationflow.llm.gru import PADDING, Adam, ByteGru

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

# Split texts into fixed-length segments so that inference can be batched regardless of text length.
SEGMENT_BYTES = 256
_SEGMENT_BATCH_SIZE = 768

_RESULT_SCHEMA = "lang_pred string, score double, lang_probabilities map<string, double>, lang_bytes map<string, long>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Training uses at most ``max_documents`` excerpts of ``excerpt_bytes`` each."""

    max_documents: int = 8000
    excerpt_bytes: int = 1024
    units: int = 12
    steps: int = 250
    batch: int = 64
    sequence_bytes: int = 48
    rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A network and the language label of each class. With no languages, every prediction is undetermined."""

    languages: tuple[str, ...] = ()
    network: ByteGru | None = None

    def pooled(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean per-byte probability and the number of labelled bytes for each text and language."""
        data, offsets = flatten_bytes(texts)
        sizes = np.diff(offsets)
        probability_sums, byte_counts = np.zeros((2, len(texts), len(self.languages)))
        segment_counts = -(-sizes // SEGMENT_BYTES) * bool(self.languages)
        row_indices = group_indices(segment_counts)
        starts = offsets[row_indices] + SEGMENT_BYTES * concat_ranges(
            np.zeros_like(segment_counts), segment_counts
        )
        for batch_start in range(0, len(row_indices), _SEGMENT_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _SEGMENT_BATCH_SIZE)
            segments = _padded_sequences(
                data, starts[batch], offsets[row_indices[batch] + 1], SEGMENT_BYTES
            )
            mask = segments != PADDING
            probabilities = self.network.probabilities(segments)
            probabilities *= mask
            np.add.at(probability_sums, row_indices[batch], probabilities.sum(axis=1).T)
            max_probabilities = probabilities.max(axis=0)
            for lang_idx, lang_probabilities in enumerate(probabilities):
                is_predicted = mask & (lang_probabilities == max_probabilities)
                np.add.at(
                    byte_counts[:, lang_idx],
                    row_indices[batch],
                    is_predicted.sum(axis=0, dtype=np.int32),
                )
                mask = mask ^ is_predicted
        return np.minimum(
            probability_sums / np.maximum(sizes, 1)[:, None], 1.0
        ), byte_counts.astype(np.int64)


def train_language_model(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a network on the ``text`` and ``lang`` of a bounded sample, roughly balanced across languages.

    Rows with a null language or no letters are ignored. If no rows remain, the model has no languages.
    Sampling is hash-based, so the same rows produce the same model regardless of partitioning.
    """
    valid_docs = labelled_docs.filter(F.col("lang").isNotNull() & _has_letter()).select(
        "lang", "text"
    )
    lang_counts = valid_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > MAX_LANGUAGES:
        raise DataQualityError(f"lang has more than {MAX_LANGUAGES} values")
    if not lang_counts:
        return LanguageModel()
    sample = _sample_excerpts(valid_docs, dict(lang_counts), config)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    data, offsets = flatten_bytes(sample["excerpt"].combine_chunks())

    rng = np.random.default_rng(config.seed)
    optimiser = Adam(ByteGru.random(config.units, len(languages), rng))
    sizes = np.diff(offsets)
    length = config.sequence_bytes
    sampling_weights = sizes / np.bincount(labels, sizes)[labels] / len(languages)
    for step in range(config.steps):
        row_indices = rng.choice(len(sizes), (2, config.batch), p=sampling_weights)
        starts = offsets[row_indices] + rng.integers(
            np.maximum(sizes[row_indices] - length, 0) + 1
        )
        heads, tails = (
            _padded_sequences(data, starts[i], offsets[row_indices[i] + 1], length)
            for i in range(2)
        )
        # A third of the sequences splice two texts together, so the network learns per-position labels.
        is_head = np.arange(length)[:, None] < rng.integers(1, 3 * length, config.batch)
        batch = np.where(is_head, heads, tails), np.where(is_head, *labels[row_indices])
        optimiser.step(
            optimiser.network.gradient(*batch)[1],
            config.rate * min(1, 2 - 2 * step / config.steps),
        )
    return LanguageModel(tuple(languages), optimiser.network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict a language for each byte and pool the predictions per document. Reads only ``text``. Adds:

    - ``lang_probabilities``: each language's probability, averaged over all bytes;
    - ``lang_pred`` and ``score``: the most probable language (ties broken by name) and its mean probability;
    - ``lang_bytes``: the number of bytes labelled with each language, which reveals mixed-language documents.

    A text that is null or has no letters gets ``und`` with a score of 0, as does every text if the model has no
    languages. Rows are scored independently, so duplicates, null IDs and empty input need no special handling.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    input_bytes = F.when(_has_letter(), text_or_empty()).otherwise("").cast("binary")
    return with_computed_columns(
        docs,
        input_bytes,
        _RESULT_SCHEMA,
        lambda texts: _predict(broadcast_model.value, texts),
    )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _sample_excerpts(
    docs: DataFrame, lang_counts: dict[str, int], config: TrainingConfig
) -> pa.Table:
    """Sample excerpts at hash-based offsets. Each language gets at least one, even with few distinct texts."""
    quota = max(config.max_documents // len(lang_counts), 1)
    fractions = F.create_map(
        *(
            F.lit(item)
            for lang, count in lang_counts.items()
            for item in (lang, quota / count)
        )
    )
    text_hash = F.pmod(F.xxhash64("text", F.lit(config.seed)), 2**53)
    data = F.col("text").cast("binary")
    size = config.excerpt_bytes
    start = F.pmod(text_hash, F.greatest(F.length(data) - size, F.lit(0)) + 1).cast(
        "int"
    )
    excerpt = data.substr(start + 1, F.lit(size))
    candidates = docs.select(
        "lang",
        (text_hash / 2**53 / fractions[F.col("lang")]).alias("draw"),
        excerpt.alias("excerpt"),
    )
    # Duplicate texts collapse into one group, and all rows above the sampling cutoff into one more per language.
    deduplicated = candidates.groupBy("lang", F.least("draw", F.lit(1.0))).agg(
        F.min(F.struct("draw", "excerpt")).alias("best")
    )
    ranked = deduplicated.withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("best"))
    )
    sample = (
        ranked.filter(F.col("rank") <= quota)
        .select("lang", "rank", "best.excerpt")
        .toArrow()
    )
    return sample.sort_by([("lang", "ascending"), ("rank", "ascending")])


def _padded_sequences(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    positions = starts + np.arange(length)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.intp(PADDING)
    )


def _predict(model: LanguageModel, texts: pa.Array) -> list[pa.Array]:
    probabilities, byte_counts = model.pooled(texts)
    scores = np.column_stack([np.zeros(len(texts)), probabilities])
    keys = pa.array(model.languages * len(texts), pa.string())
    offsets = pa.array(np.arange(len(texts) + 1) * len(model.languages), pa.int32())
    return [
        pa.array([UNDETERMINED, *model.languages]).take(scores.argmax(axis=1)),
        pa.array(scores.max(axis=1)),
        *(
            pa.MapArray.from_arrays(offsets, keys, pa.array(values.ravel()))
            for values in (probabilities, byte_counts)
        ),
    ]
