"""Language identification with a byte-level recurrent network.

Following Kocmi and Bojar, "LanideNN: Multilingual Language Identification on Character Window"
(2017), each text is split into consecutive windows and the model predicts probabilities at every
position. These are averaged over the text to give the document's probabilities. Windows are
batched across documents regardless of length, so long and short texts cost the same per byte.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    greatest,
    isnotnull,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from gridposition.llm import gru
from gridposition.llm.batches import (
    TextBatch,
    add_arrow_columns,
    offsets_of,
    expand_ranges,
)
from gridposition.llm.columns import unpack_columns, pack_other_columns

UNDETERMINED = "und"
WINDOW_BYTES = 64
# Below this score, no single language accounts for the majority of a text.
MIN_SCORE = 0.5
NUM_FOLDS = 5
MAX_LANGUAGES = 500

_WINDOW_BATCH_SIZE = 384
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The sample is at most ``sample_docs * excerpt_bytes`` bytes."""

    sample_docs: int = 4000
    excerpt_bytes: int = 1024
    units: int = 12
    steps: int = 300
    batch_windows: int = 48
    learning_rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier, small enough (tens of kilobytes) to ship in the task closure."""

    languages: list[str]
    network: gru.BidirectionalGru

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Return the most likely language of each text and its probability."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        windows, window_offsets = _build_windows(TextBatch.of(texts))
        sums = np.zeros((len(windows), len(self.languages)))
        for batch in _batch_slices(windows):
            mask = windows[batch].T[:, None] != gru.PADDING
            sums[batch] = (
                (self.network.probabilities(windows[batch]) * mask).sum(axis=0).T
            )
        pooled = np.array(
            [sums[start:end].sum(axis=0) for start, end in pairwise(window_offsets)]
        )
        has_letter = (
            pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False).tolist()
        )
        predictions = np.where(
            has_letter, np.array(self.languages)[pooled.argmax(axis=1)], UNDETERMINED
        )
        scores = pooled.max(axis=1) / np.maximum(pooled.sum(axis=1), 0.5)
        return predictions.tolist(), np.where(has_letter, scores, 0)

    def label_positions(self, texts: pa.Array) -> list[list[tuple[int, int, str]]]:
        """Split each text into (start, end, language) byte spans by predicted language."""
        if not self.languages:
            return [[] for _ in range(len(texts))]
        text_batch = TextBatch.of(texts)
        windows, window_offsets = _build_windows(text_batch)
        labels = np.zeros(windows.shape, np.int16)
        for batch in _batch_slices(windows):
            labels[batch] = self.network.probabilities(windows[batch]).argmax(axis=1).T
        spans = []
        for offset, size in zip(
            window_offsets, np.diff(text_batch.offsets).tolist(), strict=False
        ):
            text_labels = labels[offset:].ravel()[:size]
            boundaries = [
                *np.flatnonzero(np.diff(text_labels, prepend=-1)).tolist(),
                size,
            ]
            spans.append(
                [
                    (start, end, self.languages[text_labels[start]])
                    for start, end in pairwise(boundaries)
                ]
            )
        return spans


def _build_windows(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded windows and return them with each text's window offset."""
    sizes = np.diff(texts.offsets)
    window_offsets = offsets_of((sizes + WINDOW_BYTES - 1) // WINDOW_BYTES)
    windows = np.full((window_offsets[-1], WINDOW_BYTES), gru.PADDING, np.int16)
    windows.ravel()[
        expand_ranges(window_offsets[:-1] * WINDOW_BYTES, sizes)
    ] = texts.data
    return windows, window_offsets


def _batch_slices(windows: np.ndarray) -> list[slice]:
    starts = range(0, len(windows), _WINDOW_BATCH_SIZE)
    return [slice(start, start + _WINDOW_BATCH_SIZE) for start in starts]


def is_held_out() -> Column:
    """Return whether a document is in the 20% test split, assigned by checksum of ``doc_id``."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS
    return coalesce(fold == 0, lit(True))


def fit_language_model(
    train_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model to predict ``lang`` from a bounded sample of ``text``.

    Sampling is stratified with an equal share per language, and each sampled document contributes
    one excerpt at a random offset. ``doc_id`` is used only for deterministic sampling, so the model
    does not depend on row order or partitioning. Rows with a null language and texts without
    letters are excluded; if no rows remain, the model has no languages.
    """
    sample = _sample_excerpts(train_df, config)
    languages, labels = np.unique(sample["lang"].to_pylist(), return_inverse=True)
    rng = np.random.default_rng(config.seed)
    network = gru.BidirectionalGru.random(config.units, len(languages), rng)
    data, offsets = TextBatch.of(sample["excerpt"].combine_chunks())
    sizes = np.diff(offsets)

    def next_batch() -> tuple[np.ndarray, np.ndarray]:
        indices = rng.integers(len(sizes), size=config.batch_windows)
        # Windows may extend past the end of the excerpt so the model learns to handle padding.
        positions = rng.integers(sizes[indices])[:, None] + np.arange(WINDOW_BYTES)
        symbols = data.take(offsets[indices, None] + positions, mode="clip").astype(
            np.int16
        )
        return (
            np.where(positions < sizes[indices, None], symbols, gru.PADDING),
            labels[indices],
        )

    if len(languages) > 1:
        gru.train(network, next_batch, config.steps, config.learning_rate)
    return LanguageModel(languages.tolist(), network)


def _sample_excerpts(train_df: DataFrame, config: TrainingConfig) -> pa.Table:
    """Collect the training sample.

    The count reads only ``lang``, and the letter regex runs only on sampled texts.
    """
    labeled_df = train_df.where(isnotnull("lang"))
    counts = dict(labeled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    fractions = [config.sample_docs / len(counts) / count for count in counts.values()]
    fraction = map_from_arrays(
        lit(list(counts)).cast("array<string>"), lit(fractions).cast("array<double>")
    )[col("lang")]
    id_hash = xxhash64("doc_id", lit(config.seed))
    sample_key = shiftrightunsigned(id_hash, 11) / lit(1 << 53) / fraction
    max_offset = greatest(octet_length("text") - config.excerpt_bytes, lit(0))
    start = pmod(id_hash, max_offset + 1).cast("int") + 1
    excerpt = col("text").cast("binary").substr(start, lit(config.excerpt_bytes))
    sampled_df = labeled_df.where((sample_key < 1) & col("text").rlike(_LETTER_PATTERN))
    excerpts_df = sampled_df.select(
        sample_key.alias("luck"), "lang", excerpt.alias("excerpt")
    )
    return excerpts_df.orderBy(*excerpts_df.columns).limit(config.sample_docs).toArrow()


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, predicted from the full ``text`` alone.

    Null texts and texts without letters get ``und`` and 0, as do all texts if the model has no
    languages. Ties go to the language that sorts first. All rows are preserved, and existing
    columns with either name are overwritten.
    """
    return add_arrow_columns(
        docs, ["text"], "lang_pred string, score double", model.predict
    )


def add_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_spans``, the byte ranges of each language in a text. Empty texts have no spans."""
    schema = "lang_spans array<struct<start: int, end: int, lang: string>>"
    return add_arrow_columns(
        docs, ["text"], schema, lambda texts: [model.label_positions(texts)]
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` with a score of at least ``min_score``.

    Rows are returned unchanged. ``languages`` defaults to all of the model's languages, and ``und``
    is always rejected.
    """
    is_target_language = col("lang_pred").isin(
        model.languages if languages is None else languages
    )
    predictions_df = identify_languages(pack_other_columns(docs, "text"), model)
    is_accepted = (
        is_target_language
        & (col("lang_pred") != UNDETERMINED)
        & (col("score") >= min_score)
    )
    return unpack_columns(predictions_df.where(is_accepted), docs)
