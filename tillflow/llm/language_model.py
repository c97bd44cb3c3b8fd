"""Train a maximum-entropy language model on a corpus and score texts with it.

Texts are ASCII-lowercased, split on ASCII whitespace, and terminated with an end token. The full
token counts stay in a table. Only a bounded-size model is broadcast: the weights and the most
frequent words. Rare words are hashed when used as context, share one output slot when predicted,
and get their individual counts from a join, so the vocabulary is never truncated.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow import storage
from tillflow.llm import arrays
from tillflow.llm.batches import (
    Batches,
    TokenizedTexts,
    build_output_schema,
    map_batches,
    release_memory,
    split_words,
)
from tillflow.llm.maxent_model import END_TOKEN, MaxEntModel, Vocabulary, weight_changes
from tillflow.operators.skew import lookup_join, shuffle_partitions

# Words are looked up once per batch, so larger batches mean fewer lookups but more memory.
_BATCH_BYTES = 4 * 2**20

# Each task's gradient is as large as the model, so amortize its cost over many tokens.
_TASK_TOKENS_PER_ROW = 2**7
_MIN_HASH_BITS = 15
_SLICE_WEIGHTS = 2**15
_LEVELS_PER_DOUBLING = 16


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    Documents are hashed into `updates` mini-batches with one gradient step each, for a single
    epoch. Features with counts below `damping` are barely updated. The broadcast holds
    `512 * 2 ** hash_bits` bytes of weights and at most `frequent_words` words of up to
    `max_word_bytes` each. If `hash_bits` is unset, the weight tables get one row per training token,
    up to `2 ** max_hash_bits` rows. A training task needs five times the memory of the weights.
    """

    hash_bits: int | None = None
    frequent_words: int = 2**19
    max_word_bytes: int = 40
    updates: int = 4
    rate: float = 0.4
    damping: float = 4.0
    max_hash_bits: int = 16

    def hash_bits_for(self, n_tokens: int) -> int:
        if self.hash_bits is not None:
            return self.hash_bits
        return min(max(n_tokens.bit_length(), _MIN_HASH_BITS), self.max_hash_bits)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model and the `token, count` table of its `n_tokens` training tokens."""

    core: MaxEntModel
    counts: DataFrame
    n_tokens: int
    n_distinct: int


def _tokenize_batch(batch: pa.RecordBatch) -> TokenizedTexts:
    return split_words(pc.ascii_lower(batch["text"]))


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_batch_tokens(batches: Batches) -> Batches:
        for batch in batches:
            words = _tokenize_batch(batch)
            yield pa.record_batch(
                {"token": words.distinct, "count": np.bincount(words.codes)}
            )
            end_token = pa.array([END_TOKEN], words.distinct.type)
            yield pa.record_batch({"token": end_token, "count": [batch.num_rows]})

    partial_counts = map_batches(
        texts, count_batch_tokens, "token string, count bigint", _BATCH_BYTES
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _build_vocabulary(
    counts: DataFrame, total_mass: int, config: TrainingConfig
) -> Vocabulary:
    """Select the most frequent words within the size limit, using a histogram of their counts."""
    count_bin = F.floor(F.log2("count") * _LEVELS_PER_DOUBLING)
    is_short = F.octet_length("token") <= config.max_word_bytes
    histogram = counts.filter(is_short).groupBy(count_bin).count().collect()
    min_bin, cumulative_size = math.inf, 0
    for bin_index, bin_size in sorted(histogram, reverse=True):
        cumulative_size += bin_size
        if cumulative_size <= config.frequent_words:
            min_bin = bin_index
    selected = counts.filter(
        is_short & (count_bin >= min_bin) | (F.col("token") == END_TOKEN)
    ).toArrow()
    if not selected.num_rows:
        return Vocabulary.build(
            pa.array([END_TOKEN]), np.zeros(1, np.int64), total_mass
        )
    words = selected["token"].combine_chunks()
    return Vocabulary.build(words, selected["count"].to_numpy(), total_mass)


def _make_slice_batch(start: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"slice": [start], "values": [values.astype(np.float32).tobytes()]}
    )


def _apply_gradient_step(
    texts: DataFrame,
    model: MaxEntModel,
    config: TrainingConfig,
    checkpoint: storage.IterationCheckpoint,
) -> None:
    """Update the model's weights in place with one gradient step.

    Each weight slice's observed and expected counts are summed in a single task, which writes only
    the weight deltas to `checkpoint`. The driver fetches the deltas one partition at a time.
    """
    broadcast_model = texts.sparkSession.sparkContext.broadcast(model)
    shape = (2, *model.weights.shape)
    schema = "slice bigint, values binary"

    def compute_feature_counts(batches: Batches) -> Batches:
        vocabulary = broadcast_model.value.vocabulary
        totals, counts = np.zeros((2, *shape), np.float32)
        for batch in batches:
            words = _tokenize_batch(batch)
            word_ids = vocabulary.numbers_of(words.distinct)[words.codes]
            broadcast_model.value.count_features(
                vocabulary.with_ends(word_ids, words.counts), *counts
            )
            # Accumulate per batch: per-token increments to a large total would be lost to rounding.
            totals += counts
            counts.fill(0)
        for start in range(0, totals[0].size, _SLICE_WEIGHTS):
            values = totals.reshape(2, -1)[:, start : start + _SLICE_WEIGHTS]
            if values.any():
                yield _make_slice_batch(start, values)

    def compute_weight_deltas(batches: Batches) -> Batches:
        slice_sums: dict[int, np.ndarray] = {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            values = np.frombuffer(row["values"], np.float32).astype(np.float64)
            slice_sums[row["slice"]] = slice_sums.get(row["slice"], 0) + values
        for start, values in slice_sums.items():
            counts = values.astype(np.float32).reshape(2, -1)
            yield _make_slice_batch(
                start, weight_changes(*counts, config.rate, config.damping)
            )

    partial_counts = map_batches(
        texts, compute_feature_counts, schema, _BATCH_BYTES
    ).repartition("slice")
    deltas = checkpoint.advance(
        map_batches(partial_counts, compute_weight_deltas, schema)
    )
    broadcast_model.destroy()
    for start, values in deltas.toLocalIterator():
        model.weights.ravel()[start : start + _SLICE_WEIGHTS] += np.frombuffer(
            values, np.float32
        )


def fit_language_model(
    docs: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text_column: str = "text",
) -> LanguageModel:
    """Fit the model on the full text of every document using distributed gradient steps.

    A null or empty text contributes only its end token, and duplicate rows are each counted. Empty
    input yields a model that knows no tokens and assigns each a probability of 1. Partitioning
    affects only floating-point rounding.
    """
    texts = docs.select(text_column).toDF("text")
    counts = storage.materialize(_count_tokens(texts), "token-counts")
    n_tokens, n_distinct = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    vocabulary = _build_vocabulary(counts, n_tokens + n_distinct + 1, config)
    release_memory()

    hash_bits = config.hash_bits_for(n_tokens)
    model = MaxEntModel.untrained(vocabulary, hash_bits)
    n_tasks = n_tokens // (config.updates * _TASK_TOKENS_PER_ROW * 2**hash_bits) + 1
    n_tasks = min(n_tasks, shuffle_partitions(docs.sparkSession))
    checkpoint = storage.IterationCheckpoint(docs.sparkSession, "weight-changes")
    for step in range(config.updates):
        mini_batch = texts.filter(
            F.pmod(F.xxhash64("text"), F.lit(config.updates)) == step
        )
        _apply_gradient_step(mini_batch.coalesce(n_tasks), model, config, checkpoint)
    return LanguageModel(model, counts, n_tokens, n_distinct)


def _compute_partial_scores(texts: DataFrame, model: MaxEntModel) -> DataFrame:
    """Score texts with the broadcast model and emit the `rare` words for a later count lookup."""
    broadcast_model = texts.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Batches) -> Batches:
        vocabulary = broadcast_model.value.vocabulary
        log_counts = np.log10(np.append(vocabulary.counts, 0) + 1.0)
        for batch in batches:
            words = _tokenize_batch(batch)
            word_ids = vocabulary.numbers_of(words.distinct)[words.codes]
            is_rare = word_ids >= vocabulary.rare
            rare_offsets = arrays.lengths_to_offsets(
                arrays.row_sums(is_rare, words.counts)
            )
            rare_words = pa.ListArray.from_arrays(
                rare_offsets, words.distinct.take(words.codes[is_rare])
            )
            tokens = vocabulary.with_ends(word_ids, words.counts)
            lengths = words.counts + 1
            token_log_counts = log_counts.take(tokens, mode="clip")
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n_tokens": lengths,
                    "n_known": arrays.row_sums(token_log_counts > 0, lengths),
                    "log_counts": arrays.row_sums(token_log_counts, lengths),
                    "gain": arrays.row_sums(
                        broadcast_model.value.log10_gains(tokens), lengths
                    ),
                    "rare": rare_words,
                }
            )

    extra_fields = "n_tokens bigint, n_known bigint, log_counts double, gain double, rare array<string>"
    return map_batches(
        texts,
        score_batches,
        build_output_schema(texts, ["id"], extra_fields),
        _BATCH_BYTES,
    )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score each row, returning only the id, `n_tokens`, `n_known`, `base_score` and `score`.

    `score` is the log10 probability of the full text, treating all unseen words as the same token.
    `base_score` is the unigram-only log10 probability with add-one smoothing. A null or empty text
    is scored as just its end token. Rows with null or duplicate ids are scored independently, and
    empty input returns an empty DataFrame.
    """
    texts = docs.select(id_column, text_column).toDF("id", "text")
    scores = _compute_partial_scores(texts, model.core).withColumn(
        "row", F.monotonically_increasing_id()
    )
    scores = storage.materialize(scores, "partial-scores")
    rare_words = scores.select("row", F.explode("rare").alias("token"))
    rare_stats = lookup_join(rare_words, model.counts, ["token"]).groupBy("row")
    rare_stats = rare_stats.agg(F.count("*"), F.sum(F.log10(F.col("count") + 1))).toDF(
        "row", "seen", "logs"
    )

    log_mass = math.log10(model.n_tokens + model.n_distinct + 1)
    base_score = (
        F.col("log_counts") + F.zeroifnull("logs") - F.col("n_tokens") * log_mass
    )
    return scores.join(rare_stats, "row", "left").select(
        F.col("id").alias(id_column),
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("seen")).alias("n_known"),
        base_score.alias("base_score"),
        (base_score + F.col("gain")).alias("score"),
    )
