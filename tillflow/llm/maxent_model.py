"""A hashed maximum-entropy language model with a class-factored softmax.

The probability of a word is that of its class times that of the word within the class (Goodman,
"Classes for Fast Maximum Entropy Training", 2001). Both factors are softmaxes. Their unigram
features are the smoothed log counts, and their context features are hashed into weight tables
(Mikolov et al., "Strategies for Training Large Scale Neural Network Language Models", 2011): the
previous word (bigram), the previous two words (trigram), and the word two positions back
(skip-gram). Rare words keep their own IDs in these features. A fourth feature, the previous word's
cell, provides a backoff when that word is rare or unseen.

Each feature selects one row of `WIDTH` weights. In the first factor, the columns are the classes.
In the second, the words of a class share the columns, so the exact normaliser also has `WIDTH`
terms regardless of class size. A word's (class, column) pair is its *cell*. Cells are formed by
sorting the words by suffix and splitting them into buckets of roughly equal corpus frequency.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillflow.llm import arrays
from tillflow.llm.batches import hash_strings

WIDTH = 16
FACTORS = 2
TEMPLATES = 4

# The end-of-text token is the empty string, which cannot collide with a real word.
END_TOKEN = ""

_CHUNK_TOKENS = 8192


@dataclass(frozen=True)
class Vocabulary:
    """Frequent `words` and their `counts`. Other words get IDs >= `rare` and share one cell."""

    words: pa.StringArray
    counts: np.ndarray
    cells: np.ndarray
    cell_mass: np.ndarray

    @classmethod
    def build(
        cls, words: pa.StringArray, counts: np.ndarray, total_mass: int
    ) -> "Vocabulary":
        """Build a vocabulary from `words`, which must include `END_TOKEN`.

        With add-one smoothing, each word accounts for its count plus one out of `total_mass`.
        """
        suffix_order = pc.sort_indices(pc.utf8_reverse(words)).to_numpy()
        words = words.take(suffix_order)
        counts = counts[suffix_order]
        mass = counts + 1.0
        rare_cell = WIDTH * WIDTH - 1
        cells = ((np.cumsum(mass) - mass / 2) / mass.sum() * rare_cell).astype(np.int64)
        cells = np.append(cells, rare_cell)
        cell_mass = np.bincount(cells, np.append(mass, max(total_mass - mass.sum(), 1)))
        return cls(words, counts, cells, cell_mass.reshape(WIDTH, WIDTH))

    @property
    def rare(self) -> int:
        return len(self.words)

    def numbers_of(self, words: pa.StringArray) -> np.ndarray:
        """Map words to token IDs: the vocabulary index, or `rare` plus a 62-bit hash if absent."""
        token_ids = (
            pc.index_in(words, self.words)
            .fill_null(self.rare)
            .to_numpy()
            .astype(np.int64)
        )
        is_rare = token_ids == self.rare
        if is_rare.any():
            token_ids[is_rare] += (hash_strings(words.filter(is_rare)) >> 2).view(
                np.int64
            )
        return token_ids

    @staticmethod
    def with_ends(token_ids: np.ndarray, text_lengths: np.ndarray) -> np.ndarray:
        """Append `END_TOKEN` to each text. It sorts first, so its ID is 0."""
        return np.insert(token_ids, np.cumsum(text_lengths), 0)


@dataclass(frozen=True)
class _Softmax:
    """One factor's feature rows, target columns and predictions for a chunk of tokens."""

    tokens: slice
    factor: int
    rows: list[np.ndarray]
    targets: np.ndarray
    probabilities: np.ndarray
    log_gains: np.ndarray


@dataclass(frozen=True)
class MaxEntModel:
    vocabulary: Vocabulary
    weights: np.ndarray

    @classmethod
    def untrained(cls, vocabulary: Vocabulary, hash_bits: int) -> "MaxEntModel":
        """Return a model with zero context weights, equivalent to the add-one unigram model."""
        return cls(
            vocabulary, np.zeros((FACTORS, TEMPLATES, 2**hash_bits, WIDTH), np.float32)
        )

    def _softmaxes(self, tokens: np.ndarray) -> Iterator[_Softmax]:
        """Evaluate both factors for complete texts, in chunks that fit in the CPU cache."""
        mass = self.vocabulary.cell_mass
        class_prior = (mass.sum(axis=1) / mass.sum()).astype(np.float32)
        column_prior = (mass / np.maximum(mass.sum(axis=1, keepdims=True), 1)).astype(
            np.float32
        )
        hash_bits = self.weights.shape[2].bit_length() - 1
        ones = np.ones(WIDTH, np.float32)

        cells = self.vocabulary.cells
        prev_tokens = np.roll(tokens, 1)
        prev2_tokens = np.where(prev_tokens == 0, 0, np.roll(prev_tokens, 1))
        for start in range(0, len(tokens), _CHUNK_TOKENS):
            chunk = slice(start, start + _CHUNK_TOKENS)
            bigram = prev_tokens[chunk]
            skipgram = prev2_tokens[chunk]
            trigram = arrays.mix64(skipgram.view(np.uint64)).view(np.int64) + bigram
            contexts = (bigram, trigram, skipgram, cells.take(bigram, mode="clip"))
            classes, columns = np.divmod(cells.take(tokens[chunk], mode="clip"), WIDTH)
            factors = (
                (0, classes, class_prior),
                (classes, columns, column_prior.take(classes, axis=0)),
            )
            for factor, (class_offset, targets, prior) in enumerate(factors):
                # Mix the key bits, or contexts that collide for one class would collide for all.
                keys = (
                    (context * WIDTH + class_offset).view(np.uint64)
                    for context in contexts
                )
                rows = [
                    arrays.hash_to_slots(arrays.mix64(key), hash_bits) for key in keys
                ]
                logits = self.weights[factor, 0].take(rows[0], axis=0)
                for template in range(1, TEMPLATES):
                    logits += self.weights[factor, template].take(
                        rows[template], axis=0
                    )
                target_logits = logits[np.arange(len(targets)), targets]
                probs = np.exp(logits, out=logits)
                probs *= prior
                norm = probs @ ones
                probs /= norm[:, None]
                yield _Softmax(
                    chunk, factor, rows, targets, probs, target_logits - np.log(norm)
                )

    def log10_gains(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's log10 likelihood ratio relative to the unigram model."""
        gains = np.zeros(len(tokens))
        for softmax in self._softmaxes(tokens):
            gains[softmax.tokens] += softmax.log_gains
        return gains / np.log(10)

    def count_features(
        self, tokens: np.ndarray, observed: np.ndarray, expected: np.ndarray
    ) -> None:
        """Accumulate feature counts in place; `observed - expected` is the log-likelihood gradient."""
        columns = np.arange(WIDTH)
        for softmax in self._softmaxes(tokens):
            # An unpickled model has its own copy of the float32 dtype, which makes `add.at` ten
            # times slower. The view restores the built-in dtype.
            probs = softmax.probabilities.ravel().view(np.float32)
            for template, rows in enumerate(softmax.rows):
                table = (softmax.factor, template)
                row_offsets = rows * WIDTH
                np.add.at(
                    observed[table].ravel(),
                    row_offsets + softmax.targets,
                    np.float32(1),
                )
                flat_indices = (row_offsets[:, None] + columns).ravel()
                np.add.at(expected[table].ravel(), flat_indices, probs)


def weight_changes(
    observed: np.ndarray, expected: np.ndarray, learning_rate: float, damping: float
) -> np.ndarray:
    """Return the gradient ascent update, scaled by each weight's inverse estimated curvature."""
    return learning_rate * (observed - expected) / ((observed + expected) / 2 + damping)
