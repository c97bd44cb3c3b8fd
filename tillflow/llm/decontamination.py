"""Finding benchmark text in a corpus by winnowing.

The fingerprints are those of Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for
Document Fingerprinting" (2003). A window of words holds several k-grams, and the one with the least
hash is its fingerprint. Equal windows choose the same k-gram, so no shared window is missed, and
neighbouring windows mostly do too, so a text has far fewer fingerprints than windows.

A document's fingerprints meet a bitmap of the benchmark's, of at most 16 MB, where the document is
read. Only the hits are extended to the windows around them and shuffled. The join compares their
words, so no hash collision can flag a document.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow import storage
from tillflow.llm.expressions import (
    ngram_hash,
    let,
    normalized_word_count,
    normalized_words,
    window_starts,
)
from tillflow.llm.tables import row_key, unique_column_name, anti_join
from tillflow.operators.skew import lookup_join, bitmap_prefilter

# A mark is a k-gram's hash in the upper half of a long, and its position in the lower half. The
# least mark of a window is thus its fingerprint, and the leftmost on ties.
_POSITION_MASK = 2**32 - 1


def _extract_fingerprint(mark: Column) -> Column:
    return F.shiftright(mark, 32)


def _window_text(words: Column, start: Column, width: Column) -> Column:
    return F.array_join(
        F.transform(F.sequence(start, start + width - 1), lambda i: words[i]), " "
    )


@dataclass(frozen=True)
class Winnowing:
    """Finds every shared run of `window` words, through fingerprints of `gram` words."""

    window: int = 10
    gram: int = 6

    def __post_init__(self):
        if not 1 <= self.gram <= self.window:
            raise ValueError("gram must lie between 1 and window")

    def window_marks(self, words: Column, width: int) -> Column:
        """Return the least mark of every window of `width` words."""
        gram = min(self.gram, width)

        def mark(start: Column) -> Column:
            return (
                ngram_hash(words, start, gram)
                .bitwiseAND(~_POSITION_MASK)
                .bitwiseOR(start)
            )

        def minima(marks: Column) -> Column:
            shifts = range(1, width - gram + 1)
            return F.transform(
                window_starts(words, width),
                lambda start: F.least(
                    marks[start], *(marks[start + shift] for shift in shifts)
                ),
            )

        marks = F.transform(window_starts(words, gram), mark)
        return marks if gram == width else let(marks, minima)

    def _row_marks(self, widths: list[int]) -> Column:
        """Return the window marks of a row's `words` for its own `width`, one of `widths`."""
        words, width = F.col("words"), F.col("width")
        return F.coalesce(
            *(F.when(width == w, self.window_marks(words, w)) for w in widths)
        )

    def _item_windows(self, items: DataFrame, widths: list[int]) -> DataFrame:
        """Give one row per distinct window, so that one which many items share makes no pairs."""
        words, width = F.col("words"), F.col("width")
        windows = F.transform(
            self._row_marks(widths),
            lambda mark, start: F.struct(
                _extract_fingerprint(mark).alias("fingerprint"),
                _window_text(words, start, width).alias("window"),
            ),
        )
        grouped = items.select("item_id", F.inline(windows)).groupBy(
            "fingerprint", "window"
        )
        return grouped.agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))

    def _fingerprints(self, texts: DataFrame, widths: list[int]) -> DataFrame:
        """Give a row per fingerprint. Generated code passes `words` along without copying them."""
        # An inner explode would add a filter that computes all marks a second time.
        return (
            texts.select("key", normalized_words(F.col("text")).alias("words"))
            .select("*", F.explode(F.lit(widths)).alias("width"))
            .withColumn("marks", F.array_distinct(self._row_marks(widths)))
            .select("key", "words", "width", F.explode_outer("marks").alias("mark"))
            .withColumn("fingerprint", _extract_fingerprint(F.col("mark")))
        )

    def _extended(self, hits: DataFrame) -> DataFrame:
        """Extend each hit to all windows that hold its k-gram."""
        words, width = F.col("words"), F.col("width")
        position = F.col("mark").bitwiseAND(_POSITION_MASK).cast("int")
        first = F.greatest(position - F.greatest(width - self.gram, F.lit(0)), F.lit(0))
        reach = (
            F.get(words, first + shift) for shift in range(2 * self.window - self.gram)
        )
        length = F.least(position + width, F.size(words)) - first
        around = F.slice(F.array(*reach), 1, length).alias("words")
        windows = F.transform(
            window_starts(words, width),
            lambda start: F.struct(
                (F.col("first") + start).alias("start"),
                _window_text(words, start, width).alias("window"),
            ),
        )
        surroundings = hits.select(
            "key", "fingerprint", "width", first.alias("first"), around
        )
        return surroundings.select("key", "fingerprint", "width", F.inline(windows))

    def occurrences(self, texts: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return `key, start, width, item_ids` for each place of a window in `key, text`."""
        items = benchmark.select(
            "item_id", normalized_words(F.col("text")).alias("words")
        )
        items = items.withColumn("width", F.least(F.size("words"), F.lit(self.window)))
        short = (
            items.filter(F.col("width").between(1, self.window - 1))
            .select("width")
            .distinct()
        )
        widths = [self.window, *sorted(row.width for row in short.collect())]

        wanted = storage.materialize(
            self._item_windows(items, widths), "benchmark-windows"
        )
        hits = bitmap_prefilter(
            self._fingerprints(texts, widths), wanted.select("fingerprint")
        )
        candidates = storage.materialize(self._extended(hits), "candidate-windows")
        matches = lookup_join(candidates, wanted, ["fingerprint", "window"])
        return matches.select("key", "start", "width", "item_ids")


def _union_arrays(sets: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(sets)))


def _positions_to_spans(positions: Column) -> Column:
    """Merge distinct positions, given in order, into runs of `first` to `last`."""
    firsts = F.filter(
        positions, lambda at, i: ~F.get(positions, i - 1).eqNullSafe(at - 1)
    )
    lasts = F.filter(
        positions, lambda at, i: ~F.get(positions, i + 1).eqNullSafe(at + 1)
    )
    return F.zip_with(
        firsts, lasts, lambda a, b: F.struct(a.alias("first"), b.alias("last"))
    )


def _select_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(row_key(id_column, text_column), text_column).toDF("key", "text")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    winnowing: Winnowing = Winnowing(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Mark the words of each document that lie in a window of a benchmark item (`item_id, text`).

    An item with fewer words than a window is one window, and an item without words has none. Adds,
    in place of any columns of these names: `n_words`; `hit_spans`, the runs of such words, counted
    from 0; `n_hit`, their words; `item_ids`, distinct and sorted; and `contaminated`.

    Every row gets the result of its own whole text, even if its id is null or repeated. A null or
    empty text has no words and is clean, as is every text if the benchmark is empty. An item with a
    null id hits words, but is not listed.
    """
    found = winnowing.occurrences(
        _select_keyed_texts(docs, id_column, text_column), benchmark
    )
    windows = F.collect_set(F.struct("start", "width"))
    covered = F.transform(
        windows, lambda w: F.sequence(w["start"], w["start"] + w["width"] - 1)
    )
    hits = found.groupBy("key").agg(
        _union_arrays(covered).alias("positions"),
        _union_arrays(F.collect_set("item_ids")).alias("item_ids"),
    )

    key = unique_column_name(docs, "key")
    name = unique_column_name(docs, "hit")
    hits = hits.select(
        F.col("key").alias(key), F.struct("positions", "item_ids").alias(name)
    )
    positions = F.coalesce(F.col(name)["positions"], F.array())
    measured = {
        key: row_key(id_column, text_column),
        "n_words": normalized_word_count(F.col(text_column)),
    }
    results = {
        "hit_spans": let(positions, _positions_to_spans),
        "n_hit": F.size(positions).cast("bigint"),
        "item_ids": F.coalesce(F.col(name)["item_ids"], F.array()),
        "contaminated": F.col(name).isNotNull(),
    }
    return (
        docs.withColumns(measured)
        .join(hits, key, "left")
        .withColumns(results)
        .drop(key, name)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    winnowing: Winnowing = Winnowing(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep, unchanged, the rows that `find_contamination` finds clean."""
    found = winnowing.occurrences(
        _select_keyed_texts(docs, id_column, text_column), benchmark
    )
    return anti_join(docs, row_key(id_column, text_column), found.select("key"))
