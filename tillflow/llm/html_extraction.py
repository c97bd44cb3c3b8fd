"""Extract the main text of web pages by removing content repeated across a host's pages.

The tags and words of a host's pages are concatenated into one token stream. A suffix array groups
identical n-grams, giving the number of distinct pages that contain each one. Blocks covered by
long, repeated n-grams are dropped as boilerplate, and unique content is kept.

A host may be too large for one task, so its pages are sharded, with one suffix array per shard.
N-gram page counts are aggregated across the whole host before any block is classified.

Repetition can't detect boilerplate that appears only once, such as comments, or any boilerplate on
a single-page host, so the remaining blocks are then filtered with markup heuristics.
"""

import hashlib
import json
import math
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import storage
from tillflow.llm import arrays
from tillflow.llm.batches import (
    Batches,
    replace_invalid_utf8,
    build_output_schema,
    hash_strings,
    map_batches,
    split_words,
)
from tillflow.llm.html_blocks import Block, BlockElement, Zone, parse_blocks
from tillflow.llm.tables import materialize_lookup
from tillflow.operators.ordered import running_sum, scan
from tillflow.operators.skew import lookup_join, shuffle_partitions

Page = tuple[Block, ...]

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_MAX_LINK_DENSITY = 0.8
_PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
_ZSTD_LEVEL = 6

# The n-gram hashes are larger than the compressed pages, so they are shuffled in multiple passes.
_MAX_PASSES = 4
# Hosts below this fraction of a bucket are too small to skew the passes and are assigned by hash.
_SMALL_HOST_FRACTION = 1 / 16
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first `depth` tokens using prefix doubling.

    Returns the suffix start indices and a mask of suffixes that differ from their predecessor.
    Sorting deeper would not change coverage: a longer repeat is a chain of `depth`-token repeats.
    """
    ranks = tokens.astype(np.int64) + 1
    prefix_length = 1
    while True:
        step = min(prefix_length, depth - prefix_length)
        keys = ranks << 32
        keys[: max(len(keys) - step, 0)] |= ranks[step:]
        order = np.argsort(keys)
        is_new_prefix = arrays.run_start_mask(keys[order])
        prefix_length += step
        if prefix_length == depth:
            return order, is_new_prefix
        ranks[order] = np.cumsum(is_new_prefix)


class _NgramIndex:
    """Index of the distinct n-grams of `length` tokens within pages, in suffix array order."""

    def __init__(self, tokens: np.ndarray, page_lengths: np.ndarray, length: int):
        page_indices = arrays.lengths_to_row_indices(page_lengths)
        order, is_new_prefix = suffix_array(tokens, length)
        within_page = order + length <= np.cumsum(page_lengths)[page_indices[order]]
        is_first = arrays.run_start_mask(np.cumsum(is_new_prefix)[within_page])
        self._length, self._n_tokens = length, len(tokens)
        self._starts = order[within_page]
        self._numbers = np.cumsum(is_first) - 1
        self._firsts = self._starts[is_first]
        ngram_page_pairs = np.sort(self._numbers << 32 | page_indices[self._starts])
        self._sightings = ngram_page_pairs[arrays.run_start_mask(ngram_page_pairs)]

    def page_counts(self, excluded_pages: list[int] | None = None) -> np.ndarray:
        """Count the pages containing each n-gram, skipping the indices in `excluded_pages`."""
        ngram_page_pairs = self._sightings
        if excluded_pages:
            ngram_page_pairs = ngram_page_pairs[
                ~np.isin(ngram_page_pairs & 0xFFFFFFFF, excluded_pages)
            ]
        return np.bincount(ngram_page_pairs >> 32, minlength=len(self._firsts))

    def hashes(self, token_hashes: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(self._firsts), np.uint64)
        for shift in range(self._length):
            hashes = arrays.mix64(hashes + token_hashes[shift:][self._firsts])
        return hashes.view(np.int64)

    def most_per_token(self, page_counts: np.ndarray) -> np.ndarray:
        counts_at_start = np.zeros(self._n_tokens, np.int64)
        counts_at_start[self._starts] = page_counts[self._numbers]
        max_counts = counts_at_start.copy()
        for shift in range(1, self._length):
            np.maximum(
                max_counts[shift:], counts_at_start[:-shift], out=max_counts[shift:]
            )
        return max_counts


def pages_per_token(
    tokens: np.ndarray, page_lengths: np.ndarray, ngram_size: int
) -> np.ndarray:
    """For each token, return the maximum page count among the n-grams that cover it."""
    ngrams = _NgramIndex(tokens, page_lengths, ngram_size)
    return ngrams.most_per_token(ngrams.page_counts())


class _TokenStream:
    """The concatenated tag and word tokens of distinct pages."""

    def __init__(self, pages: list[Page]):
        texts = [
            f"<{element.tag}> {text} </{element.tag}>"
            for page in pages
            for text, element, _ in page
        ]
        self.pages = pages
        self.tokens = split_words(pa.array(texts, pa.large_string()))
        self.blocks_per_page = np.array([len(page) for page in pages])
        self.page_lengths = arrays.row_sums(self.tokens.counts, self.blocks_per_page)

    def hashed_runs(self, length: int) -> tuple[_NgramIndex, np.ndarray]:
        """Return the n-gram index and its 64-bit hashes, which are stable across streams."""
        ngrams = _NgramIndex(self.tokens.codes, self.page_lengths, length)
        if not len(self.tokens.codes):
            return ngrams, np.zeros(0, np.int64)
        return ngrams, ngrams.hashes(
            hash_strings(self.tokens.distinct)[self.tokens.codes]
        )


def _article_mask(
    blocks: tuple[Block, ...], weighted_token_counts: np.ndarray, use_markup: bool
) -> np.ndarray:
    """Return a mask of the blocks that the markup identifies as the article.

    If there are none, fall back to the paragraphs and headings of the element whose paragraphs have
    the highest weighted token count.
    """
    is_marked = np.array([block.box.zone >= Zone.MAIN for block in blocks], bool)
    if use_markup and is_marked.any():
        return is_marked
    parent_scores: Counter[int] = Counter()
    for block, weighted_count in zip(blocks, weighted_token_counts):
        if block.box.tag == "p" and not (
            use_markup and block.box.zone == Zone.FURNITURE
        ):
            parent_scores[block.box.parent] += weighted_count
    best_parent = max(parent_scores, key=parent_scores.get, default=None)
    return np.array(
        [
            element.parent == best_parent and element.tag in _PROSE_TAGS
            for _, element, _ in blocks
        ],
        bool,
    )


def _filter_content_by_markup(blocks: list[Block]) -> list[Block]:
    """Keep the article if the page marks one; otherwise drop boilerplate and link-heavy blocks."""
    best_zone = max([Zone.UNMARKED, *(block.box.zone for block in blocks)])
    candidates = [block for block in blocks if block.box.zone == best_zone]
    if best_zone == Zone.ARTICLE:
        return candidates
    return [
        block
        for block in candidates
        if block.link_chars < _MAX_LINK_DENSITY * len(block.text)
    ]


@dataclass(frozen=True)
class BoilerplateDetector:
    """Detects boilerplate blocks from repetition across a host's pages.

    A block is boilerplate if at least `min_cover` of its tokens are covered by n-grams of length
    `min_run` that appear on at least `min_pages` distinct pages. Articles quote and copy each other,
    so inside an article the threshold is `article_share` of the pages (at least `article_pages`),
    and such blocks must make up at most half of it. If `use_markup` is false, zone hints are ignored.

    A shard holds at most `shard_pages` rows and, unless it is a single page, `shard_bytes`. These
    two settings only bound task memory and do not affect the output.
    """

    min_run: int = 8
    min_cover: float = 0.8
    min_pages: int = 2
    article_share: float = 0.9
    article_pages: int = 5
    use_markup: bool = True
    shard_pages: int = 200
    shard_bytes: int = 16 * 2**20

    def _repetition(
        self, stream: _TokenStream, token_page_counts: np.ndarray, n_pages: int
    ) -> list[np.ndarray]:
        """Compute repetition metrics as one array per distinct page, with one row per block.

        The columns are coverage at the non-article threshold, coverage at the article threshold,
        and the weighted token count, where a token that appears on `n` pages has weight `1 / n`.
        """
        tokens = stream.tokens
        blocks_per_page = stream.blocks_per_page
        thresholds = self.min_pages, max(
            self.article_pages, self.article_share * n_pages
        )
        coverages = [
            arrays.row_sums(token_page_counts >= n, tokens.counts) / tokens.counts
            for n in thresholds
        ]
        weighted_token_counts = arrays.row_sums(
            1 / np.maximum(token_page_counts, 1), tokens.counts
        )
        return np.split(
            np.column_stack([*coverages, weighted_token_counts]),
            np.cumsum(blocks_per_page)[:-1],
        )

    def _main_text(self, blocks: tuple[Block, ...], metrics: np.ndarray) -> str:
        is_repeated, is_sitewide = (metrics[:, :2] >= self.min_cover).T
        in_article = _article_mask(blocks, metrics[:, 2], self.use_markup)
        article_chars = in_article * [len(block.text) for block in blocks]
        is_duplicate_article = (
            2 * article_chars[is_sitewide].sum() > article_chars.sum()
        )
        is_boilerplate = np.where(
            in_article, is_sitewide & ~is_duplicate_article, is_repeated
        )
        candidates = list(compress(blocks, ~is_boilerplate))
        content_blocks = (
            _filter_content_by_markup(candidates) if self.use_markup else candidates
        )
        return "\n\n".join(block.text for block in content_blocks)

    def judge(
        self, stream: _TokenStream, token_page_counts: np.ndarray, n_pages: int
    ) -> list[str]:
        """Extract the main text for a subset of a host's `n_pages`, using host-wide page counts."""
        return list(
            map(
                self._main_text,
                stream.pages,
                self._repetition(stream, token_page_counts, n_pages),
            )
        )

    def whole_host(self, pages: list[Page]) -> list[str]:
        """Extract the main text for all distinct pages of one host."""
        stream = _TokenStream(pages)
        token_page_counts = pages_per_token(
            stream.tokens.codes, stream.page_lengths, self.min_run
        )
        return self.judge(stream, token_page_counts, len(pages))

    def main_texts(self, sources: list[str | None]) -> list[str]:
        """Extract the main text of one host's pages. Pages with identical blocks count once."""
        pages = [tuple(parse_blocks(source or "")) for source in sources]
        distinct_pages = list(dict.fromkeys(pages))
        text_by_page = dict(zip(distinct_pages, self.whole_host(distinct_pages)))
        return [text_by_page[page] for page in pages]


def _serialize_shard(sources: list[str | None]) -> dict:
    """Parse and compress a shard's distinct pages. `numbers` maps each row to its page index."""
    line_by_source = {
        source: _serialize_page(source) for source in dict.fromkeys(sources)
    }
    index_by_line = {
        line: index for index, line in enumerate(dict.fromkeys(line_by_source.values()))
    }
    content = b"\n".join(index_by_line)
    return {
        "numbers": [index_by_line[line_by_source[source]] for source in sources],
        "digests": [
            hashlib.blake2b(line, digest_size=16).digest() for line in index_by_line
        ],
        "size": len(content),
        "content": pa.Codec("zstd", _ZSTD_LEVEL).compress(content, asbytes=True),
    }


def _serialize_page(source: str | None) -> bytes:
    return json.dumps(
        parse_blocks(source or ""), ensure_ascii=False, separators=(",", ":")
    ).encode()


def _deserialize_shards(
    batches: Batches,
) -> Iterator[tuple[pa.StructScalar, list[Page]]]:
    """Yield each stored shard with its distinct pages."""

    def deserialize_block(text: str, element_fields: list, link_chars: int) -> Block:
        tag, zone, number, parent = element_fields
        return Block(text, BlockElement(tag, Zone(zone), number, parent), link_chars)

    for shard in (shard for batch in batches for shard in batch.to_struct_array()):
        compressed = shard["content"].as_py()
        size = shard["size"].as_py()
        lines = pa.decompress(compressed, size, "zstd", asbytes=True).split(b"\n")
        yield shard, [
            tuple(deserialize_block(*fields) for fields in json.loads(line))
            for line in lines
        ]


def _materialize_shards(df: DataFrame, detector: BoilerplateDetector) -> DataFrame:
    """Split each partition into single-host shards and materialize each as a row with a unique id.

    Shards from the same batch form a `bundle`, identified by its first shard id. The table is
    bucketed by bundle because bucketing by shard would write a file for every small host.
    """

    def build_shards(batches: Batches) -> Batches:
        for batch in batches:
            is_new_host = arrays.run_start_mask(
                batch["host"].dictionary_encode().indices.to_numpy()
            )
            positions = np.arange(batch.num_rows)
            positions -= np.maximum.accumulate(positions * is_new_host)
            offsets = np.append(
                np.flatnonzero(positions % detector.shard_pages == 0), batch.num_rows
            )
            sources = batch["html"].to_pylist()
            serialized = [
                _serialize_shard(sources[start:end]) for start, end in pairwise(offsets)
            ]
            yield pa.record_batch(
                {
                    **{
                        name: pa.ListArray.from_arrays(offsets, batch[name])
                        for name in ("id", "url")
                    },
                    "host": batch["host"].take(offsets[:-1]),
                    **{
                        name: [shard[name] for shard in serialized]
                        for name in serialized[0]
                    },
                    "place": np.arange(len(serialized)),
                }
            )

    array_df = df.select(F.array("id").alias("id"), F.array("url").alias("url"))
    extra_fields = "host string, numbers array<bigint>, digests array<binary>, size bigint, content binary"
    schema = build_output_schema(
        array_df, ["id", "url"], f"{extra_fields}, place bigint"
    ).toNullable()
    # Sort duplicate pages together so that a shard of duplicates needs only one parse.
    sorted_df = df.sortWithinPartitions("host", F.xxhash64("html"))
    shards = map_batches(sorted_df, build_shards, schema, detector.shard_bytes)
    with_shard_id = shards.withColumn("shard", F.monotonically_increasing_id())
    with_bundle_id = with_shard_id.withColumn(
        "bundle", F.col("shard") - F.col("place")
    ).drop("place")
    n_buckets = shuffle_partitions(df.sparkSession)
    return storage.materialize_in_buckets(with_bundle_id, "pages", "bundle", n_buckets)


def _join_shard_details(shards: DataFrame, details: DataFrame) -> DataFrame:
    """Left join `details` on `bundle, shard` without shuffling the page content."""
    entry = F.struct("shard", F.struct(*details.drop("bundle", "shard").columns))
    details_by_shard = F.map_from_entries(F.collect_list(entry))
    bundles = details.groupBy("bundle").agg(details_by_shard.alias("details"))
    # Force a sort-merge join: compressed arrays can look small enough to broadcast when they aren't.
    joined = shards.join(bundles.hint("merge"), "bundle", "left")
    shard_details = F.try_element_at("details", F.col("shard"))
    return joined.withColumn("details", shard_details).select(
        *shards.columns, "details.*"
    )


def _deduplicate_pages(shards: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find pages duplicated across shards so that each is counted only in its first shard.

    Returns each shard's duplicate page indices (`copies`) and its host's distinct `n_pages`.
    """
    keys = ["bundle", "shard"]
    pages = shards.select(
        "host", *keys, F.posexplode("digests").alias("number", "digest")
    )
    distinct_pages = pages.groupBy("host", "digest").agg(F.min("shard").alias("first"))
    duplicates = lookup_join(pages, distinct_pages, ["host", "digest"]).filter(
        F.col("shard") > F.col("first")
    )
    duplicates = storage.materialize(duplicates.select(*keys, "number"), "page-copies")
    duplicates_by_shard = duplicates.groupBy(*keys).agg(
        F.collect_list("number").alias("copies")
    )
    host_page_counts = distinct_pages.groupBy("host").agg(F.count("*").alias("n_pages"))
    return duplicates_by_shard, lookup_join(
        shards.select("host", *keys), host_page_counts, ["host"]
    ).drop("host")


def _emit_ngram_counts(shards: DataFrame, ngram_size: int, n_passes: int) -> DataFrame:
    """Emit each shard's n-gram hashes and page counts where `bucket % n_passes == first_bucket`."""

    def count_ngrams(batches: Batches) -> Batches:
        for shard, pages in _deserialize_shards(batches):
            ngrams, hashes = _TokenStream(pages).hashed_runs(ngram_size)
            counts = ngrams.page_counts(shard["copies"].as_py()).astype(np.int32)
            buckets = hashes % shard["buckets"].as_py()
            selected = np.flatnonzero(
                buckets % n_passes == shard["first_bucket"].as_py()
            )
            selected = selected[np.argsort(buckets[selected])]
            starts = np.flatnonzero(arrays.run_start_mask(buckets[selected]))
            offsets = np.append(starts, len(selected))
            if len(selected):
                yield pa.record_batch(
                    {
                        **{
                            name: pa.repeat(shard[name], len(starts))
                            for name in ("host", "shard")
                        },
                        "bucket": buckets[selected[starts]],
                        "hashes": pa.ListArray.from_arrays(offsets, hashes[selected]),
                        "counts": pa.ListArray.from_arrays(offsets, counts[selected]),
                    }
                )

    input_df = shards.select(
        "host", "shard", "size", "content", "copies", "buckets", "first_bucket"
    )
    schema = "host string, shard bigint, bucket bigint, hashes array<bigint>, counts array<int>"
    return map_batches(
        input_df.filter(F.col("first_bucket") < F.col("buckets")), count_ngrams, schema
    )


def _aggregate_ngram_counts(bucket: pa.Table) -> pa.Table:
    """Sum page counts per n-gram and return, per shard, the totals it can't compute locally."""
    hash_lists = bucket["hashes"].combine_chunks()
    hashes = hash_lists.flatten().to_numpy()
    lengths = hash_lists.value_lengths().to_numpy()
    counts = bucket["counts"].combine_chunks().flatten().to_numpy()
    order = np.argsort(hashes)
    group_sizes = np.diff(
        np.flatnonzero(arrays.run_start_mask(hashes[order])), append=len(order)
    )
    totals = np.empty(len(order), np.int64)
    totals[order] = np.repeat(arrays.row_sums(counts[order], group_sizes), group_sizes)
    is_shared = totals > np.maximum(counts, 1)
    offsets = arrays.lengths_to_offsets(arrays.row_sums(is_shared, lengths))
    shared_ngrams = {
        "shard": bucket["shard"],
        "hashes": pa.ListArray.from_arrays(offsets, hashes[is_shared]),
        "totals": pa.ListArray.from_arrays(offsets, totals[is_shared]),
    }
    return pa.table(shared_ngrams).filter(np.diff(offsets) > 0)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a query ends, without waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _assign_large_host_buckets(shards: DataFrame, bucket_bytes: int) -> DataFrame:
    """Return the number of `buckets` and the pass `offset` for each large host's `key`.

    Buckets are assigned to passes round-robin in size order to balance disk usage.
    """
    host_sizes = shards.groupBy(F.xxhash64("host").alias("key")).agg(
        F.sum("size").alias("size")
    )
    large_hosts = (
        host_sizes.filter(F.col("size") > _SMALL_HOST_FRACTION * bucket_bytes)
        .withColumn("buckets", F.ceil(F.col("size") / bucket_bytes))
        .withColumn("size", F.expr("size DIV buckets"))
    )
    with_running_total = scan(
        large_hosts, [], ["size", "key"], through=running_sum(F.col("buckets"))
    )
    return with_running_total.select(
        "key", "buckets", (F.col("buckets") - F.col("through")).alias("offset")
    )


def _count_cross_shard_ngrams(
    shards: DataFrame, duplicates: DataFrame, detector: BoilerplateDetector
) -> DataFrame:
    """Return the `hashes` and page `totals` of the n-grams each shard shares with other shards.

    A host's n-grams are hash-partitioned into one bucket per `shard_bytes` of page data. This
    co-locates all counts for an n-gram without loading an entire large host into one task.
    """
    spark = shards.sparkSession
    required_passes = F.sum("size") / detector.shard_bytes
    n_passes = min(math.ceil(shards.agg(required_passes).first()[0] or 1), _MAX_PASSES)
    large_hosts = materialize_lookup(
        _assign_large_host_buckets(shards, detector.shard_bytes), "large-hosts"
    )
    with_host_key = _join_shard_details(shards, duplicates).withColumn(
        "key", F.xxhash64("host")
    )
    with_buckets = with_host_key.join(large_hosts, "key", "left").fillna({"buckets": 1})
    offset = F.pmod(F.coalesce("offset", "key"), F.lit(n_passes))

    pass_results = []
    schema = "shard bigint, hashes array<bigint>, totals array<bigint>"
    with _eager_shuffle_cleanup(spark):
        for pass_index in range(n_passes):
            pass_shards = with_buckets.withColumn(
                "first_bucket", (offset + pass_index) % n_passes
            )
            buckets = _emit_ngram_counts(
                pass_shards, detector.min_run, n_passes
            ).groupBy("host", "bucket")
            pass_results.append(
                storage.materialize(
                    buckets.applyInArrow(_aggregate_ngram_counts, schema), "shared-runs"
                )
            )
    collected = F.collect_list(F.struct("hashes", "totals"))
    agg_exprs = (
        F.flatten(collected[name]).alias(name) for name in ("hashes", "totals")
    )
    return reduce(DataFrame.union, pass_results).groupBy("shard").agg(*agg_exprs)


def _extract_shard_texts(
    shard: pa.StructScalar, pages: list[Page], detector: BoilerplateDetector
) -> list[str]:
    if not shard["host"].as_py():
        return [text for page in pages for text in detector.whole_host([page])]
    stream = _TokenStream(pages)
    ngrams, hashes = stream.hashed_runs(detector.min_run)
    counts = ngrams.page_counts()
    if shard["hashes"].is_valid:
        order = np.argsort(hashes)
        positions = np.searchsorted(hashes[order], shard["hashes"].values.to_numpy())
        counts[order[positions]] = shard["totals"].values.to_numpy()
    return detector.judge(
        stream, ngrams.most_per_token(counts), shard["n_pages"].as_py()
    )


def extract_main_text(
    pages: DataFrame,
    detector: BoilerplateDetector = BoilerplateDetector(),
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Extract each page's main text, returning only the id, URL and `text` columns.

    The text consists of the non-boilerplate blocks in page order, separated by blank lines. Null or
    empty HTML yields empty text, and malformed HTML is parsed on a best-effort basis. A page whose
    URL is null or has no host is processed independently. Duplicate rows each get a text and do not
    count as repetition. Empty input returns an empty DataFrame.
    """

    def extract_texts(batches: Batches) -> Batches:
        for shard, distinct_pages in _deserialize_shards(batches):
            texts = pa.array(
                _extract_shard_texts(shard, distinct_pages, detector),
                shard["host"].type,
            )
            passthrough_columns = {name: shard[name].values for name in ("id", "url")}
            yield pa.record_batch(
                {**passthrough_columns, "text": texts.take(shard["numbers"].values)}
            )

    input_df = replace_invalid_utf8(
        pages.select(id_column, url_column, html_column).toDF("id", "url", "html")
    )
    host = F.coalesce(F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1), F.lit(""))
    shards = _materialize_shards(input_df.withColumn("host", host), detector)
    shards_with_host = shards.filter(F.col("host") != "")
    duplicates, host_page_counts = _deduplicate_pages(shards_with_host)
    shard_stats = host_page_counts.join(
        _count_cross_shard_ngrams(shards_with_host, duplicates, detector),
        "shard",
        "left",
    )
    enriched_shards = _join_shard_details(shards.drop("digests"), shard_stats)
    texts = map_batches(
        enriched_shards,
        extract_texts,
        build_output_schema(input_df, ["id", "url"], "text string"),
    )
    return texts.toDF(id_column, url_column, "text")
