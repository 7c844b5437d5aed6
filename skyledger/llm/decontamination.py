"""Detection of exact and near-duplicate copies of benchmark items in documents.

An item-sized window slides over every document one word at a time. It counts as a leak if the
weighted Jaccard similarity between its shingles and the item's reaches the threshold. Shingle
overlap gives an upper bound on that similarity, which prunes nearly all windows with no false
negatives. Candidates with a SimHash near the item's are scored first, and the rest are skipped if
they cannot beat the best match so far. The corpus is only scanned, never shuffled.
"""

import math
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import annotate, map_chunks, sanitize_text
from skyledger.llm.overlap import OverlapIndex
from skyledger.llm.ragged import Ragged
from skyledger.llm.rows import ROW_KEY, join_on_row_key, text_hash, anti_join_on_row_key
from skyledger.llm.simhash import HammingIndex, WindowHasher
from skyledger.llm.words import ALPHANUMERIC, shingles, tokenize
from skyledger.operators.salting import salted_join
from skyledger.session import materialize

# Each word needs 64 counters, so chunks are smaller than the default.
_CHUNK_BYTES = 1 << 17


@dataclass(frozen=True)
class MatchConfig:
    """Settings for leak matching and candidate ordering.

    Words are case-insensitive runs of letters and digits. Every window that reaches `threshold` is
    found; `radius` only prioritizes windows within that Hamming distance of the item's 64-bit
    SimHash. The fingerprint window is the item length truncated to `size_bits` significant bits, so
    a few dozen sizes cover any benchmark. Similarity is computed at the item's exact length, and at
    text boundaries also on shorter windows, down to the truncated length.
    """

    shingle_words: int = 2
    threshold: float = 0.5
    radius: int = 11
    size_bits: int = 4

    def shingles_of(self, texts: pa.Array) -> Ragged:
        normalized = [
            unicodedata.normalize("NFKC", text).casefold() for text in texts.to_pylist()
        ]
        return shingles(tokenize(normalized, ALPHANUMERIC).hashes(), self.shingle_words)

    def window_size(self, length: int) -> int:
        shift = max(length.bit_length() - self.size_bits, 0)
        return length >> shift << shift


@dataclass(frozen=True)
class _BenchmarkItem:
    """A benchmark item. Shingles shared with other items have `weights` below the default of 1."""

    item_id: object
    shingles: np.ndarray
    weights: Mapping[int, float]

    def similarity(self, window: np.ndarray) -> float:
        item_counts, window_counts = (
            Counter(x.view(np.int64).tolist()) for x in (self.shingles, window)
        )
        return self._weight(item_counts & window_counts) / self._weight(
            item_counts | window_counts
        )

    def _weight(self, counts: Counter) -> float:
        return sum(
            count * self.weights.get(shingle, 1.0) for shingle, count in counts.items()
        )


class _LeakScanner:
    """Scans texts for a block of items with a shingle index and a Hamming index per window size."""

    def __init__(self, items: Sequence[_BenchmarkItem], matching: MatchConfig):
        self._items, self._matching = items, matching
        fingerprints = defaultdict(list)
        origins = defaultdict(list)
        for item_idx, item in enumerate(items):
            size = matching.window_size(len(item.shingles))
            windows = WindowHasher(item.shingles, size).sliding(size)
            fingerprints[size].append(windows)
            origins[size] += [(item_idx, offset) for offset in range(len(windows))]
        self._by_size = {
            size: (
                HammingIndex(np.concatenate(windows), matching.radius),
                np.array(origins[size]),
            )
            for size, windows in fingerprints.items()
        }
        hashes = Ragged.from_rows([item.shingles.view(np.int64) for item in items])
        weights = [
            item.weights.get(s, 1.0)
            for item, row in zip(items, hashes)
            for s in row.tolist()
        ]
        overhangs = [
            length - matching.window_size(length) for length in hashes.sizes.tolist()
        ]
        self._overlaps = OverlapIndex(
            hashes.holding(hashes.values.view(np.uint64)),
            np.array(weights),
            np.array(overhangs, np.int64),
            matching.threshold,
        )

    def __call__(self, chunks: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for chunk in chunks:
            if leaks := list(self._leaks(self._matching.shingles_of(chunk["text"]))):
                rows, *columns = zip(*leaks)
                yield *(chunk[name].take(list(rows)) for name in ROW_KEY), *columns

    def _leaks(self, texts: Ragged) -> Iterator[tuple]:
        """Yield (row, item id, first word, word count, similarity) for each best match."""
        best = {}
        min_score = (self._matching.threshold, -math.inf)
        for row, item_idx, start, upper_bound in self._candidates(texts):
            item = self._items[item_idx]
            best_score = best.get((row, item_idx), min_score)
            if (min(upper_bound, 1.0), -start) > best_score:
                window = texts[row][max(start, 0) : start + len(item.shingles)]
                if (
                    score := (item.similarity(window), -start, len(window))
                ) > best_score:
                    best[row, item_idx] = score
        for (row, item_idx), (similarity, neg_start, length) in sorted(best.items()):
            n_words = length + self._matching.shingle_words - 1
            yield row, self._items[item_idx].item_id, max(
                -neg_start, 0
            ), n_words, similarity

    def _candidates(self, texts: Ragged) -> Iterator[tuple[int, int, int, float]]:
        """Yield (row, item index, start, similarity upper bound), most likely matches first."""
        for candidates in self._overlaps.search(texts):
            if len(rows := np.unique(candidates[0])):
                near = {
                    (rows[row], *location)
                    for row, *location in self._close(texts.take(rows))
                }
                windows = zip(*(column.tolist() for column in candidates))
                yield from sorted(
                    windows, key=lambda window: (window[:3] not in near, -window[3])
                )

    def _close(self, texts: Ragged) -> Iterator[tuple[int, int, int]]:
        """Yield (row, item index, implied item start) for each window within the Hamming radius."""
        hasher = WindowHasher(texts.values, max(self._by_size, default=1))
        for size, (index, origins) in self._by_size.items():
            # Treat a text shorter than the window size as a single window.
            short_rows = np.flatnonzero((texts.sizes > 0) & (texts.sizes < size))
            short_hashes = hasher.between(
                texts.bounds[short_rows], texts.bounds[short_rows + 1]
            )
            windows, matches = index.search(
                np.concatenate([short_hashes, hasher.sliding(size)])
            )
            for window, (item_idx, offset) in zip(
                windows.tolist(), origins[matches].tolist()
            ):
                if window < len(short_rows):
                    yield int(short_rows[window]), item_idx, -offset
                    continue
                start = window - len(short_rows)
                row = int(texts.bounds.searchsorted(start, "right")) - 1
                if start + size <= texts.bounds[row + 1]:
                    yield row, item_idx, int(start - texts.bounds[row]) - offset


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    block_words: int = 200_000,
) -> DataFrame:
    """Return one row per document and `benchmark` item (`item_id`, `text`) found in it.

    The result has `doc_id`, `text_hash`, `item_id`, and the `first_word`, `n_words` and
    `similarity` of the best window (the earliest on a tie). Documents and items that are null or
    shorter than a shingle never match. Items are deduplicated, and other columns are ignored. Items
    are broadcast in blocks of about `block_words` words, and the corpus is scanned once per block.
    """
    id_types = dict(docs.dtypes)["doc_id"], dict(benchmark.dtypes)["item_id"]
    schema_ddl = (
        "doc_id {}, text_hash long, item_id {}, first_word long, n_words long, similarity double"
    ).format(*id_types)
    texts = docs.select("doc_id", text_hash(), sanitize_text())
    leaks_per_block = [
        materialize(
            map_chunks(texts, _LeakScanner(block, matching), schema_ddl, _CHUNK_BYTES)
        )
        for block in _blocks(_build_weighted_items(benchmark, matching), block_words)
    ]
    return reduce(DataFrame.union, leaks_per_block)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add `contaminated`, `n_items` (the number of leaked items) and their maximum `similarity`."""
    leaks = find_leaks(docs, benchmark, matching).distinct().groupBy(*ROW_KEY)
    summary = leaks.agg(
        F.count("*").alias("n_items"), F.max("similarity").alias("similarity")
    )
    flagged = join_on_row_key(docs, materialize(summary), "left")
    return flagged.withColumns(
        {
            "contaminated": F.isnotnull("n_items"),
            "n_items": F.zeroifnull("n_items"),
            "similarity": F.zeroifnull("similarity"),
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the documents matched by `find_leaks`, leaving the rest unchanged."""
    return anti_join_on_row_key(docs, find_leaks(docs, benchmark, matching))


def _build_weighted_items(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return each item's `shingles`, with IDF weights for those shared by multiple items.

    This downweights question template boilerplate relative to item-specific content.
    """
    items = benchmark.select("item_id", sanitize_text()).distinct()
    items = annotate(items, partial(_shingle, matching), "shingles array<long>").drop(
        "text"
    )
    items = items.where("size(shingles) > 0").withColumn(
        "item", F.monotonically_increasing_id()
    )
    items = materialize(items)
    postings = items.select(
        "item", F.explode(F.array_distinct("shingles")).alias("shingle")
    )
    n_items = F.lit(items.count())
    weight = F.log1p(n_items / F.col("count")) / F.log1p(n_items)
    shared = (
        postings.groupBy("shingle")
        .count()
        .where("count > 1")
        .withColumn("weight", weight)
    )
    weights = (
        salted_join(postings, shared, ["shingle"], "item", "inner")
        .groupBy("item")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("shingle", "weight"))).alias(
                "weights"
            )
        )
    )
    return items.join(weights, "item", "left").select("item_id", "shingles", "weights")


def _shingle(matching: MatchConfig, texts: pa.Array) -> tuple[pa.Array]:
    hashes = matching.shingles_of(texts)
    return (hashes.holding(hashes.values.view(np.int64)).to_lists(),)


def _blocks(items: DataFrame, block_words: int) -> Iterator[list[_BenchmarkItem]]:
    """Yield items in blocks of about `block_words` words, or one empty block if there are none."""
    block, n_words = [], 0
    for item_id, hashes, weights in items.toLocalIterator():
        if block and n_words + len(hashes) > block_words:
            yield block
            block, n_words = [], 0
        block.append(
            _BenchmarkItem(
                item_id, np.array(hashes, np.int64).view(np.uint64), weights or {}
            )
        )
        n_words += len(hashes)
    yield block
