"""Finds benchmark items inside documents, also when some words were changed.

The search is for a stretch of a document within a small edit distance, counted
in words, of an item.  A random walk along the words of a window turns edit
distance into Hamming distance: at each step it writes down the word it stands
on, and a random function of that word and the step says whether it moves on.
Two windows that differ by an edit part there and soon fall into step again.
Windows that agree on a few sampled steps of a walk are candidates; several
walks and samples make a miss unlikely.  Every candidate is then checked by its
exact edit distance.

Windows of an item's size start at every word.  Most are passed over at once:
an edit breaks at most two pairs of neighbouring words, and too few of their
pairs occur in any item for a match.

Scripts that put no spaces between words are read a character at a time.  Items
of a few words are searched for exact copies only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skygrid.llm.storage import read_table
from skygrid.llm.words import ALPHANUMERIC, BASE, Words, mix, shingles, words_of


#: Characters of scripts that put no spaces between words.
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"


@dataclass(frozen=True)
class ContaminationSettings:
    """``max_edits`` is the share of an item's words that may differ.  Items of
    fewer than ``min_words`` words must be repeated exactly.
    ``block_items`` items at a time are sent to the workers."""

    max_edits: float = 0.2
    min_words: int = 5
    walks: int = 6
    samples: int = 8
    sampled_steps: int = 3
    block_items: int = 20_000
    seed: int = 11


def _words(texts: pa.Array) -> Iterator[Words]:
    """Lower-cased words; a character of an unspaced script is a word."""
    texts = pc.utf8_lower(texts)
    if pc.any(pc.match_substring_regex(texts, UNSPACED)).as_py():
        texts = pc.replace_substring_regex(texts, UNSPACED, r" \1 ")
    return words_of(texts, ALPHANUMERIC)


def _walk(words: np.ndarray, starts: np.ndarray, steps: np.ndarray, seed: int) -> np.ndarray:
    """Words that a random walk from each start stands on at the given steps."""
    out = np.empty((len(steps), len(starts)), dtype=np.uint64)
    at, coins, last = starts.copy(), None, len(words) - 1
    wanted = {int(s): i for i, s in enumerate(steps)}
    for step in range(int(steps[-1]) + 1):
        if step in wanted:
            out[wanted[step]] = words[at]
        if step % 64 == 0:
            coins = mix(words ^ np.uint64((seed * 1_000_003 + step + 1) * BASE % (1 << 64)))
        at += ((coins[at] >> np.uint64(step % 64)) & np.uint64(1)).astype(np.int64)
        np.minimum(at, last, out=at)
    return out


def _sharing(
    keys: np.ndarray, owners: np.ndarray, window_keys: np.ndarray, starts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Starts of windows whose key is among the sorted ``keys``, each with the owners of that key."""
    low, high = np.searchsorted(keys, window_keys), np.searchsorted(keys, window_keys, side="right")
    for w in np.flatnonzero(high > low):
        found = np.unique(owners[low[w] : high[w]])
        yield np.full(len(found), starts[w]), found


class ItemIndex:
    """Sampled walk keys of a block of items, by size class."""

    def __init__(self, ids: list, texts: pa.Array, settings: ContaminationSettings):
        self.s = settings
        self.ids, self.items = [], []
        for words in _words(texts):
            for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
                if b > a:
                    self.ids.append(ids[words.first + i])
                    self.items.append(words.hashes[a:b])
        self.known = np.zeros(1 << 22, dtype=bool)
        for item in self.items:
            self.known[shingles(item, 2) >> np.uint64(42)] = True
        self.short = []
        for size in range(1, settings.min_words):
            members = np.array([i for i, item in enumerate(self.items) if len(item) == size], dtype=np.int64)
            if len(members):
                keys = np.concatenate([shingles(self.items[i], size) for i in members])
                order = np.argsort(keys)
                self.short.append((size, keys[order], members[order]))
        self.classes = []
        size, longest = settings.min_words, max(map(len, self.items), default=0)
        while size <= longest:
            above = max(size + 1, size * 5 // 4)
            members = [i for i, item in enumerate(self.items) if size <= len(item) < above]
            if members:
                self.classes.append((size, above, self._keys_of(members, size)))
            size = above

    def _keys(self, words: np.ndarray, starts: np.ndarray, size: int) -> Iterator[np.ndarray]:
        """Keys of the windows at ``starts``, one array per sample of each walk."""
        s = self.s
        for walk in range(s.walks):
            draws = np.random.default_rng([s.seed, size, walk])
            samples = [draws.choice(size * 3 // 2, s.sampled_steps, replace=False) for _ in range(s.samples)]
            steps = np.unique(np.concatenate(samples))
            stood = _walk(words, starts, steps, s.seed + walk)
            for k, sample in enumerate(samples):
                key = np.full(len(starts), walk * s.samples + k + 1, dtype=np.uint64)
                for step in np.searchsorted(steps, sample):
                    key = key * np.uint64(BASE) + stood[step]
                yield mix(key)

    def _keys_of(self, members: list[int], size: int) -> tuple[np.ndarray, np.ndarray]:
        joined = np.concatenate([np.append(self.items[i], np.zeros(size, dtype=np.uint64)) for i in members])
        starts = np.cumsum([0] + [len(self.items[i]) + size for i in members[:-1]])
        keys = list(self._keys(joined, starts, size))
        every, owners = np.concatenate(keys), np.tile(np.array(members), len(keys))
        order = np.argsort(every)
        return every[order], owners[order]

    def allowed(self, item: np.ndarray) -> int:
        """Edits at which a stretch still repeats an item."""
        return int(self.s.max_edits * len(item)) if len(item) >= self.s.min_words else 0

    def candidates(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Start words and item numbers of windows that share a key with an item."""
        for size, keys, owners in self.short:
            runs = shingles(words.hashes, size)
            yield from _sharing(keys, owners, runs, np.arange(len(runs)))
        pairs = self.known[shingles(words.hashes, 2) >> np.uint64(42)]
        known = np.concatenate([[0], np.cumsum(pairs, dtype=np.int32)])
        padded = np.append(words.hashes, np.uint64(0))
        for size, above, (keys, owners) in self.classes:
            broken = 2 * int(self.s.max_edits * (above - 1))
            # a document may end before the window does
            ends = np.minimum(np.arange(size - 1, size - 1 + len(words.hashes)), len(pairs))
            starts = np.flatnonzero(known[ends] - known[: len(ends)] >= size - 1 - broken)
            if not len(starts):
                continue
            for window_keys in self._keys(padded, starts, size):
                yield from _sharing(keys, owners, window_keys, starts)


def closest_stretch(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Smallest edit distance of an item to any stretch of ``words``, with the stretch's bounds."""

    def distances(pattern: np.ndarray, text: np.ndarray, free_start: bool) -> np.ndarray:
        places = np.arange(len(text) + 1)
        row = np.zeros(len(text) + 1, dtype=np.int64) if free_start else places.copy()
        for i, word in enumerate(pattern, 1):
            new = np.empty_like(row)
            new[0] = i
            new[1:] = np.minimum(row[1:] + 1, row[:-1] + (text != word))
            row = np.minimum.accumulate(new - places) + places
        return row

    row = distances(item, words, True)
    end = int(row.argmin())
    back = distances(item[::-1], words[:end][::-1], False)
    return int(row[end]), end - int(back.argmin()), end


def _hits(texts: pa.Array, index: ItemIndex) -> Iterator[tuple[int, int, int, int]]:
    """Text, item, first word and edits of every place that nearly repeats an item."""
    for words in _words(texts):
        pairs = list(index.candidates(words))
        if not pairs:
            continue
        starts, found = (np.concatenate(x) for x in zip(*pairs))
        document = np.searchsorted(words.bounds, starts, side="right") - 1
        done: dict[tuple[int, int], int] = {}
        for d, i, start in sorted(set(zip(document.tolist(), found.tolist(), starts.tolist()))):
            item = index.items[i]
            allowed = index.allowed(item)
            if start < done.get((d, i), -1):
                continue
            a = max(words.bounds[d], start - allowed - 1)
            b = min(words.bounds[d + 1], start + len(item) + 2 * allowed + 1)
            done[d, i] = start + allowed + 2
            if np.isin(item, words.hashes[a:b]).sum() < len(item) - allowed:
                continue
            edits, first, end = closest_stretch(item, words.hashes[a:b])
            if edits <= allowed:
                done[d, i] = a + end
                yield words.first + d, i, int(a + first - words.bounds[d]), edits


def _item_indexes(spark: SparkSession, items: DataFrame, settings: ContaminationSettings) -> Iterator:
    """Broadcasts the items, a block at a time."""
    wanted = items.select(F.col("item_id").cast("long"), "text").where("text is not null")
    blocks = -(-wanted.count() // settings.block_items)
    for k in range(blocks):
        block = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toArrow()
        texts = pa.concat_arrays(block.column("text").chunks) if len(block) else pa.array([], pa.string())
        yield spark.sparkContext.broadcast(ItemIndex(block.column("item_id").to_pylist(), texts, settings))


def find_contamination(
    spark: SparkSession, docs: DataFrame, items: DataFrame, settings: ContaminationSettings = ContaminationSettings()
) -> DataFrame:
    """Places in documents that nearly repeat a benchmark item.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``; other columns are ignored.  Words are runs of letters and digits,
    lower-cased, or single characters of scripts without spaces.  Returns a row per place: ``doc_id``, ``item_id``,
    ``first_word`` (from 0), ``item_words`` and ``edits``.

    Null and empty texts hold nothing and match nothing.  Repeated rows are
    searched each on their own.  Without items the result is empty.

    The items are the query set: each block of ``block_items`` of them is
    searched for in all documents, whatever their number.
    """
    schema = "doc_id long, item_id long, first_word long, item_words long, edits long"
    texts = docs.select(F.col("doc_id").cast("long"), "text")

    def finder(index):
        def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = sorted(set(_hits(batch.column(1), index.value)))
                if hits:
                    text, item, first, edits = zip(*hits)
                    sizes = [len(index.value.items[i]) for i in item]
                    columns = [[index.value.ids[i] for i in item], first, sizes, edits]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(text)), *(pa.array(c, pa.int64()) for c in columns)],
                        names=["doc_id", "item_id", "first_word", "item_words", "edits"],
                    )

        return find

    found = [texts.mapInArrow(finder(index), schema) for index in _item_indexes(spark, items, settings)]
    return reduce(DataFrame.unionAll, found) if found else spark.createDataFrame([], schema)


def drop_contaminated(
    spark: SparkSession, docs: DataFrame, items: DataFrame, settings: ContaminationSettings = ContaminationSettings()
) -> DataFrame:
    """Keeps the rows whose text nearly repeats no item, with all of their columns."""

    def keeper(index):
        def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, dtype=bool)
                clean[[hit[0] for hit in _hits(batch.column("text"), index.value)]] = False
                yield batch.filter(pa.array(clean))

        return keep

    for index in _item_indexes(spark, items, settings):
        docs = docs.mapInArrow(keeper(index), docs.schema)
    return docs


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Searches the whole ``documents`` table for the items of the ``benchmark`` table."""
    return find_contamination(spark, read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
