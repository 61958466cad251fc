"""Audits how far the sources of a corpus differ in the words that they use.

Words are counted in two passes.  The first counts in how many documents of a
language each word occurs and keeps the frequent ones.  These get a slot each from
minimal perfect hashes (Limasset, Rizk, Chikhi and Peterlongo, 2017), one for each
shard of a language's words.  The second pass broadcasts the hashes and counts
every occurrence in dense arrays, one for each source and shard.  A perfect hash
answers for any word, so the word stored in the slot is compared before it counts.

From the counts come smoothed word shares of each source and language, the
distance between every two sources of a language, and each source's most
overused words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skygrid.llm.storage import read_table, stored
from skygrid.llm.words import LETTERS, Words, mix, spelled, words_of


@dataclass(frozen=True)
class DivergenceSettings:
    """``least_documents`` is in how many documents of its language a word must
    occur.  ``prior`` is added to every count, and shares are given in parts of
    ``scale``.  ``top_words`` are listed for each source.  A shard has about
    ``shard_words`` words.  Hashes are broadcast ``broadcast_bytes`` at a time, each
    time with a pass over the texts, and a task sends its counts on when
    they fill ``count_bytes``."""

    least_documents: int = 30
    prior: int = 5
    scale: int = 10**9
    top_words: int = 50
    shard_words: int = 65_536
    broadcast_bytes: int = 64 << 20
    count_bytes: int = 64 << 20


def _word_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents each word occurs, for a few documents at a time."""
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        for words in words_of(batch.column("text"), LETTERS):
            texts = spelled(words).dictionary_encode()
            counts, size = words.counts(), max(1, len(texts.dictionary))
            lang = langs.indices.to_numpy()[words.first : words.first + len(counts)]
            codes = texts.indices.to_numpy().astype(np.int64)
            once = np.unique(np.repeat(np.arange(len(counts)), counts) * size + codes)
            pairs, documents = np.unique(lang[once // size] * size + once % size, return_counts=True)
            hashes = np.zeros(size, dtype=np.uint64)
            hashes[codes] = words.hashes
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(pairs // size)).cast(pa.string()), texts.dictionary.take(pa.array(pairs % size)).cast(pa.string()),
                 pa.array(hashes[pairs % size].view(np.int64)), pa.array(documents)],
                names=["lang", "word", "hash", "documents"],
            )


def frequent_words(docs: DataFrame, least_documents: int) -> DataFrame:
    """Words in at least so many documents of a language: lang, word, hash, documents."""
    found = docs.select("lang", "text").mapInArrow(_word_documents, "lang string, word string, hash long, documents long")
    found = found.groupBy("lang", "word").agg(F.first("hash").alias("hash"), F.sum("documents").alias("documents"))
    return found.where(F.col("documents") >= least_documents)


class PerfectHash:
    """Gives each of n known hashes a slot of its own in 0..n-1.

    Each level is a row of places.  A hash that is alone in its place stays there,
    and the others go to the next level; slots number the places that are taken.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.sizes = [len(level) for level in levels]
        self.taken = np.concatenate([*levels, np.zeros(0, dtype=bool)])
        self.slot = np.cumsum(self.taken, dtype=np.int32) - 1

    @staticmethod
    def places(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(hashes + np.uint64(level)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def of(cls, hashes: np.ndarray) -> PerfectHash:
        if len(np.unique(hashes)) < len(hashes):
            raise ValueError("two words have the same 64-bit hash")
        levels, left = [], hashes
        while len(left):
            places = cls.places(left, len(levels), 2 * len(left))
            levels.append(np.bincount(places, minlength=2 * len(left)) == 1)
            left = left[~levels[-1][places]]
        return cls(levels)

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """Slot of each hash; -1 or any slot for one that is not known."""
        slots, left, start = np.full(len(hashes), -1), np.arange(len(hashes)), 0
        for level, size in enumerate(self.sizes):
            places = start + self.places(hashes[left], level, size)
            here = self.taken[places]
            slots[left[here]] = self.slot[places[here]]
            left, start = left[~here], start + size
        return slots


def _shard_builder(key: tuple, words: pa.Table) -> pa.Table:
    """One row for each word of a shard, with its slot."""
    slots = PerfectHash.of(words.column("hash").to_numpy().view(np.uint64)).slots(words.column("hash").to_numpy().view(np.uint64))
    return words.select(["lang", "shard", "word", "hash"]).append_column("slot", pa.array(slots))


class WordSlots:
    """Perfect hashes of some shards, with the words they were made for."""

    def __init__(self, rows: pa.Table, shards: int):
        self.shards, self.held = shards, {}
        keys = rows.group_by(["lang", "shard"]).aggregate([("slot", "count")])
        for lang, shard in zip(keys["lang"].to_pylist(), keys["shard"].to_pylist()):
            mine = rows.filter(pc.and_(pc.equal(rows["lang"], lang), pc.equal(rows["shard"], shard))).sort_by("slot")
            known = mine["word"].combine_chunks().cast(pa.large_string())
            self.held[lang, shard] = PerfectHash.of(mine["hash"].to_numpy().view(np.uint64)), known

    def find(self, lang: str, words: pa.Array, hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each shard that holds some of the words: its number, their places and slots."""
        shards = shard_of(hashes, self.shards)
        order = np.argsort(shards, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(shards[order])) + 1):
            perfect, known = self.held.get((lang, int(shards[part[0]])), (None, None)) if len(part) else (None, None)
            if perfect is None:
                continue
            slots = perfect.slots(hashes[part])
            part, slots = part[slots >= 0], slots[slots >= 0]
            same = pc.equal(known.take(pa.array(slots)), words.take(pa.array(part))).to_numpy(zero_copy_only=False)
            if same.any():
                yield int(shards[part[0]]), part[same], slots[same]

    def size(self, lang: str, shard: int) -> int:
        return len(self.held[lang, shard][1])


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(1)) % np.uint64(shards)).astype(np.int64)


COUNTS = "lang string, source string, shard long, slot long, n long"


def _recounter(slots, count_bytes: int):
    """Counts known words in dense arrays, one for each source and shard."""

    def sent(counts: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source, shard), dense in counts.items():
            used = np.flatnonzero(dense)
            values = [pa.array([v] * len(used), t) for v, t in ((lang, pa.string()), (source, pa.string()), (shard, pa.int64()))]
            yield pa.RecordBatch.from_arrays([*values, pa.array(used), pa.array(dense[used])], names=["lang", "source", "shard", "slot", "n"])

    def count(words: Words, lang: np.ndarray, group: np.ndarray, langs: list, groups: list, counts: dict) -> None:
        texts = spelled(words).dictionary_encode()
        size = max(1, len(texts.dictionary))
        codes, of_word = texts.indices.to_numpy().astype(np.int64), np.repeat(np.arange(len(group)), words.counts())
        hashes = np.zeros(size, dtype=np.uint64)
        hashes[codes] = words.hashes
        pairs, times = np.unique(group[of_word] * size + codes, return_counts=True)
        for k in np.unique(lang):
            mine = np.unique(codes[lang[of_word] == k])
            for shard, at, slot in slots.value.find(langs[k], texts.dictionary.take(pa.array(mine)), hashes[mine]):
                slot_of = np.full(size, -1)
                slot_of[mine[at]] = slot
                for g in np.unique(group[lang == k]):
                    a, b = np.searchsorted(pairs, [g * size, (g + 1) * size])
                    to, known = slot_of[pairs[a:b] % size], slot_of[pairs[a:b] % size] >= 0
                    key = (langs[k], groups[g], shard)
                    if key not in counts:
                        counts[key] = np.zeros(slots.value.size(langs[k], shard), dtype=np.int64)
                    counts[key][to[known]] += times[a:b][known]

    def recount(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict = {}
        for batch in batches:
            langs, sources = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
            lang, source = langs.indices.to_numpy().astype(np.int64), sources.indices.to_numpy().astype(np.int64)
            names, n = sources.dictionary.to_pylist(), max(1, len(sources.dictionary))
            both, group = np.unique(lang * n + source, return_inverse=True)
            groups = [names[b % n] for b in both]
            for words in words_of(batch.column("text"), LETTERS):
                rows = slice(words.first, words.first + len(words.bounds) - 1)
                count(words, lang[rows], group[rows], langs.dictionary.to_pylist(), groups, counts)
                if sum(dense.nbytes for dense in counts.values()) > count_bytes:
                    yield from sent(counts)
                    counts.clear()
        yield from sent(counts)

    return recount


def word_counts(spark: SparkSession, docs: DataFrame, words: DataFrame, shards: int, settings: DivergenceSettings) -> DataFrame:
    """Occurrences of each frequent word in each source; a row for every count above 0."""
    sizes = words.groupBy("shard").agg(F.sum(F.octet_length("word") + F.octet_length("lang") + 40).alias("bytes")).orderBy("shard").collect()
    passes, size = [[]], 0
    for row in sizes:
        if passes[-1] and size + row["bytes"] > settings.broadcast_bytes:
            passes.append([])
            size = 0
        passes[-1].append(row["shard"])
        size += row["bytes"]
    counts = None
    for held in passes:
        rows = words.where(F.col("shard").isin(held)).select("lang", "shard", "word", "hash", "slot").toArrow()
        slots = spark.sparkContext.broadcast(WordSlots(rows, shards))
        found = docs.mapInArrow(_recounter(slots, settings.count_bytes), COUNTS)
        found = stored(spark, found.groupBy("lang", "source", "shard", "slot").agg(F.sum("n").alias("n")), "word-counts")
        slots.destroy()
        counts = found if counts is None else counts.unionAll(found)
    return counts


def shares(counts: np.ndarray, total: np.ndarray | int, words: int, prior: int, scale: int) -> np.ndarray:
    """1 + floor(scale * (count + prior) / (total + prior * words)) without overflow:
    long division, one decimal digit after another."""
    whole = np.asarray(total + prior * words, dtype=np.int64)
    quotient, rest = np.divmod(np.asarray(counts, dtype=np.int64) + prior, whole)
    while scale > 1:
        digit, rest = np.divmod(rest * 10, whole)
        quotient, scale = quotient * 10 + digit, scale // 10
    return quotient + 1


DIFFERENCES = "lang string, source string, other string, shard long, slot long, value long"
#: Slots compared at once: a task holds as many counts for each source of a language.
SLOTS_AT_ONCE = 4096


def _differences(settings: DivergenceSettings):
    """Compares all sources of a language on a block of words.

    Gives each two sources' distance within the block, and the words whose share in a
    source lies above the language's, without those that enough others of the block beat.
    """

    def compare(counts: pa.Table, sources: pa.Table) -> pa.Table:
        names = sources["source"].to_pylist()
        place = {name: k for k, name in enumerate(names)}
        slots, at = np.unique(counts["slot"].to_numpy(), return_inverse=True)
        table = np.zeros((len(names), len(slots)), dtype=np.int64)
        if len(slots):
            row = counts["source"].combine_chunks().dictionary_encode()
            table[np.array([place[s] for s in row.dictionary.to_pylist()])[row.indices.to_numpy()], at] = counts["n"].to_numpy()
        totals, words = sources["total"].to_numpy(), sources["words"][0].as_py()
        lang, shard = sources["lang"][0].as_py(), sources["shard"][0].as_py()
        share = shares(table, totals[:, None], words, settings.prior, settings.scale)
        usual = shares(table.sum(axis=0), totals.sum(), words, settings.prior, settings.scale)
        out = []
        for k, name in enumerate(names):
            apart = np.abs(share - share[k]).sum(axis=1)
            others = [j for j in range(len(names)) if j != k]
            out.append(([name] * len(others), [names[j] for j in others], [None] * len(others), apart[others]))
            more = np.flatnonzero((table[k] > 0) & (share[k] > usual))
            value = (share[k] - usual)[more]
            if len(value) > settings.top_words:
                least = np.partition(value, -settings.top_words)[-settings.top_words]
                more, value = more[value >= least], value[value >= least]
            out.append(([name] * len(more), [None] * len(more), slots[more].tolist(), value))
        columns = [pa.array([x for part in out for x in part[k]], t) for k, t in enumerate((pa.string(), pa.string(), pa.int64()))]
        value = pa.array(np.concatenate([part[3] for part in out]).astype(np.int64))
        return pa.table({"lang": pa.array([lang] * len(value), pa.string()), "source": columns[0], "other": columns[1],
                         "shard": pa.array([shard] * len(value), pa.int64()), "slot": columns[2], "value": value})

    return compare


def source_divergence(
    spark: SparkSession, docs: DataFrame, settings: DivergenceSettings = DivergenceSettings()
) -> DataFrame:
    """Compares the sources of each language.

    ``docs`` needs ``text``, ``lang`` and ``source``; a null is read as an empty string,
    and other columns are ignored.  Words are runs of letters of any alphabet, where
    every character beyond ASCII counts as one, lower-cased in A-Z.  Repeated rows count
    as often as they occur.

    Returns lang, source, part, item, value and rank.  In part ``pair`` an item is another
    source of the language, and the value is the sum over all frequent words of the
    difference between their shares; it is 0 where a language has no frequent word.  In part
    ``term`` an item is a word, and the value says by how much its share in the source
    exceeds that in the language.  Rank 1 has the greatest value, and equal values are
    in byte order of their items.  An empty table gives no rows.
    """
    s = settings
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    words = stored(spark, frequent_words(docs, s.least_documents), "frequent-words")
    shards = max(1, -(-words.count() // s.shard_words))
    sharded = words.withColumn("shard", F.expr(f"shiftrightunsigned(hash, 1) % {shards}"))
    slots = sharded.groupBy("lang", "shard").applyInArrow(_shard_builder, "lang string, shard long, word string, hash long, slot long")
    slots = stored(spark, slots, "word-slots")
    counts = word_counts(spark, docs, slots, shards, s)

    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
    sources = stored(spark, sources.select("lang", "source", F.coalesce("total", F.lit(0)).alias("total")), "sources")

    block = (F.col("slot") / SLOTS_AT_ONCE).cast("long").alias("block")
    blocks = slots.groupBy("lang", "shard", block).count().drop("count")
    blocks = blocks.join(slots.groupBy("lang").agg(F.count("*").alias("words")), "lang")
    key = ["lang", "shard", "block"]
    found = counts.select("*", block).groupBy(*key).cogroup(sources.join(blocks, "lang").groupBy(*key))
    found = stored(spark, found.applyInArrow(_differences(s), DIFFERENCES), "differences")

    other = sources.select("lang", F.col("source").alias("item"))
    apart = found.where("other is not null").groupBy("lang", "source", F.col("other").alias("item")).agg(F.sum("value").alias("value"))
    pairs = sources.join(other, "lang").where("source <> item").join(apart, ["lang", "source", "item"], "left")
    overused = found.where("slot is not null").join(slots, ["lang", "shard", "slot"])
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [
        part.select("lang", "source", F.lit(name).alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")).select("*", F.row_number().over(by_value).alias("rank"))
        for name, part in (("pair", pairs), ("term", overused.withColumnRenamed("word", "item")))
    ]
    return ranked[0].unionAll(ranked[1].where(F.col("rank") <= s.top_words))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Compares the sources of the whole ``documents`` table."""
    return source_divergence(spark, read_table(spark, folder, "documents"))
