"""Finds the phrases of a corpus: words that stand together more often than apart.

Counting uses stripes: each pair of words keys a counter of the words that follow
it.  A block of documents makes its own stripes, and those of all blocks are added up
element by element.  One merged stripe gives the count of its pair (its total), the
counts of all phrases that extend the pair, and the greatest of these.

Only words that are frequent enough for a phrase get a number and enter stripes, because a
phrase is never more frequent than its words.  Stripes go to tasks by their pair.  The
stripe of a very frequent pair is cut by the word that follows, the same way in every
block, so that no task gets more than a bounded share of it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skygrid.llm.storage import packed, read_table, stored, unpacked
from skygrid.llm.words import BASE, mix, spelled, word_classes, words_of

#: Bytes that end a piece of text; no phrase reaches over them.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
PHRASE_WORDS = word_classes(b" \t" + PIECE_ENDS)


@dataclass(frozen=True)
class PhraseSettings:
    """A phrase must occur ``least_count`` times.  It is left out if a longer one that holds
    it has at least ``absorbed_percent`` of its occurrences.  The first ``top`` of each language
    are returned.  ``block_tokens`` and ``part_tokens`` bound what a task counts at once."""

    least_count: int = 10
    absorbed_percent: int = 50
    top: int = 2000
    block_tokens: int = 1_000_000
    part_tokens: int = 2_000_000


BLOCK = "block long, lang string, words array<string>, counts array<long>, tokens binary"


def _blocker(block_tokens: int):
    """Turns documents into blocks of one language: the distinct words with their counts, and
    for each token its word's place and whether a piece begins with it."""

    def rows(number: int, langs: list, held: tuple) -> Iterator[pa.RecordBatch]:
        words, lang, begins = pa.concat_arrays(held[0]), np.concatenate(held[1]), np.concatenate(held[2])
        for k in np.unique(lang):
            at = np.flatnonzero(lang == k)
            mine = words.take(pa.array(at)).dictionary_encode()
            places = mine.indices.to_numpy().astype(np.uint32)
            lists = [pa.ListArray.from_arrays(pa.array([0, len(mine.dictionary)], pa.int32()), values)
                     for values in (mine.dictionary.cast(pa.string()), pa.array(np.bincount(places)))]
            block = (TaskContext.get().partitionId() << 32) + number
            columns = [pa.array([block]), pa.array([langs[k]], pa.string()), *lists, pa.array([packed(2 * places + begins[at])], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["block", "lang", "words", "counts", "tokens"])
            number += 1

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends = np.zeros(256, dtype=np.int64)
        ends[list(PIECE_ENDS)] = 1
        number, size, held, langs = 0, 0, ([], [], []), {}
        for batch in batches:
            lang = np.array([langs.setdefault(x, len(langs)) for x in batch.column("lang").to_pylist()], dtype=np.int64)
            for words in words_of(batch.column("text"), PHRASE_WORDS):
                if not len(words.starts):
                    continue
                piece = np.cumsum(ends[words.data])[words.starts]
                begins = np.diff(piece, prepend=-1) > 0
                begins[words.bounds[:-1][words.counts() > 0]] = True
                of_document = lang[words.first : words.first + len(words.bounds) - 1]
                for kept, part in zip(held, (spelled(words), np.repeat(of_document, words.counts()), begins.astype(np.uint32))):
                    kept.append(part)
                size += len(begins)
                if size >= block_tokens:
                    for row in rows(number, list(langs), held):
                        yield row
                        number += 1
                    size, held = 0, ([], [], [])
        if size:
            yield from rows(number, list(langs), held)

    return blocks


STRIPES = "part long, firsts binary, seconds binary, cuts binary, lengths binary, nexts binary, counts binary"


def _striper(parts: int, part_tokens: int):
    """Makes the stripes of a block and deals them to parts."""

    def stripe(block: pa.Table, known: pa.Table) -> pa.Table:
        tokens = unpacked(block["tokens"][0].as_py(), np.uint32)
        places, begins = (tokens >> 1).astype(np.int64), (tokens & 1) > 0
        size = int(places.max()) + 1
        # the last place stands for all words without a number and for the end of a piece
        ids, often = np.full(size + 1, -1), np.zeros(size + 1, dtype=np.int64)
        ids[known["place"].to_numpy()], often[known["place"].to_numpy()] = known["id"].to_numpy(), known["n"].to_numpy()
        after = np.append(np.where(begins | (ids[places] < 0), size, places)[1:], [size, size])
        at = np.flatnonzero((ids[places] >= 0) & (after[: len(places)] < size))
        pairs, pair = np.unique(places[at] * size + after[at], return_inverse=True)
        entries, counts = np.unique(pair * (size + 1) + after[at + 1], return_counts=True)
        pair, following = entries // (size + 1), ids[entries % (size + 1)]
        first, second = pairs // max(1, size), pairs % max(1, size)
        cuts = 1 + np.minimum(often[first], often[second]) // part_tokens
        first, second = ids[first], ids[second]
        cut = mix(following.astype(np.uint64)) % cuts[pair].astype(np.uint64)
        key = mix(first.astype(np.uint64) * np.uint64(BASE) + second.astype(np.uint64))
        part = (mix(key[pair] + cut) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        rows = []
        for mine in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else []:
            bounds = np.flatnonzero(np.diff(pair[mine], prepend=-1, append=-1))
            own = pair[mine[bounds[:-1]]]
            values = (first[own], second[own], cuts[own], np.diff(bounds), following[mine], counts[mine])
            rows.append([int(part[mine[0]]), *map(packed, values)])
        names = [c.split()[0] for c in STRIPES.split(", ")]
        return pa.table([pa.array([r[k] for r in rows], pa.binary() if k else pa.int64()) for k in range(len(names))], names=names)

    return stripe


MERGED = "first long, second long, total long, nexts array<long>, counts array<long>"


def _merger(least_count: int):
    """Adds up the stripes of a part and keeps what is frequent in them."""

    def merge(part: pa.Table) -> pa.Table:
        first, second, cuts, lengths, following, counts = (
            np.concatenate([unpacked(x.as_py(), np.int64) for x in part[c]]) for c in ("firsts", "seconds", "cuts", "lengths", "nexts", "counts")
        )
        first, second, cuts = (np.repeat(x, lengths) for x in (first, second, cuts))
        order = np.lexsort((following, second, first))
        first, second, cuts, following, counts = (x[order] for x in (first, second, cuts, following, counts))
        new_pair = (np.diff(first, prepend=-1) != 0) | (np.diff(second, prepend=-1) != 0)
        entries = np.flatnonzero(new_pair | (np.diff(following, prepend=-2) != 0))
        counts = np.add.reduceat(counts, entries)
        pairs = np.flatnonzero(new_pair[entries])
        totals = np.add.reduceat(counts, pairs)
        # a cut stripe shows only a part of its pair's total
        kept = (totals >= least_count) | (cuts[entries[pairs]] > 1)
        often = (following[entries] >= 0) & (counts >= least_count)
        sizes = np.add.reduceat(often.astype(np.int64), pairs)[kept]
        often &= np.repeat(kept, np.diff(np.append(pairs, len(entries))))
        offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
        own = entries[pairs[kept]]
        lists = [pa.ListArray.from_arrays(offsets, pa.array(x[often])) for x in (following[entries], counts)]
        return pa.table([pa.array(first[own]), pa.array(second[own]), pa.array(totals[kept]), *lists], names=["first", "second", "total", "nexts", "counts"])

    return merge


def phrase_stripes(spark: SparkSession, docs: DataFrame, settings: PhraseSettings) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Counts words and phrases of 2 and 3 words.

    Returns the merged stripes, the numbered frequent words (id, lang, word, n) and the number of
    all word occurrences of each language.
    """
    s = settings
    blocks = stored(spark, docs.mapInArrow(_blocker(s.block_tokens), BLOCK), "phrase-blocks")
    sizes = blocks.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    sizes = stored(spark, sizes, "language-sizes")
    tokens = sizes.agg(F.sum("n")).first()[0] or 0
    listed = blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "of"))
    listed = listed.select("block", "lang", "place", F.col("of.words").alias("word"), F.col("of.counts").alias("count"))
    words = listed.groupBy("lang", "word").agg(F.sum("count").alias("n")).where(F.col("n") >= s.least_count)
    words = stored(spark, words.select(F.monotonically_increasing_id().alias("id"), "lang", "word", "n"), "phrase-words")

    known = listed.join(words, ["lang", "word"]).select(F.col("block").alias("in_block"), F.col("place").cast("long").alias("place"), "id", "n")
    parts = max(1, -(-tokens // s.part_tokens))
    found = blocks.select("block", "tokens").groupBy("block").cogroup(known.groupBy("in_block"))
    found = found.applyInArrow(_striper(parts, s.part_tokens), STRIPES)
    return stored(spark, found.groupBy("part").applyInArrow(_merger(s.least_count), MERGED), "phrase-stripes"), words, sizes


def mine_phrases(spark: SparkSession, docs: DataFrame, settings: PhraseSettings = PhraseSettings()) -> DataFrame:
    """The strongest phrases of 2 and 3 words of each language.

    ``docs`` needs ``text`` and ``lang``; other columns are ignored, a null text is empty, and a
    null language is ``und``.  Words are what stands between blanks, lower-cased in A-Z, and phrases
    do not reach over ``. , ; : ! ?`` or the end of a line.  Repeated rows count as often as
    they occur.  An empty table gives no rows.

    Cutting a phrase in two gives parts that occur l and r times; with a occurrences of the
    phrase, the cut scores floor(1,000,000 a a / (l r)), and the weakest cut counts.  Returns
    lang, rank, phrase, a, l, r, n (words of the language) and score, the best first;
    equal scores are in order of a, then of the phrase's bytes.
    """
    s = settings
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    stripes, words, sizes = phrase_stripes(spark, docs, s)
    triples = stripes.select("first", "second", F.explode(F.arrays_zip("nexts", "counts")).alias("of"))
    triples = triples.select("first", "second", F.col("of.nexts").alias("third"), F.col("of.counts").alias("a"))
    pairs = stripes.groupBy("first", "second").agg(F.sum("total").alias("a")).where(F.col("a") >= s.least_count)
    for side in ("first", "second"):
        pairs = pairs.join(words.select(F.col("id").alias(side), "lang" if side == "first" else F.lit(0).alias("_"), F.col("word").alias(f"{side}_word"), F.col("n").alias(f"{side}_n")), side)
    pairs = stored(spark, pairs.drop("_"), "word-pairs")

    holding = triples.select("first", "second", "a").unionAll(triples.select("second", "third", "a"))
    holding = holding.groupBy("first", "second").agg(F.max("a").alias("longer"))
    free = pairs.join(holding, ["first", "second"], "left").where(f"longer is null or 100 * longer < {s.absorbed_percent} * a")
    two = free.select("lang", F.concat_ws(" ", "first_word", "second_word").alias("phrase"), "a", F.array(_cut("first_n", "second_n")).alias("cuts"))

    begin = pairs.select("lang", "first", "second", "first_n", F.col("a").alias("begin_n"), "first_word")
    end = pairs.select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("a").alias("end_n"), F.col("second_n").alias("third_n"),
                       F.concat_ws(" ", "first_word", "second_word").alias("end_words"))
    three = triples.join(begin, ["first", "second"]).join(end, ["second", "third"])
    three = three.select("lang", F.concat_ws(" ", "first_word", "end_words").alias("phrase"), "a", F.array(_cut("first_n", "end_n"), _cut("begin_n", "third_n")).alias("cuts"))

    # the first of several lowest cuts counts
    weakest = F.array_min(F.transform("cuts", lambda c, k: F.struct(c["score"].alias("score"), k.alias("k"), c["l"].alias("l"), c["r"].alias("r"))))
    found = two.unionAll(three).select("lang", "phrase", "a", weakest.alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    found = stored(spark, found, "phrases")
    # the best of each slice first, so that no task sorts a whole language
    slices = max(1, int((found.count() / s.top) ** 0.5))
    best = [F.desc("score"), F.desc("a"), "phrase"]
    found = found.withColumn("slice", F.pmod(F.xxhash64("phrase"), F.lit(slices)))
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "slice").orderBy(*best))).where(F.col("rank") <= s.top)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= s.top)
    return found.join(sizes, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def _cut(left: str, right: str) -> Column:
    """Score of one cut; products may have up to 38 digits."""
    score = F.expr(f"1000000 * cast(a as decimal(20, 0)) * cast(a as decimal(20, 0)) div (cast({left} as decimal(20, 0)) * cast({right} as decimal(20, 0)))")
    return F.struct(score.alias("score"), F.col(left).alias("l"), F.col(right).alias("r"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases of the whole ``documents`` table."""
    return mine_phrases(spark, read_table(spark, folder, "documents"))
