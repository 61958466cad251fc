"""Scores documents with a bigram language model learned from the corpus.

Word counts and word-pair counts are taken over all training documents.  Pairs
go into a log-frequency Bloom filter: a pair seen c times is entered once for
each level up to log2(c) + 1, and asking for one level after another, until one
is missing, gives its count to within a factor of two.  The filter is broadcast to
the workers and its answers are smoothed with exact word counts.

Texts are read once.  They become blocks of documents with a list of distinct
words and, for each token, its place in that list.  Word counts are exchanged
by range of word hash: each block sends the words it holds and gets back their
counts over the corpus, so the whole vocabulary is never in one place.  Pairs are
sent once per block with their counts, however often they occur, and stored by range of
pair hash.  The filter is broadcast range by range, and each part meets only the pairs of
its own range, so the work grows with the corpus and not with the number of parts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skygrid.llm.storage import groups_of, packed, read_table, stored, unpacked
from skygrid.llm.words import BASE, WHITE_SPACE, mix, words_of

#: The token that ends every document; no word has this hash but by chance.
END = np.uint64(0x00000000_0E0D0E0D)


@dataclass(frozen=True)
class LanguageModelSettings:
    """``least_count`` is how often a pair must occur to be in the filter.
    ``prior`` is the weight of a word's own probability, in counts of the word
    before it.  At most ``filter_bytes`` of the filter are broadcast at a time.  ``block_tokens``
    and ``range_tokens`` bound what a task holds, and ``slice_tokens`` are scored at once."""

    least_count: int = 1
    prior: float = 1000.0
    bits_per_entry: int = 14
    probes: int = 6
    filter_bytes: int = 48 << 20
    block_tokens: int = 1_000_000
    range_tokens: int = 2_000_000
    slice_tokens: int = 250_000


BLOCK = "block long, doc_ids array<long>, held_out array<boolean>, lengths array<long>, tokens binary, words binary, counts binary"


def _blocker(block_tokens: int):
    """Turns documents into blocks; see the module's description."""

    def row(number: int, ids: list, held: list, lengths: list, tokens: list) -> pa.RecordBatch:
        words, places = np.unique(np.concatenate(tokens), return_inverse=True)
        held_out, sizes = pa.concat_arrays(held), np.concatenate(lengths)
        training = np.repeat(~held_out.to_numpy(zero_copy_only=False), sizes)
        counts = np.bincount(places[training], minlength=len(words))
        values = [(TaskContext.get().partitionId() << 32) + number, pa.concat_arrays(ids), held_out, pa.array(sizes),
                  packed(places.astype(np.uint32)), packed(words), packed(counts)]
        types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), *[pa.binary()] * 3]
        names = ["block", "doc_ids", "held_out", "lengths", "tokens", "words", "counts"]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names=names)

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size, held = 0, 0, ([], [], [], [])
        for batch in batches:
            for words in words_of(batch.column(1), WHITE_SPACE):
                n = len(words.bounds) - 1
                parts = (batch.column(0).slice(words.first, n), batch.column(2).slice(words.first, n), words.counts() + 1,
                         np.insert(words.hashes, words.bounds[1:], END))
                for kept, part in zip(held, parts):
                    kept.append(part)
                size += len(parts[-1])
                if size >= block_tokens:
                    yield row(number, *held)
                    number, size, held = number + 1, 0, ([], [], [], [])
        if size:
            yield row(number, *held)

    return blocks


def _ranges(sorted_hashes: np.ndarray, bits: int) -> np.ndarray:
    """Bounds of the 2**bits ranges of equal top bits."""
    if not bits:
        return np.array([0, len(sorted_hashes)])
    edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    return np.concatenate([[0], np.searchsorted(sorted_hashes, edges), [len(sorted_hashes)]])


def _word_sender(bits: int):
    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                words, counts = unpacked(block["words"], np.uint64), unpacked(block["counts"], np.int64)
                bounds = _ranges(words, bits)
                parts = [(k, a, b) for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if b > a]
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": pa.array([k for k, _, _ in parts], pa.int32()),
                        "block": pa.array([block["block"]] * len(parts), pa.int64()),
                        "words": pa.array([words[a:b].tobytes() for _, a, b in parts], pa.binary()),
                        "counts": pa.array([packed(counts[a:b]) for _, a, b in parts], pa.binary()),
                    }
                )

    return send


def _word_counter(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each block's words over the corpus, for one range of words at a time."""
    for group in groups_of(batches, ["part"]):
        words = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in group.column("words")]
        counts = np.concatenate([unpacked(x.as_py(), np.int64) for x in group.column("counts")])
        distinct, places = np.unique(np.concatenate(words), return_inverse=True)
        totals = np.bincount(places, counts, len(distinct)).astype(np.int64)
        answers = np.split(totals[places], np.cumsum([len(w) for w in words])[:-1])
        known, training = np.zeros((2, len(words)), dtype=np.int64)
        known[0], training[0] = (totals > 0).sum(), totals.sum()
        columns = [group.column("part").combine_chunks(), group.column("block").combine_chunks(),
                   pa.array([packed(a) for a in answers], pa.binary()), pa.array(known), pa.array(training)]
        yield pa.RecordBatch.from_arrays(columns, names=["part", "block", "totals", "known", "training"])


def _pairs(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of a block's tokens in its word list, of the tokens before them, and
    a hash of each pair.  Before a document stands the end of another."""
    words, tokens = unpacked(block["words"], np.uint64), unpacked(block["tokens"], np.uint32).astype(np.int64)
    before = np.empty_like(tokens)
    before[0], before[1:] = np.searchsorted(words, END), tokens[:-1]
    return tokens, before, mix(words[before] * np.uint64(BASE) + words[tokens])


def _pair_sender(bits: int):
    """A block's distinct pairs by range, with their counts in training documents (0 for a pair
    that only held-out ones have).  Of a hash, the 32 bits below the range are sent, as differences."""

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                pairs, places = np.unique(_pairs(block)[2], return_inverse=True)
                training = np.repeat(~np.array(block["held_out"]), block["lengths"])
                counts = np.bincount(places[training], minlength=len(pairs))
                bounds = _ranges(pairs, bits)
                low = ((pairs << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32)
                parts = [(k, a, b) for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if b > a]
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": pa.array([k for k, _, _ in parts], pa.int32()),
                        "block": pa.array([block["block"]] * len(parts), pa.int64()),
                        "pairs": pa.array([packed(np.diff(low[a:b], prepend=np.uint32(0))) for _, a, b in parts], pa.binary()),
                        "counts": pa.array([packed(counts[a:b]) for _, a, b in parts], pa.binary()),
                    }
                )

    return send


def _low_bits(pairs: bytes) -> np.ndarray:
    return np.cumsum(unpacked(pairs, np.uint32), dtype=np.uint32)


def _bit_places(pairs: np.ndarray, level: int, sizes: np.ndarray | int, probes: int) -> Iterator[np.ndarray]:
    """Bits that stand for a pair having reached a level."""
    first = mix(pairs.astype(np.uint64) + np.uint64(level << 32))
    step = mix(first) | np.uint64(1)
    for k in range(probes):
        yield (first + np.uint64(k) * step) % sizes


RANGES = "part int, block long, pairs binary, size long, bits binary"


def _filter_builder(s: LanguageModelSettings):
    """Passes on the pairs of each range, followed by the range's filter."""

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups_of(batches, ["part"]):
            pairs = np.concatenate([_low_bits(x.as_py()) for x in group.column("pairs")])
            counts = np.concatenate([unpacked(x.as_py(), np.int64) for x in group.column("counts")])
            pairs, counts = pairs[counts > 0], counts[counts > 0]
            order = np.argsort(pairs)
            pairs, counts = pairs[order], counts[order]
            starts = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)])
            counts = np.add.reduceat(counts, starts) if len(starts) else counts
            often = counts >= s.least_count
            pairs, levels = pairs[starts[often]], np.log2(counts[often]).astype(np.int64) + 1
            size = max(64, int(levels.sum()) * s.bits_per_entry)
            bits = np.zeros(size, dtype=bool)
            for level in range(1, levels.max(initial=0) + 1):
                for places in _bit_places(pairs[levels >= level], level, np.uint64(size), s.probes):
                    bits[places] = True
            part = group.column("part").slice(0, 1).combine_chunks()
            for batch in group.select(["part", "block", "pairs"]).to_batches():
                nothing = [pa.nulls(batch.num_rows, t) for t in (pa.int64(), pa.binary())]
                yield pa.RecordBatch.from_arrays([*batch.columns, *nothing], names=["part", "block", "pairs", "size", "bits"])
            yield pa.RecordBatch.from_arrays(
                [part, pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.array([size]), pa.array([np.packbits(bits).tobytes()], pa.binary())],
                names=["part", "block", "pairs", "size", "bits"],
            )

    return build


def _levels(pairs: np.ndarray, size: int, bits: np.ndarray, probes: int) -> np.ndarray:
    """The highest level that the filter of a range holds for each pair: 0 for one never seen."""
    levels, left, level = np.zeros(len(pairs), dtype=np.uint8), np.arange(len(pairs)), 1
    while len(left):
        there = np.ones(len(left), dtype=bool)
        for at in _bit_places(pairs[left], level, np.uint64(size), probes):
            there &= (bits[(at >> np.uint64(3)).astype(np.int64)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8)) & 1 > 0
        left = left[there]
        levels[left] = level
        level += 1
    return levels


def _prober(filters, probes: int):
    def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            levels = []
            for part, pairs in zip(batch.column("part").to_pylist(), batch.column("pairs")):
                size, bits = filters.value[part]
                levels.append(packed(_levels(_low_bits(pairs.as_py()), size, np.frombuffer(bits, dtype=np.uint8), probes)))
            yield pa.RecordBatch.from_arrays([batch.column("part"), batch.column("block"), pa.array(levels, pa.binary())], names=["part", "block", "levels"])

    return probe


SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _scorer(total: int, distinct: int, s: LanguageModelSettings):
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                totals = np.concatenate([unpacked(x["totals"], np.int64) for x in block["answers"]])
                levels = np.concatenate([unpacked(x["levels"], np.uint8) for x in block["seen"]])
                chance = (totals + 0.1) / (total + 0.1 * (distinct + 1))
                tokens, before, pairs = _pairs(block)
                known_pairs = np.unique(pairs)
                smooth = np.empty(len(tokens))
                for start in range(0, len(tokens), s.slice_tokens):
                    at = slice(start, start + s.slice_tokens)
                    level = levels[np.searchsorted(known_pairs, pairs[at])]
                    seen = np.where(level > 0, 2.0 ** (level - 1.0), 0.0)
                    seen = np.minimum(seen, np.minimum(totals[tokens[at]], totals[before[at]]))
                    smooth[at] = np.log10((seen + s.prior * chance[tokens[at]]) / (totals[before[at]] + s.prior))
                lengths = np.array(block["lengths"])
                starts = np.cumsum(lengths) - lengths
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(block["doc_ids"], pa.int64()),
                        pa.array(block["held_out"], pa.bool_()),
                        pa.array(lengths),
                        pa.array(np.add.reduceat((totals > 0).astype(np.int64)[tokens], starts)),
                        pa.array(np.full(len(lengths), total)),
                        pa.array(np.add.reduceat(np.log10(chance)[tokens], starts)),
                        pa.array(np.add.reduceat(smooth, starts)),
                    ],
                    names=[c.split()[0] for c in SCORES.split(", ")],
                )

    return score


def score_documents(
    spark: SparkSession, docs: DataFrame, settings: LanguageModelSettings = LanguageModelSettings()
) -> DataFrame:
    """Trains the model on nine tenths of the documents and scores all of them.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A
    document is held out of training when the CRC-32 of its id as text is
    divisible by 10.  Tokens are the words between ASCII white space,
    lower-cased in A-Z, and one end token.  Returns for every row ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` (number of training tokens), ``base_score`` (sum of log10
    probabilities of the single tokens) and ``score`` (log10 probability of the
    text under the bigram model).

    A null text is empty and has the end token alone.  A null doc_id is not held
    out.  Repeated rows count as often as they occur.
    """
    s = settings
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    texts = docs.select(F.col("doc_id").cast("long"), "text", held_out.alias("held_out"))
    blocks = stored(spark, texts.mapInArrow(_blocker(s.block_tokens), BLOCK), "token-blocks")
    tokens = blocks.select(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    bits = max(0, int(np.ceil(np.log2(max(tokens, 1) / s.range_tokens))))

    words = blocks.select("block", "words", "counts").mapInArrow(_word_sender(bits), "part int, block long, words binary, counts binary")
    words = words.repartition(1 << bits, "part").sortWithinPartitions("part", "block")
    answers = stored(spark, words.mapInArrow(_word_counter, "part int, block long, totals binary, known long, training long"), "word-totals")
    distinct, total = (x or 0 for x in answers.agg(F.sum("known"), F.sum("training")).first())

    pairs = blocks.select("block", "held_out", "lengths", "tokens", "words").mapInArrow(_pair_sender(bits), "part int, block long, pairs binary, counts binary")
    pairs = pairs.repartition(1 << bits, "part").sortWithinPartitions("part")
    ranges = stored(spark, pairs.mapInArrow(_filter_builder(s), RANGES), "pair-ranges")
    filters = ranges.where("bits is not null")
    seen = None
    sizes = {r["part"]: r["size"] // 8 for r in filters.select("part", "size").collect()}
    for parts in _filter_parts(1 << bits, sizes, s.filter_bytes):
        mine = F.col("part").isin(parts)
        sent = spark.sparkContext.broadcast({r["part"]: (r["size"], r["bits"]) for r in filters.where(mine).toLocalIterator()})
        asked = ranges.where(mine & F.col("pairs").isNotNull()).select("part", "block", "pairs")
        answer = stored(spark, asked.mapInArrow(_prober(sent, s.probes), "part int, block long, levels binary"), "pair-levels")
        sent.destroy()
        seen = answer if seen is None else seen.unionAll(answer)

    answered = answers.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("part", "totals"))).alias("answers"))
    seen = seen.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("part", "levels"))).alias("seen"))
    ready = blocks.select("block", "doc_ids", "held_out", "lengths", "tokens", "words").join(answered, "block").join(seen, "block")
    return ready.mapInArrow(_scorer(total, distinct, s), SCORES)


def _filter_parts(ranges: int, sizes: dict[int, int], most: int) -> Iterator[list[int]]:
    """Ranges whose filters are broadcast together."""
    held, size = [], 0
    for k in range(ranges):
        if held and size + sizes.get(k, 0) > most:
            yield held
            held, size = [], 0
        held.append(k)
        size += sizes.get(k, 0)
    yield held


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores the whole ``documents`` table."""
    return score_documents(spark, read_table(spark, folder, "documents"))
