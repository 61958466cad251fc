"""Packs tokenized documents into training sequences of a fixed length.

A bounded number of sequences is open at a time.  Each piece goes to the open
sequence that it leaves with the least room; when it fits none and the bound is
reached, the fullest sequence closes.  Open sequences are found through a
bitset with one bit for each amount of free space.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skygrid.llm.storage import read_table, stored
from skygrid.llm.words import BLANKS, WordTable, word_classes, words_of

#: Words that the tokenizer treats alone: runs of letters and digits, runs of
#: punctuation.  An apostrophe can start a contraction, and characters beyond
#: ASCII can be of any kind, so these stay with their neighbours.
TOKEN_WORDS = word_classes(
    BLANKS,
    punctuation=bytes(b for b in range(33, 127) if not chr(b).isalnum() and b != 39),
    glue=bytes([*range(9), *range(14, 32), 39, *range(127, 256)]),
)
#: Sequences that each task aims to fill; one more or less per task is the waste.
SEQUENCES_PER_TASK = 4096


class WordTokenizer:
    """Token ids of whole texts under a tokenizer that never joins words across
    white space, with the ids of each distinct word computed once.

    ``definition`` is the text of a ``tokenizers`` JSON file.  Texts that spell
    out one of its special tokens are tokenized whole.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.bar = self.tokenizer.encode("|", add_special_tokens=False).ids
        self.table = WordTable(self._ids_of)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _ids_of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encodes many words as one text with a bar between them, which is much
        faster than one by one; words with a bar are encoded alone."""
        ids: list[np.ndarray] = [None] * len(texts)
        plain = [i for i, t in enumerate(texts) if "|" not in t]
        for k in range(0, len(plain), 500):
            part = plain[k : k + 500]
            (joined,) = self._encode([" | ".join(texts[i] for i in part)])
            joined = np.array(joined, dtype=np.uint32)
            for i, x in zip(part, np.split(joined, np.flatnonzero(joined == self.bar[0]))):
                ids[i] = x[1:] if i != part[0] else x
        barred = [i for i, t in enumerate(texts) if "|" in t]
        for i, x in zip(barred, self._encode([texts[i] for i in barred])):
            ids[i] = np.array(x, dtype=np.uint32)
        return np.array([len(x) for x in ids]), np.concatenate(ids)

    def documents(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text, in order; null is empty."""
        for words in words_of(texts, TOKEN_WORDS):
            lengths, ids = self.table.look_up(words)
            ends = np.concatenate([[0], np.cumsum(lengths)])[words.bounds]
            whole = words.data.tobytes()
            special = any(s in whole for s in self.special)
            for i in range(len(ends) - 1):
                if special:
                    text = texts[words.first + i].as_py() or ""
                    if any(s.decode() in text for s in self.special):
                        yield np.array(self._encode([text])[0], dtype=np.uint32)
                        continue
                yield ids[ends[i] : ends[i + 1]].astype(np.uint32)


_tokenizers: dict[int, WordTokenizer] = {}


def _tokenizer(definition: str) -> WordTokenizer:
    """The worker process's tokenizer, kept with its words for later tasks."""
    key = zlib.crc32(definition.encode())
    if key not in _tokenizers:
        _tokenizers[key] = WordTokenizer(definition)
    return _tokenizers[key]


def _piece_maker(definition, capacity: int, end_id: int, keep_ids: bool):
    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        for batch in batches:
            rows: list[tuple] = []
            ids_held: list[np.ndarray] = []
            for row, ids in enumerate(tokenizer.documents(batch.column(1))):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    rows.append((row, piece, start, len(part), zlib.crc32(part)))
                    if keep_ids:
                        ids_held.append(part.astype(np.int32))
            if not rows:
                continue
            at, piece, start, length, crc = (np.array(c, dtype=np.int64) for c in zip(*rows))
            columns = [batch.column(0).take(pa.array(at)), pa.array(piece.astype(np.int32)), *map(pa.array, (start, length, crc))]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                columns.append(pa.array(ids_held, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return pieces


class BestFit:
    """Places lengths into bins of one capacity, at most ``open_bins`` open at a time."""

    def __init__(self, capacity: int, open_bins: int):
        self.capacity, self.open_bins = capacity, open_bins
        self.rooms = 0
        self.by_room: dict[int, list[int]] = defaultdict(list)
        self.n_open = self.n_bins = 0

    def _take(self, room: int) -> int:
        bins = self.by_room[room]
        found = bins.pop()
        if not bins:
            self.rooms &= ~(1 << room)
        self.n_open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """The bin for a length and its offset there."""
        fitting = self.rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = self._take(room)
        else:
            if self.n_open >= self.open_bins:
                self._take((self.rooms & -self.rooms).bit_length() - 1)
            room, chosen = self.capacity, self.n_bins
            self.n_bins += 1
        if room > length:
            self.by_room[room - length].append(chosen)
            self.rooms |= 1 << (room - length)
            self.n_open += 1
        return chosen, self.capacity - room

    def still_open(self) -> set[int]:
        return {b for bins in self.by_room.values() for b in bins}


def pack_lengths(lengths: np.ndarray, capacity: int, open_bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length.

    When the input ends, what lies in the bins that are still open is packed
    once more, longest first, so that hardly any stays half empty.
    """
    fit = BestFit(capacity, open_bins)
    placed = np.array([fit.place(n) for n in lengths.tolist()], dtype=np.int64).reshape(-1, 2)
    last = np.flatnonzero(np.isin(placed[:, 0], list(fit.still_open())))
    last = last[np.argsort(-lengths[last], kind="stable")]
    again = BestFit(capacity, len(last) + 1)
    for i, n in zip(last.tolist(), lengths[last].tolist()):
        chosen, offset = again.place(n)
        placed[i] = fit.n_bins + chosen, offset
    return placed[:, 0], placed[:, 1]


def _packer(capacity: int, open_bins: int):
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        task = TaskContext.get().partitionId()
        table = pa.Table.from_batches(held)
        bins, offsets = pack_lengths(table.column("length").to_numpy(), capacity, open_bins)
        table = table.append_column("sequence_id", pa.array(bins + (task << 32)))
        yield from table.append_column("offset", pa.array(offsets)).to_batches()

    return pack


def pack_documents(
    spark: SparkSession,
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 4096,
    end_id: int = 1,
    open_bins: int = 512,
    keep_ids: bool = False,
) -> DataFrame:
    """Tokenizes documents and packs them into sequences of at most ``capacity`` ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A
    document is its ids and then ``end_id``; a null or empty text is ``end_id``
    alone.  Only documents longer than a sequence are cut.  Returns a row per
    piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before
    it), ``length``, ``ids_crc32`` (of its little-endian 32-bit ids),
    ``sequence_id`` and ``offset`` (its place there), and with ``keep_ids`` the
    ``ids``.  Repeated rows are packed each on their own.

    Tasks pack a few thousand sequences each, so their number follows the data.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    extra = ", ids array<int>" if keep_ids else ""
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + extra
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    pieces = stored(spark, texts.mapInArrow(_piece_maker(definition, capacity, end_id, keep_ids), schema), "pieces")
    tokens = pieces.agg(F.sum("length")).first()[0] or 0
    tasks = max(1, round(tokens / (capacity * SEQUENCES_PER_TASK)))
    order = ["doc_id", "piece", "ids_crc32"]
    spread = pieces.repartition(tasks, *order).sortWithinPartitions(*order)
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    packed = spread.mapInArrow(_packer(capacity, open_bins), schema + ", sequence_id long, offset long")
    return packed.select(*columns, *(["ids"] if keep_ids else []))


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Sequences of 4096 ids over the whole ``documents`` table.

    The tokenizer is ``word_bpe_49k.json`` in ``tokenizer_dir``, which defaults
    to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(spark, read_table(spark, folder, "documents"), os.path.join(tokenizer_dir, "word_bpe_49k.json"))
