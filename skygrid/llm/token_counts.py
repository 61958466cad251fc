"""Token counts of texts under a unigram vocabulary, without making the tokens.

An Aho-Corasick automaton lists the vocabulary pieces that end at each
character of a word.  Dynamic programming keeps, for each position, the best
score of a split and its number of pieces.  Among equally good splits the one
whose last piece starts first wins, as in the usual unigram tokenizers.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skygrid.llm.storage import read_table
from skygrid.llm.words import WHITE_SPACE, WordTable, words_of

#: How much worse than the worst piece a character outside the vocabulary scores.
UNKNOWN_PENALTY = 10.0
WORD_START = "▁"


def vocabulary_of(model_file: str) -> list[tuple[str, float]]:
    """Pieces of a SentencePiece model with log-probabilities.

    A BPE model ranks its pieces instead of scoring them; a piece's probability
    is then taken to fall with its rank, by Zipf's law.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scores = {i: model.get_score(i) for i in ids}
    if all(s == int(s) for s in scores.values()):
        total = math.log(sum(1 / (1 - s) for s in scores.values()))
        scores = {i: -math.log(1 - s) - total for i, s in scores.items()}
    return [(model.id_to_piece(i), s) for i, s in scores.items()]


class PieceCounter:
    """Counts the pieces of the best split of a word."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.characters = {piece for piece, _ in vocabulary if len(piece) == 1}
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.table = WordTable(self._counts_of)

    def count(self, word: str) -> int:
        """Pieces of a word; a character outside the vocabulary counts a piece per UTF-8 byte."""
        best, pieces = [0.0] * (len(word) + 1), [0] * (len(word) + 1)
        done = 0
        for last, (length, score) in self.automaton.iter(word):
            while done < last:
                done += 1
                self._single(word, done, best, pieces)
            start, end = last + 1 - length, last + 1
            total = best[start] + score
            if not pieces[end] or total > best[end]:
                best[end], pieces[end] = total, pieces[start] + 1
        while done < len(word):
            done += 1
            self._single(word, done, best, pieces)
        return pieces[-1]

    def _single(self, word: str, end: int, best: list[float], pieces: list[int]) -> None:
        """Ends a split with the character before ``end`` when no piece spells it."""
        character = word[end - 1]
        if character not in self.characters:
            total = best[end - 1] + self.unknown
            if not pieces[end] or total > best[end]:
                best[end], pieces[end] = total, pieces[end - 1] + len(character.encode())

    def _counts_of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        counts = [self.count(WORD_START + t) for t in texts]
        return np.ones(len(texts), dtype=np.int64), np.array(counts, dtype=np.int64)


_counters: dict[int, PieceCounter] = {}


def _counter(vocabulary: list[tuple[str, float]], key: int) -> PieceCounter:
    """The worker process's counter, kept with its words for later tasks."""
    if key not in _counters:
        _counters[key] = PieceCounter(vocabulary)
    return _counters[key]


def count_tokens(spark: SparkSession, docs: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """Counts words and unigram tokens of each document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``n_words`` and ``n_tokens`` for every row.  Words stand between
    ASCII white space and start with the vocabulary's word-start mark.  Null,
    empty and blank texts count 0.
    """
    shared = spark.sparkContext.broadcast(vocabulary)
    key = zlib.crc32(repr(vocabulary).encode())

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _counter(shared.value, key).table
        for batch in batches:
            for words in words_of(batch.column(1), WHITE_SPACE, cased=True):
                _, counts = table.look_up(words)
                totals = np.concatenate([[0], np.cumsum(counts)])[words.bounds]
                ids = batch.column(0).slice(words.first, len(totals) - 1)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(words.counts().astype(np.int64)), pa.array(np.diff(totals).astype(np.int64))],
                    names=["doc_id", "n_words", "n_tokens"],
                )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(count, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Word and token counts of the whole ``documents`` table.

    The vocabulary is that of ``piece_bpe_32k.model`` in ``tokenizer_dir``,
    which defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = vocabulary_of(os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    return count_tokens(spark, read_table(spark, folder, "documents"), vocabulary)
