"""Scores texts for toxicity by their nearest labelled examples.

A bounded sample of labelled documents becomes the examples.  Terms are words and word
beginnings that occur far more often in toxic examples than chance explains, so that a few
insults in a long text count as much as in a short one.  Texts and examples are TF-IDF
vectors over these terms, and the nearest examples are those with the greatest cosine.

The search is exact.  Each term lists the examples that hold it, cut into blocks, with the
greatest weight in each block.  These maxima bound the cosine of every example of a block,
so blocks are read in the order of their bounds until none can hold a nearer example.

The nearest examples vote with their cosines, and a logistic curve turns the vote into a
probability.  It is fitted on the examples, each judged by the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skygrid.llm.storage import read_table, stored
from skygrid.llm.words import LETTERS, spelled, words_of


@dataclass(frozen=True)
class ToxicitySettings:
    """At most ``examples`` labelled documents are compared with, and labels are not read from
    one document in ``folds``, found by the CRC-32 of its id as text.  A term must occur in
    ``least_documents`` examples and lie ``deviations`` standard deviations above the
    usual share of toxic ones; the ``terms`` strongest are used.  ``rest`` is the weight of all
    other words together, the same in every text, so that one term alone does not make a text
    like those with many.  ``neighbours`` vote, and ``evidence`` of them are returned."""

    examples: int = 32_768
    folds: int = 5
    least_documents: int = 3
    deviations: float = 7.0
    terms: int = 4096
    beginnings: tuple[int, ...] = (4, 6)
    rest: float = 16.0
    neighbours: int = 16
    block: int = 64
    evidence: int = 3


def _terms_of(texts: pa.Array, beginnings: tuple[int, ...]) -> Iterator[tuple[int, int, pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Terms of a few documents at a time: the first document and their number, the distinct terms,
    and for each document and term in it the document, the term's place and how often it occurs."""
    mark, nothing = pa.scalar("-", pa.large_string()), pa.scalar("", pa.large_string())
    for words in words_of(texts, LETTERS):
        found = spelled(words).dictionary_encode()
        known, size = found.dictionary, len(found.dictionary)
        begun = [pc.binary_join_element_wise(pc.utf8_slice_codeunits(known, 0, n), mark, nothing) for n in beginnings]
        terms = pa.concat_arrays([known, *begun]).dictionary_encode()
        places, n = terms.indices.to_numpy().astype(np.int64).reshape(len(beginnings) + 1, size), max(1, len(terms.dictionary))
        of_word = np.repeat(np.arange(len(words.bounds) - 1), words.counts())
        pairs, times = np.unique(of_word * size + found.indices.to_numpy(), return_counts=True)
        keys = ((pairs // max(1, size)) * n + places[:, pairs % max(1, size)]).ravel()
        distinct, inverse = np.unique(keys, return_inverse=True)
        times = np.bincount(inverse, np.tile(times, len(places)), len(distinct))
        yield words.first, len(words.bounds) - 1, terms.dictionary, distinct // n, distinct % n, times


def _term_counter(beginnings: tuple[int, ...]):
    """Number of examples, and of toxic ones, that hold each term."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy()
            for first, _, terms, document, place, _ in _terms_of(batch.column("text"), beginnings):
                documents = np.bincount(place, minlength=len(terms))
                bad = np.bincount(place, toxic[first + document], len(terms)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([terms.cast(pa.string()), pa.array(documents), pa.array(bad)], names=["term", "documents", "toxic"])

    return count


class ExampleIndex:
    """Block-max inverted lists of the examples' terms."""

    def __init__(self, terms: list[str], documents: np.ndarray, settings: ToxicitySettings):
        self.terms, self.settings = pa.array(terms, pa.large_string()), settings
        self.rarity = np.log((1 + settings.examples) / (1 + documents)) + 1
        self.ids = self.toxic = np.zeros(0, dtype=np.int64)
        self.plain = self.plain_toxic = 0
        self.slope, self.offset = 0.0, -np.inf

    def vectors(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """The place of each text that holds a term, with its terms and their weights.  With the
        weight of the rest, which is left out, a vector has length 1."""
        for first, _, found, document, place, times in _terms_of(texts, self.settings.beginnings):
            known = pc.fill_null(pc.index_in(found, self.terms), -1).to_numpy().astype(np.int64)[place]
            document, times, known = document[known >= 0], times[known >= 0], known[known >= 0]
            weights = (1 + np.log(times)) * self.rarity[known]
            bounds = np.flatnonzero(np.diff(document, prepend=-1, append=-1))
            for a, b in zip(bounds[:-1], bounds[1:]):
                yield first + int(document[a]), known[a:b], weights[a:b] / np.sqrt(self.settings.rest**2 + (weights[a:b] ** 2).sum())

    def fill(self, rows: list, plain: int, plain_toxic: int) -> None:
        """Takes the examples: ids, labels, terms and weights of those that hold a term, and the
        number of plain ones without any, which are all alike."""
        s, self.plain, self.plain_toxic = self.settings, plain, plain_toxic
        self.ids, self.toxic = np.array([r["doc_id"] for r in rows]), np.array([r["toxic"] for r in rows])
        term = np.concatenate([np.array(r["terms"], dtype=np.int64) for r in rows])
        example = np.repeat(np.arange(len(rows)), [len(r["terms"]) for r in rows])
        weight = np.concatenate([np.array(r["weights"]) for r in rows])
        order = np.lexsort((example, term))
        self.example, self.weight, term = example[order], weight[order], term[order]
        self.rest = np.sqrt(np.maximum(0, 1 - np.bincount(example, weight**2, len(rows))))
        self.blocks = -(-len(rows) // s.block)
        # where the examples of each term and block begin
        self.starts = np.searchsorted(term * self.blocks + self.example // s.block, np.arange(len(self.terms) * self.blocks + 1))
        self.most = np.zeros((len(self.terms), self.blocks), dtype=np.float32)
        np.maximum.at(self.most, (term, self.example // s.block), self.weight.astype(np.float32))
        self.most_rest = np.maximum.reduceat(self.rest, np.arange(0, len(rows), s.block))

    def _cosines(self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Examples of the blocks that share a term with the text, and what their terms add to the cosine."""
        lists = (terms[:, None] * self.blocks + blocks).ravel()
        lengths = self.starts[lists + 1] - self.starts[lists]
        at = np.repeat(self.starts[lists] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        examples, places = np.unique(self.example[at], return_inverse=True)
        return examples, np.bincount(places, self.weight[at] * np.repeat(np.repeat(weights, len(blocks)), lengths), len(examples))

    def nearest(self, terms: np.ndarray, weights: np.ndarray, without: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The examples with the greatest cosines among those that share a term, equal ones by their place."""
        rest = np.sqrt(max(0.0, 1 - (weights**2).sum()))
        shared = weights @ self.most[terms]
        bounds = np.where(shared > 0, shared + rest * self.most_rest, 0)
        order = np.argsort(-bounds, kind="stable")[: np.count_nonzero(shared)]
        examples, cosines, step = np.zeros(0, dtype=np.int64), np.zeros(0), 4
        while len(order):
            more, near = self._cosines(terms, weights, order[:step])
            near = near + rest * self.rest[more]
            if without is not None:
                more, near = more[self.ids[more] != without], near[self.ids[more] != without]
            examples, cosines = np.concatenate([examples, more]), np.concatenate([cosines, near])
            best = np.lexsort((examples, -cosines.round(12)))[: self.settings.neighbours]
            examples, cosines, order = examples[best], cosines[best], order[step:]
            if len(best) == self.settings.neighbours:
                # single precision rounds the bounds
                order = order[bounds[order] * (1 + 1e-5) >= cosines[-1]]
            step *= 2
        return examples, cosines

    def vote(self, weights: np.ndarray, examples: np.ndarray, cosines: np.ndarray) -> float:
        """Share of toxic ones among the nearest examples, weighted with their cosines.

        Plain examples are as near as the weight of the text's rest says, and take the places
        that nearer ones leave."""
        rest = np.sqrt(max(0.0, 1 - (weights**2).sum()))
        near = cosines > rest if self.plain else cosines > 0
        places = min(self.plain, self.settings.neighbours - near.sum())
        bad = cosines[near & (self.toxic[examples] == 1)].sum() + rest * places * self.plain_toxic / max(1, self.plain)
        return float(bad / (cosines[near].sum() + rest * places))

    def plain_vote(self) -> float:
        """The vote on a text without terms."""
        return self.plain_toxic / max(1, self.plain)

    def calibrate(self, votes: np.ndarray, toxic: np.ndarray) -> None:
        """Fits the chance of being toxic as a logistic curve over the votes, by Newton's method."""
        x = np.stack([votes, np.ones(len(votes))], axis=1)
        # soft targets keep the curve finite when the classes are far apart
        bad = toxic.sum()
        target = np.where(toxic == 1, (bad + 1) / (bad + 2), 1 / (len(toxic) - bad + 2))
        beta = np.zeros(2)
        for _ in range(50):
            chance = 1 / (1 + np.exp(-(x @ beta)))
            slope = x.T @ (x * (chance * (1 - chance))[:, None]) + 1e-3 * np.eye(2)
            step = np.linalg.solve(slope, x.T @ (target - chance) - 1e-3 * beta)
            beta += step / max(1.0, np.abs(step).max() / 4)
        self.slope, self.offset = (float(b) for b in beta)

    def chance(self, votes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * votes + self.offset)))


def _over_texts(judge: Callable[[pa.RecordBatch], pa.RecordBatch]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield judge(batch)

    return run


def _vectoriser(index):
    def judge(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = list(index.value.vectors(batch.column("text")))
        at = pa.array([r[0] for r in rows], pa.int64())
        lists = [pa.array([r[k] for r in rows], pa.list_(t)) for k, t in ((1, pa.int64()), (2, pa.float64()))]
        return pa.RecordBatch.from_arrays([batch.column("doc_id").take(at), batch.column("toxic").take(at), *lists], names=["doc_id", "toxic", "terms", "weights"])

    return _over_texts(judge)


def _voter(index):
    """The vote on each example by the others."""

    def judge(batch: pa.RecordBatch) -> pa.RecordBatch:
        votes, ids = np.full(batch.num_rows, index.value.plain_vote()), batch.column("doc_id").to_pylist()
        for k, terms, weights in index.value.vectors(batch.column("text")):
            votes[k] = index.value.vote(weights, *index.value.nearest(terms, weights, ids[k]))
        return pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(votes)], names=["toxic", "vote"])

    return _over_texts(judge)


EVIDENCE = pa.list_(pa.struct([("doc_id", pa.int64()), ("toxic", pa.int32()), ("cosine", pa.float64())]))


def _scorer(index):
    def judge(batch: pa.RecordBatch) -> pa.RecordBatch:
        held, votes, evidence = index.value, np.full(batch.num_rows, index.value.plain_vote()), [[] for _ in range(batch.num_rows)]
        for k, terms, weights in held.vectors(batch.column("text")):
            examples, cosines = held.nearest(terms, weights)
            votes[k] = held.vote(weights, examples, cosines)
            near = examples[: held.settings.evidence]
            evidence[k] = [{"doc_id": i, "toxic": t, "cosine": c} for i, t, c in zip(held.ids[near].tolist(), held.toxic[near].tolist(), cosines.tolist())]
        score = held.chance(votes)
        columns = [batch.column("doc_id"), batch.column("held_out"), pa.array(score), pa.array((score >= 0.5).astype(np.int32)), pa.array(evidence, EVIDENCE)]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "held_out", "score", "predicted", "evidence"])

    return _over_texts(judge)


def learn_examples(spark: SparkSession, docs: DataFrame, labels: DataFrame, settings: ToxicitySettings) -> ExampleIndex:
    """Builds the index from documents with a label; see :func:`score_toxicity`."""
    s = settings
    labelled = labels.where(F.col("toxic").isin(0, 1) & (F.crc32(F.col("doc_id").cast("string")) % s.folds != 0))
    labelled = labelled.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("long").alias("toxic"))
    # as many rows as the settings allow, so they can be sent to every task
    sample = F.broadcast(labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(s.examples))
    examples = stored(spark, docs.select(F.col("doc_id").cast("long"), "text").join(sample, "doc_id"), "toxicity-examples")
    total, bad = examples.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not bad:
        return ExampleIndex([], np.zeros(0), s)

    found = examples.mapInArrow(_term_counter(s.beginnings), "term string, documents long, toxic long")
    found = found.groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("toxic").alias("toxic"))
    usual = bad / total
    above = (F.col("toxic") - usual * F.col("documents")) / F.sqrt(F.col("documents") * max(usual * (1 - usual), 1e-9))
    strong = found.where(F.col("documents") >= s.least_documents).withColumn("above", above).where(F.col("above") >= s.deviations)
    terms = strong.orderBy(F.desc("above"), "term").limit(s.terms).collect()
    index = ExampleIndex([r["term"] for r in terms], np.array([r["documents"] for r in terms], dtype=float), s)

    sent = spark.sparkContext.broadcast(index)
    rows = examples.mapInArrow(_vectoriser(sent), "doc_id long, toxic long, terms array<long>, weights array<double>").collect()
    sent.destroy()
    if rows:
        toxic = sum(r["toxic"] for r in rows)
        index.fill(sorted(rows, key=lambda r: (r["doc_id"], r["terms"], r["weights"])), total - len(rows), bad - toxic)
    sent = spark.sparkContext.broadcast(index)
    votes = examples.mapInArrow(_voter(sent), "toxic long, vote double").toArrow()
    sent.destroy()
    index.calibrate(votes["vote"].to_numpy(), votes["toxic"].to_numpy())
    return index


def score_toxicity(
    spark: SparkSession, docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Scores every document from its whole text alone.

    ``docs`` needs ``doc_id`` and ``text``, and ``labels`` needs ``doc_id`` and ``toxic`` (1 or 0;
    other labels are ignored); further columns are ignored.  A document with several labels is
    toxic if one of them says so.  Returns for every row ``doc_id``, ``held_out`` (no label is read
    from it), ``score`` (chance of being toxic), ``predicted`` (1 from a chance of one half) and
    ``evidence`` (the nearest examples with their labels and cosines).

    A null or empty text is judged like any other without a known term: by the share of toxic ones
    among such examples.  Repeated rows get the same score.  A null doc_id is not held
    out.  Without toxic examples every score is 0.
    """
    index = spark.sparkContext.broadcast(learn_examples(spark, docs, labels, settings))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % settings.folds == 0, F.lit(False))
    rows = docs.select(F.col("doc_id").cast("long"), "text", held_out.alias("held_out"))
    kinds = "array<struct<doc_id: long, toxic: int, cosine: double>>"
    return rows.mapInArrow(_scorer(index), f"doc_id long, held_out boolean, score double, predicted int, evidence {kinds}")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Scores the whole ``documents`` table with the ``labels`` table."""
    return score_toxicity(spark, read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
