"""Quality filter for documents, trained on weak labels.

Simple rules (too many capitals, stray symbols, repeated words, insults) and
labels given for some documents all vote on whether a document is low in
quality or toxic.  Expectation-maximisation estimates from the votes over all
documents how often each voter is right, and so how likely each document
is bad, whether it has a given label or not.  These probabilities train a linear
scorer over hashed words, which then judges every document.

Toxic words of a language with few labelled documents are rare, and the linear
scorer learns little from them.  A second scorer for toxicity alone adds up how much
likelier a toxic document holds each telling word.  It learns from documents with a
given label only, as the rules know insults of one language.  The worse verdict counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skygrid.llm.storage import read_table, stored
from skygrid.llm.words import ALPHANUMERIC, mix, words_of

#: Insults, in two overlapping lists so that two rules can vote on toxicity.
INSULTS_TO_MIND = "idiot moron stupid imbecile dumb clown fool pathetic loser brainless worthless".split()
INSULTS_TO_WORTH = "scum trash worthless disgusting loser pathetic filth vermin garbage moron idiot".split()

#: Rules about quality, then rules about toxicity; each is also a feature.
QUALITY_RULES = ["capitals", "exclamations", "symbols", "bars", "repetition"]
TOXIC_RULES = ["insults_to_mind", "insults_to_worth"]
RULES = QUALITY_RULES + TOXIC_RULES


#: How often a given label calls a bad document bad, and a good one.
LABEL_WHEN_BAD, LABEL_WHEN_GOOD = 0.98, 0.002
#: No rule is taken to see more of the bad documents than this: each knows only
#: some kinds and languages, so its silence says little.  None is taken to speak
#: against more of the good ones than this: rules are written to be sure.
MOST_SEEN, MOST_WRONG = 0.2, 0.005


@dataclass(frozen=True)
class QualitySettings:
    """``sample_rows`` bounds the labelled documents that train the scorer, and
    also the others that do; votes are counted over all documents.  Words are hashed to ``1 << bits``
    slots, and a slot counts if its share of bad documents is ``deviations``
    standard deviations off.  For toxicity alone the bar is ``toxic_deviations``,
    and the evidence of a text, divided by the root of its number of words, speaks
    for a toxic one above ``toxic_evidence``.  A document is rejected when its
    probability of being bad exceeds ``reject_above``."""

    sample_rows: int = 20_000
    bits: int = 20
    deviations: float = 4.5
    toxic_deviations: float = 4.0
    toxic_evidence: float = 0.7
    penalty: float = 3e-5
    steps: int = 1000
    reject_above: float = 0.5


def _hashes(words: list[str]) -> np.ndarray:
    return np.concatenate([w.hashes for w in words_of(pa.array(words), ALPHANUMERIC)])


def _signals(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Rule votes of each text (1 is bad), with word hashes and their bounds."""
    to_mind, to_worth = _hashes(INSULTS_TO_MIND), _hashes(INSULTS_TO_WORTH)
    for words in words_of(texts, ALPHANUMERIC):
        n = len(words.bounds) - 1
        counts = np.maximum(words.counts(), 1)

        def of_bytes(mask: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(mask)])[words.offsets])

        def of_words(mask: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(mask)])[words.bounds])

        data = words.data
        owner = np.repeat(np.arange(n, dtype=np.uint64), words.counts())
        keys = np.unique((owner << np.uint64(40)) | (words.hashes >> np.uint64(24)))
        distinct = np.bincount((keys >> np.uint64(40)).astype(np.int64), minlength=n)
        capitals = of_bytes((data >= 65) & (data <= 90))
        symbols = of_bytes(np.isin(data, np.frombuffer(b"$%&*#~^<>{}", dtype=np.uint8)))
        votes = [
            (capitals > 2 * counts) & (counts >= 5),
            of_bytes(data == ord("!")) > counts / 2,
            symbols > counts / 4,
            of_bytes(data == ord("|")) > counts / 5,
            (distinct < 0.35 * counts) & (counts >= 20),
            of_words(np.isin(words.hashes, to_mind)) > 0,
            of_words(np.isin(words.hashes, to_worth)) > 0,
        ]
        yield words.first, np.stack(votes, axis=1), words.hashes, words.bounds


def _voter():
    def vote(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, votes, _, _ in _signals(batch.column(1)):
                packed = votes @ (1 << np.arange(votes.shape[1]))
                ids = batch.column(0).slice(first, len(packed))
                yield pa.RecordBatch.from_arrays([ids, pa.array(packed.astype(np.int32))], names=["doc_id", "votes"])

    return vote


def _features(votes: np.ndarray, hashes: np.ndarray, bounds: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Document and slot of every feature: words, then the rules that voted bad."""
    owner = np.repeat(np.arange(len(votes)), np.diff(bounds))
    slots = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    ruled, rules = np.nonzero(votes)
    rule_slots = (mix(np.arange(1, len(RULES) + 1, dtype=np.uint64)) >> np.uint64(64 - bits)).astype(np.int64)
    return np.concatenate([owner, ruled]), np.concatenate([slots, rule_slots[rules]])


def _feature_writer(bits: int):
    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, votes, hashes, bounds in _signals(batch.column(1)):
                owner, slots = _features(votes, hashes, bounds, bits)
                keys = np.unique((owner << bits) | slots)
                parts = np.split((keys & ((1 << bits) - 1)).astype(np.int32), np.searchsorted(keys >> bits, np.arange(1, len(votes))))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(first, len(votes)) for c in (2, 3, 4)), pa.array([p.tobytes() for p in parts], pa.binary())],
                    names=["bad", "harmful", "labelled", "slots"],
                )

    return features


def estimate_bad(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that each vote pattern belongs to a bad document.

    ``votes`` has a row per pattern and a column per voter: 1 bad, 0 good, -1 no
    vote.  ``counts`` is the number of documents with the pattern.  The last
    voter is a given label of known accuracy, which holds the meaning of "bad"
    in place; the accuracies of the rules are estimated.
    """
    cast = votes >= 0
    says_bad = votes == 1
    when_bad, when_good, share = np.full(votes.shape[1], MOST_SEEN), np.full(votes.shape[1], MOST_WRONG), 0.2
    for _ in range(rounds):
        when_bad[-1], when_good[-1] = LABEL_WHEN_BAD, LABEL_WHEN_GOOD
        likelihoods = [
            np.where(cast, np.where(says_bad, rate, 1 - rate), 1.0).prod(axis=1) for rate in (when_bad, when_good)
        ]
        bad = share * likelihoods[0] / (share * likelihoods[0] + (1 - share) * likelihoods[1])
        for weight, rate in ((counts * bad, when_bad), (counts * (1 - bad), when_good)):
            rate[:] = ((weight[:, None] * says_bad).sum(0) + 0.1) / ((weight[:, None] * cast).sum(0) + 1)
        when_bad, when_good = np.minimum(when_bad, MOST_SEEN), np.minimum(when_good, MOST_WRONG)
        share = ((counts * bad).sum() + 2) / (counts.sum() + 10)
    return bad


def fit_scorer(rows: list[np.ndarray], bad: np.ndarray, settings: QualitySettings) -> np.ndarray:
    """Sparse logistic regression by accelerated proximal gradient steps.

    Returns a weight per slot and, last, the constant.  Slots whose rows are bad
    about as often as all rows get no weight.
    """
    weights = np.zeros((1 << settings.bits) + 1)
    if not len(rows):
        weights[-1] = -10.0
        return weights
    slots = np.concatenate(rows)
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    seen, share = np.bincount(slots, minlength=1 << settings.bits), np.clip(bad.mean(), 0.01, 0.99)
    surplus = np.bincount(slots, bad[owner], 1 << settings.bits) - share * seen
    kept = (np.abs(surplus) > settings.deviations * np.sqrt(seen * share * (1 - share)))[slots]
    used, column = np.unique(slots[kept], return_inverse=True)
    owner, n = owner[kept], len(rows)
    w, ahead, constant, ahead_constant, pace = np.zeros(len(used)), np.zeros(len(used)), 0.0, 0.0, 1.0
    # each slot's step is as long as its rows allow, so rare telling words learn fast
    sizes = np.bincount(owner, minlength=n) + 1.0
    step = 4.0 * n / np.maximum(np.bincount(column, sizes[owner], len(used)), 1)
    constant_step = 4.0 / sizes.mean()
    for _ in range(settings.steps):
        margin = np.bincount(owner, ahead[column], n) + ahead_constant
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - bad) / n
        moved = ahead - step * np.bincount(column, error[owner], len(used))
        new = np.sign(moved) * np.maximum(np.abs(moved) - step * settings.penalty, 0)
        new_constant = ahead_constant - constant_step * error.sum()
        new_pace = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = new + (pace - 1) / new_pace * (new - w)
        ahead_constant = new_constant + (pace - 1) / new_pace * (new_constant - constant)
        w, constant, pace = new, new_constant, new_pace
    weights[used], weights[-1] = w, constant
    return weights


def weigh_toxic_words(rows: list[np.ndarray], harmful: np.ndarray, settings: QualitySettings) -> np.ndarray:
    """For each slot the log of how much likelier a toxic document holds it.

    It is 0 for slots that are not telling or occur in fewer than three toxic documents.
    """
    if not len(rows):
        return np.zeros(1 << settings.bits)
    slots, owner = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    seen, share = np.bincount(slots, minlength=1 << settings.bits), np.clip(harmful.mean(), 0.001, 0.999)
    toxic = np.bincount(slots, harmful[owner], 1 << settings.bits)
    telling = (toxic > 2.5) & (toxic - share * seen > settings.toxic_deviations * np.sqrt(seen * share * (1 - share)))
    when_toxic = (toxic + 0.5 * share) / (harmful.sum() + 0.5)
    when_clean = (seen - toxic + 0.5 * (1 - share)) / ((1 - harmful).sum() + 0.5)
    return np.where(telling, np.log(when_toxic / when_clean), 0.0)


def _chances(texts: pa.Array, weights: tuple[np.ndarray, np.ndarray], settings: QualitySettings) -> np.ndarray:
    """Probability of each text being bad."""
    (w, toxic), bits = weights, settings.bits
    out = [np.zeros(0)]
    for _, votes, hashes, bounds in _signals(texts):
        owner, slots = _features(votes, hashes, bounds, bits)
        weighty = (w[slots] != 0) | (toxic[slots] != 0)
        keys = np.unique((owner[weighty] << bits) | slots[weighty])
        margin = np.bincount(keys >> bits, w[keys & ((1 << bits) - 1)], len(votes)) + w[-1]
        evidence = np.bincount(keys >> bits, toxic[keys & ((1 << bits) - 1)], len(votes)) / np.sqrt(np.diff(bounds) + 5)
        margin = np.maximum(margin, 10 * (evidence - settings.toxic_evidence))
        out.append(1 / (1 + np.exp(-np.clip(margin, -30, 30))))
    return np.concatenate(out)


def train_quality_scorer(
    spark: SparkSession, docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> tuple[np.ndarray, np.ndarray]:
    """Weights of both scorers, from the votes on all documents and a sample of their texts.

    ``labels`` has ``doc_id``, ``quality`` (1 good, 0 bad) and ``toxic`` (1 bad);
    either can be null.  Repeated labels of a document count once, the worst.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    given = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic")
    )
    votes = texts.mapInArrow(_voter(), "doc_id long, votes int").join(given, "doc_id", "left")
    votes = stored(spark, votes, "votes")
    patterns = votes.groupBy("votes", "quality", "toxic").agg(F.count("*").alias("n")).toPandas()
    counts = patterns["n"].to_numpy(dtype=float)
    rules = (patterns["votes"].to_numpy(dtype=np.int64)[:, None] >> np.arange(len(RULES))) & 1
    quality = patterns["quality"].rsub(1).fillna(-1).to_numpy(dtype=np.int64)[:, None]
    toxic = patterns["toxic"].fillna(-1).to_numpy(dtype=np.int64)[:, None]
    n_quality = len(QUALITY_RULES)
    low = estimate_bad(np.hstack([rules[:, :n_quality], quality]), counts)
    harmful = estimate_bad(np.hstack([rules[:, n_quality:], toxic]), counts)
    bad = 1 - (1 - low) * (1 - harmful)

    known = ((quality >= 0) | (toxic >= 0)).ravel()
    of_known, of_others = (int(min(1.0, settings.sample_rows / max(1.0, counts[k].sum())) * (1 << 30)) for k in (known, ~known))
    chances = [
        F.struct(F.lit(int(v)).alias("votes"), F.lit(int(q)).alias("low"), F.lit(int(t)).alias("toxic"), F.lit(float(b)).alias("bad"), F.lit(float(h)).alias("harmful"))
        for v, q, t, b, h in zip(patterns["votes"], quality[:, 0], toxic[:, 0], bad, harmful)
    ]
    if not chances:
        return fit_scorer([], np.zeros(0), settings), weigh_toxic_words([], np.zeros(0), settings)
    table = spark.range(1).select(F.inline(F.array(*chances)))
    labelled = F.col("quality").isNotNull() | F.col("toxic").isNotNull()
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.when(labelled, of_known).otherwise(of_others)
    sample = votes.where(drawn).dropDuplicates(["doc_id"]).select(
        "doc_id", "votes", F.coalesce(1 - F.col("quality"), F.lit(-1)).alias("low"), F.coalesce("toxic", F.lit(-1)).alias("toxic"), labelled.alias("labelled")
    )
    sample = sample.join(F.broadcast(table), ["votes", "low", "toxic"]).select("doc_id", "bad", "harmful", "labelled")
    rows = texts.join(sample, "doc_id").select("doc_id", "text", "bad", "harmful", "labelled")
    rows = rows.mapInArrow(_feature_writer(settings.bits), "bad double, harmful double, labelled boolean, slots binary").toArrow()
    slots = [np.frombuffer(x.as_buffer(), dtype=np.int32) for x in rows.column("slots")]
    given = np.flatnonzero(rows.column("labelled").to_numpy())
    harmful = weigh_toxic_words([slots[i] for i in given], rows.column("harmful").to_numpy()[given], settings)
    return fit_scorer(slots, rows.column("bad").to_numpy(), settings), harmful


def judge_quality(
    spark: SparkSession, docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Judges every document: ``doc_id``, ``bad_score`` (probability of being low in
    quality or toxic) and ``kept``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Null and
    empty texts have no features and get the score of the constant alone.
    Repeated rows are judged alike.  Without any given label the rules alone train
    the scorer.
    """
    weights = spark.sparkContext.broadcast(train_quality_scorer(spark, docs, labels, settings))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chance = _chances(batch.column(1), weights.value, settings)
            columns = [batch.column(0), pa.array(chance), pa.array(chance <= settings.reject_above)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "bad_score", "kept"])

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(score, "doc_id long, bad_score double, kept boolean")


def drop_bad_documents(
    spark: SparkSession, docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Keeps the rows that ``judge_quality`` keeps, with all of their columns.

    Null and empty texts stay, and repeated rows stay or go together.
    """
    weights = spark.sparkContext.broadcast(train_quality_scorer(spark, docs, labels, settings))

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_chances(batch.column("text"), weights.value, settings) <= settings.reject_above))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judges the whole ``documents`` table, trained with the ``labels`` table."""
    return judge_quality(spark, read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
