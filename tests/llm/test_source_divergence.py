import collections
import random
import re

import numpy as np
import pytest

from skygrid.llm.source_divergence import DivergenceSettings, PerfectHash, shares, source_divergence

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute(rows, least, top):
    """The same result with Python's whole numbers, one document after another."""
    rows = [tuple(x or "" for x in r) for r in rows]
    terms = [re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text.translate(LOWER)) for _, _, text in rows]
    out = set()
    for lang in {r[0] for r in rows}:
        mine = [(r[1], t) for r, t in zip(rows, terms) if r[0] == lang]
        documents = collections.Counter(w for _, t in mine for w in set(t))
        kept = {w for w, n in documents.items() if n >= least}
        counts = {source: collections.Counter() for source, _ in mine}
        for source, t in mine:
            counts[source].update(w for w in t if w in kept)
        whole = sum(counts.values(), collections.Counter())

        def share(count, w):
            return 1 + 10**9 * (count[w] + 5) // (sum(count.values()) + 5 * len(kept))

        for source, count in counts.items():
            pairs = [(-sum(abs(share(count, w) - share(counts[o], w)) for w in kept), o.encode()) for o in counts if o != source]
            more = [(share(whole, w) - share(count, w), w.encode()) for w in count if share(count, w) > share(whole, w)]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(more)[:top])):
                out |= {(lang, source, part, item.decode(), -value, k) for k, (value, item) in enumerate(items, 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    """Odd documents, made up for the test: nulls, empty and repeated texts, ties and rare languages."""
    draw = random.Random(3)
    rows = []
    for k in range(400):
        lang, source = draw.choice(["en", "en", "de", None]), draw.choice(["a", "b", "B", "é", None])
        words = [draw.choice(["The", "the", "été", "x1y", "don't", f"w{draw.choice('abcdefgh')}", f"{source}Word"]) for _ in range(draw.randrange(30))]
        rows.append((lang, source, " ".join(words)))
    return rows + [("en", "a", None), ("en", "empty", ""), ("xx", "a", "rare"), ("xx", "b", "rare"), ("yy", "a", "1 2 3"), rows[0], rows[0]]


@pytest.mark.parametrize("limits", [{}, {"shard_words": 4, "broadcast_bytes": 200, "count_bytes": 100}])
def test_equals_counts_in_plain_python(spark, rows, limits):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, source string, text string, item string, value long")
    found = source_divergence(spark, docs, DivergenceSettings(top_words=5, **limits)).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == brute(rows, 30, 5)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert source_divergence(spark, docs).count() == 0


def test_perfect_hash_numbers_all_keys():
    hashes = np.random.default_rng(1).integers(0, 1 << 63, 10_000, dtype=np.uint64)
    assert sorted(PerfectHash.of(hashes).slots(hashes)) == list(range(10_000))
    with pytest.raises(ValueError):
        PerfectHash.of(np.array([7, 7], dtype=np.uint64))


def test_shares_of_large_counts_are_exact():
    count, total = 10**15 + 12345, 7 * 10**16 + 1
    assert shares(np.array([count]), total, 3, 5, 10**9)[0] == 1 + 10**9 * (count + 5) // (total + 15)
