import collections
import random
import re

import pytest

from skygrid.llm.phrases import PhraseSettings, mine_phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute(rows, top):
    """The same result by counting every phrase in plain Python."""
    counts, sizes = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < 10:
                continue
            if len(phrase) == 2 and any(len(p) == 3 and phrase in (p[:2], p[1:]) and b >= 10 and 100 * b >= 50 * a for p, b in f.items()):
                continue
            cuts = [(10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min(cuts)
            found.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, k, p.decode(), -a, left, right, sizes[lang], -score) for k, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Odd texts, made up for the test: nulls, repeated rows, ties, one word over and over."""
    draw = random.Random(7)
    rows = []
    for _ in range(500):
        words = [draw.choice(["the", "The", "of", "New\tYork", "new york", "été", "a.b", "salt and pepper,", "x!", "\n", "rare%d" % draw.randrange(500)]) for _ in range(draw.randrange(25))]
        rows.append((draw.choice(["en", "en", "fr", None]), " ".join(words)))
    return rows + [("en", "buy now " * 3000), ("en", None), ("fr", ""), ("de", "lonely words"), rows[0], rows[0], rows[1]]


@pytest.mark.parametrize("settings", [{}, {"top": 7, "block_tokens": 300, "part_tokens": 150}])
def test_equals_counts_in_plain_python(spark, rows, settings):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, phrase string")
    found = mine_phrases(spark, docs, PhraseSettings(**settings)).collect()
    assert sorted(tuple(r) for r in found) == brute(rows, settings.get("top", 2000))


def test_empty_table(spark):
    assert mine_phrases(spark, spark.createDataFrame([], "lang string, text string")).count() == 0
