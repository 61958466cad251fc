import collections
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skygrid.llm import contamination, language_model, licenses, near_duplicates, packing, quality, token_counts
from skygrid.llm.storage import packed

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall("[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def brute_components(texts, length, percent):
    """Near-duplicate groups by comparing all pairs."""
    sets = {}
    for i, t in texts.items():
        w = words(t)
        sets[i] = {tuple(w[k : k + length]) for k in range(len(w) - length + 1)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.fixture(scope="module")
def edited(spark):
    """Groups of texts with a growing number of changed words, made up for the test."""
    draw = random.Random(1)
    texts = {}
    for group in range(25):
        base = [f"w{draw.randrange(4000)}" for _ in range(120)]
        for copy in range(12):
            text = list(base)
            for _ in range(copy % 7):
                text[draw.randrange(len(text))] = f"n{draw.randrange(10**6)}"
            texts[len(texts)] = " ".join(text)
    return texts


@pytest.mark.parametrize("block", [512, 5])
def test_near_duplicates_equal_all_pairs(spark, edited, block):
    docs = spark.createDataFrame(list(edited.items()), "doc_id long, text string")
    found = near_duplicates.near_duplicates(spark, docs, near_duplicates.NearDuplicateSettings(shingle_words=4, block=block))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == brute_components(edited, 4, 80)


def test_near_duplicates_of_a_table_loaded_twice(spark):
    """Texts with two copies each, made up for the test, that are close to the text but not to each other."""
    draw = random.Random(4)
    texts = {}
    for _ in range(250):
        base = [f"w{draw.randrange(4000)}" for _ in range(120)]
        for edited in (0, 30, 80):
            new = [f"n{draw.randrange(10**6)}" for _ in range(9)]
            texts[len(texts)] = " ".join(base[:edited] + new + base[edited + 9 :] if edited else base)
    docs = spark.createDataFrame([*texts.items()] * 2, "doc_id long, text string")
    found = near_duplicates.near_duplicates(spark, docs, near_duplicates.NearDuplicateSettings(shingle_words=4)).collect()
    assert len(found) == 2 * len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_components(texts, 4, 80)


def test_near_duplicates_of_odd_rows(spark, texts):
    rows = near_duplicates.near_duplicates(spark, texts).collect()
    assert len(rows) == texts.count()
    found = {r.doc_id: r for r in rows}
    assert found[2].component_id == 1 and found[7].component_id == 6 and found[9].component_id == 8
    assert found[None].component_id is None and found[None].kept
    assert all(found[i].n_shingles == 0 and found[i].kept for i in (3, 4, 5))
    left = near_duplicates.drop_near_duplicates(spark, texts)
    assert left.columns == texts.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 1, 3, 4, 5, 6, 8, 10]


def test_word_search_of_licenses(spark, texts):
    made = [(1, "All rights RESERVED. cc, by"), (2, "x\nReleased under the MIT License.\ny"), (3, None), (4, "all rights are reserved")]
    rows = {r.doc_id: r for r in licenses.scan_licenses(spark, spark.createDataFrame(made, "doc_id long, text string")).collect()}
    assert (rows[1].n_words, rows[1].n_base, rows[1].first_word, rows[1].last_word, rows[1].base_labels) == (5, 2, 0, 3, "cc-by,reserved")
    assert (rows[2].labels, rows[2].base_labels, rows[2].score) == ("mit", "", 1.0)
    assert (rows[3].n_words, rows[3].first_word, rows[3].labels, rows[3].score) == (0, None, "", 0.0)
    assert (rows[4].base_labels, rows[4].labels) == ("", "reserved")
    assert licenses.scan_licenses(spark, texts).count() == texts.count()


def test_licenses_of_wrapped_notices(spark):
    bsd = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:"""
    mpl = """ * This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this file"""
    filler = "\n".join(f"word{i} and more" for i in range(40))
    apart = "Released\n" + filler + "\nunder the MIT\n" + filler + "\nLicense"
    made = [(1, bsd), (2, mpl), (3, f"{filler}\n{bsd}\n{filler}\n{mpl}"), (4, apart), (5, "Released\nunder\nthe\nMIT\nLicense")]
    rows = licenses.scan_licenses(spark, spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.labels, r.score) for r in rows} == {
        1: ("bsd", 1.0), 2: ("mpl", 1.0), 3: ("bsd,mpl", 1.0), 4: ("", 0.0), 5: ("mit", 1.0)
    }


def test_contamination_finds_edited_items(spark, texts):
    draw = random.Random(2)
    vocabulary = [f"v{i}" for i in range(3000)]
    items = [(i, " ".join(draw.choices(vocabulary, k=draw.randrange(12, 60)))) for i in range(60)] + [(90, None), (91, "too short")]
    docs, planted = [], set()
    for d in range(300):
        i, item = draw.choice(items[:60])
        item = item.split()
        for _ in range(int(0.15 * len(item))):
            item[draw.randrange(len(item))] = draw.choice(vocabulary)
        around = draw.choices(vocabulary, k=80)
        docs.append((d, " ".join(around[:40] + (item if d % 2 else []) + around[40:])))
        if d % 2:
            planted.add((d, i))
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contamination.find_contamination(spark, docs, items).collect()}
    assert found <= planted and len(found) >= 0.98 * len(planted)
    in_blocks = contamination.find_contamination(spark, docs, items, contamination.ContaminationSettings(block_items=20))
    assert {(r.doc_id, r.item_id) for r in in_blocks.collect()} == found
    assert contamination.drop_contaminated(spark, docs, items).count() == 300 - len({d for d, _ in found})
    assert contamination.find_contamination(spark, texts, items).count() == 0
    assert contamination.find_contamination(spark, texts, items.limit(0)).count() == 0


def test_contamination_at_the_limit_of_edits():
    draw = random.Random(1)
    items = [[f"v{draw.randrange(3000)}" for _ in range(draw.randrange(12, 60))] for _ in range(1500)]
    docs = []
    for item in items:
        copy = list(item)
        for k in draw.sample(range(len(copy)), int(0.2 * len(copy))):
            copy[k] = f"n{draw.randrange(10**6)}"
        docs.append(" ".join([*draw.choices(items[0], k=5), *copy, *draw.choices(items[1], k=5)]))
    texts = pa.array([" ".join(item) for item in items])
    index = contamination.ItemIndex(list(range(len(items))), texts, contamination.ContaminationSettings())
    found = {hit[:2] for hit in contamination._hits(pa.array(docs), index)}
    assert sum((i, i) in found for i in range(len(items))) >= 0.99 * len(items)


def test_contamination_by_short_and_unspaced_items():
    items = ["哪一条河流是亚洲最长的河流", "แม่น้ำสายใดยาวที่สุด", "Name it twice", "yes no", "東京タワーの高さ", None, ""]
    docs = ["abc哪一条河流是亚洲最长的河流？长江。", "x แม่น้ำสายใดยาวที่สุดในโลก", "then name IT twice, name it twice", "yes, or no", "no yes", "yes",
            "no", "哪一条河流是非洲最长的河流", "東京タワーの高さは", None, "name it"]
    index = contamination.ItemIndex(list(range(len(items))), pa.array(items), contamination.ContaminationSettings())
    found = sorted((d, index.ids[i], first, edits) for d, i, first, edits in contamination._hits(pa.array(docs), index))
    assert found == [(0, 0, 1, 0), (1, 1, 1, 0), (2, 2, 1, 0), (2, 2, 4, 0), (7, 0, 0, 1), (8, 4, 0, 0)]


def test_quality_on_labels_kept_out_of_training(spark, data_dir, texts):
    folder = os.path.join(data_dir, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    judged = quality.judge_quality(spark, docs, labels.where("doc_id % 4 > 0")).join(labels.where("doc_id % 4 = 0"), "doc_id")
    counts = {(r.quality, r.toxic, r.kept): r["count"] for r in judged.groupBy("quality", "toxic", "kept").count().collect()}
    clean = counts[1, 0, True], counts.get((1, 0, False), 0)
    junk = counts[0, 0, False], counts.get((0, 0, True), 0)
    assert clean[0] >= 0.99 * sum(clean) and junk[0] >= 0.95 * sum(junk)
    toxic = judged.where("toxic = 1").join(docs.select("doc_id", "lang"), "doc_id").groupBy("lang")
    found = {r.lang: r.found for r in toxic.agg(F.avg((~F.col("kept")).cast("int")).alias("found")).collect()}
    assert len(found) == 4 and min(found.values()) >= 0.8, found
    assert quality.judge_quality(spark, texts, labels.limit(0)).where("kept").count() == texts.count()
    assert quality.drop_bad_documents(spark, texts, labels.limit(0)).columns == texts.columns


def test_quality_learns_from_documents_without_a_label(spark, data_dir):
    """About 90 given labels: what the rules say of all other documents makes up for the rest."""
    folder = os.path.join(data_dir, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    few, apart = labels.where("doc_id % 100 in (2, 48)"), labels.where("doc_id % 4 = 1")
    found = {}
    for name, training in (("all", docs), ("labelled", docs.join(few, "doc_id", "left_semi"))):
        weights = quality.train_quality_scorer(spark, training, few)
        rows = docs.join(apart, "doc_id").select("lang", "text", "quality", "toxic").where("lang is not null").toPandas()
        rows["rejected"] = quality._chances(pa.array(rows["text"], pa.string()), weights, quality.QualitySettings()) > 0.5
        assert rows[(rows.quality == 1) & (rows.toxic == 0)].rejected.mean() <= 0.01
        found[name] = rows[rows.quality == 0].groupby("lang").rejected.mean()
    assert len(found["all"]) == 4 and found["all"].min() >= 0.9 and (found["all"] > found["labelled"]).all(), found


def test_packing_keeps_every_token(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(spark, texts, path, capacity=64, keep_ids=True).collect()
    whole = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: r.start):
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, dtype="<u4")) and r.length == len(r.ids) <= 64
        whole[r.doc_id] += r.ids
    for r in texts.where("doc_id is not null and doc_id <> 2").collect():
        assert whole[r.doc_id] == tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1]
    places = collections.defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for pieces in places.values():
        ends = np.cumsum([0] + [n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= 64
    assert len(places) <= 1.02 * sum(r.length for r in rows) / 64 + 1


def test_token_counts_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer, models, pre_tokenizers

    # made-up scores with many ties
    vocabulary = [("▁", -3.0), *((c, -3.0) for c in "abc"), ("ab", -4.0), ("bc", -4.0), ("▁a", -4.0), ("abc", -6.0), ("ca", -5.5)]
    unigram = models.Unigram([("<unk>", 0.0), *((f"<0x{i:02X}>", -9.0) for i in range(256)), *vocabulary], 0, True)
    whole = Tokenizer(unigram)
    whole.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace(prepend_scheme="always")])
    counter = token_counts.PieceCounter([*vocabulary, ("<0x00>", -9.0)])
    draw = random.Random(3)
    texts = ["".join(draw.choices("abcabcabcé ", k=draw.randrange(40))) for _ in range(500)]
    for text in texts:
        assert sum(counter.count("▁" + w) for w in text.split()) == len(whole.encode(text, add_special_tokens=False).ids), text
    docs = spark.createDataFrame(list(enumerate([*texts[:50], None])), "doc_id long, text string")
    rows = {r.doc_id: r for r in token_counts.count_tokens(spark, docs, vocabulary).collect()}
    assert rows[50].n_tokens == 0 and all(rows[i].n_words == len(texts[i].split()) for i in range(50))


def test_language_model_counts_and_gain(spark, data_dir, texts):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    rows = language_model.score_documents(spark, docs).collect()
    tokens = {r.doc_id: [*words(r.text), None] for r in docs.collect()}
    held_out = {i for i in tokens if zlib.crc32(str(i).encode()) % 10 == 0}
    counts = collections.Counter(t for i, ts in tokens.items() if i not in held_out for t in ts)
    total = sum(counts.values())
    for r in rows:
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens[r.doc_id])
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id in held_out, len(tokens[r.doc_id]), total)
        assert r.n_known == sum(counts[t] > 0 for t in tokens[r.doc_id]) and math.isclose(r.base_score, base, rel_tol=1e-9)
        assert r.score <= 0
    kept_out = [r for r in rows if r.held_out]
    assert sum(r.score for r in kept_out) > sum(r.base_score for r in kept_out)
    small = language_model.LanguageModelSettings(range_tokens=50_000, block_tokens=20_000, filter_bytes=20_000)
    in_parts = {r.doc_id: r.base_score for r in language_model.score_documents(spark, docs, small).collect()}
    assert all(math.isclose(in_parts[r.doc_id], r.base_score, rel_tol=1e-9) for r in rows)
    assert language_model.score_documents(spark, texts).count() == texts.count()
    assert language_model.score_documents(spark, texts.limit(0)).count() == 0


def test_language_model_knows_pairs_seen_once(spark):
    draw = random.Random(5)
    texts = {i: " ".join(f"w{draw.randrange(300)}" for _ in range(60)) for i in range(400)}
    rows = language_model.score_documents(spark, spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    training = [[*words(texts[r.doc_id]), None] for r in rows if not r.held_out]
    counts = collections.Counter(t for ts in training for t in ts)
    pairs = collections.Counter(p for ts in training for p in zip([None, *ts], ts))
    total, prior = sum(counts.values()), language_model.LanguageModelSettings().prior
    scores = []
    for r in rows:
        ts, score = [*words(texts[r.doc_id]), None], 0.0
        for before, t in zip([None, *ts], ts):
            seen = 2 ** int(math.log2(pairs[before, t])) if pairs[before, t] else 0
            score += math.log10((seen + prior * (counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) / (counts[before] + prior))
        scores.append(score)
        # the filter may take a pair for a more frequent one, never for a rarer one
        assert r.score >= score - 1e-6
    assert math.isclose(sum(r.score for r in rows), sum(scores), rel_tol=1e-3)


def test_language_model_sends_a_pair_once_per_block():
    tokens = np.append(np.ones(5000, dtype=np.uint32), np.uint32(0))
    block = {"block": 1, "held_out": [False], "lengths": [len(tokens)], "tokens": packed(tokens),
             "words": packed(np.array([language_model.END, 1 << 60], dtype=np.uint64))}
    sent = list(language_model._pair_sender(0)([pa.RecordBatch.from_pylist([block])] * 3))
    assert [len(language_model._low_bits(x)) for batch in sent for x in batch.column("pairs").to_pylist()] == [3] * 3
    s = language_model.LanguageModelSettings()
    built = [r for batch in language_model._filter_builder(s)(sent) for r in batch.to_pylist()][-1]
    pairs = (language_model._pairs(block)[2][[0, 1, -1]] >> np.uint64(32)).astype(np.uint32)
    levels = language_model._levels(pairs, built["size"], np.frombuffer(built["bits"], dtype=np.uint8), s.probes)
    assert (2 ** (levels.astype(int) - 1)).tolist() == [2, 8192, 2]


@pytest.mark.parametrize("job", [near_duplicates.near_duplicates, licenses.scan_licenses])
def test_empty_table(spark, texts, job):
    assert job(spark, texts.where(F.lit(False))).count() == 0


@pytest.mark.parametrize("text,labels", [
    ("Released under the Apache License", ""), ("This file is released under the same license as Perl", ""),
    ("Licensed under CC BY 4.0", "cc-by"), ("Licensed under the BSD License, Version 2.0", "bsd"),
    ("Licensed under the Apache License,\nVersion 2.0", "apache"), ("x. Released under the MIT License!", "mit"),
])
def test_licenses_are_those_that_are_named(spark, text, labels):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert licenses.scan_licenses(spark, docs).first().labels == labels


def test_license_matches_equal_all_blocks(spark):
    """Random mixtures of notice words over lines, made up for the test, against every line and stretch."""
    draw, share = random.Random(9), 0.8
    notices = [("a", "the quick brown fox jumps over it", "fox"), ("b", "the lazy dog sleeps", "lazy dog")]
    vocabulary = " ".join(n for _, n, _ in notices).split() + ["x", "y"]
    texts = {k: "".join(draw.choice(vocabulary) + draw.choice([" ", " ", " ", "\n"]) for _ in range(draw.randrange(4, 40))) for k in range(300)}
    wanted = {}
    for k, text in texts.items():
        found = set()
        for label, notice, naming in notices:
            words, every = set(notice.split()), text.split()
            span = math.ceil(len(notice.split()) / share)
            blocks = [line.split() for line in text.split("\n")] + [every[i : i + span] for i in range(len(every))]
            if any(set(naming.split()) <= set(b) and len(words & set(b)) >= math.ceil(share * len(words)) for b in blocks):
                found.add(label)
        wanted[k] = ",".join(sorted(found))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in licenses.scan_licenses(spark, docs, {"never here": "z"}, notices, share).collect()}
    assert found == wanted and len(set(wanted.values())) == 4


def test_texts_that_share_an_id_are_kept(spark):
    """Made-up documents: 1 has two texts, of which one nearly repeats that of 0."""
    base = " ".join(f"w{i}" for i in range(60))
    rows = [(0, base), (1, base + " end"), (1, "something else that is said nowhere here"), (2, base), (3, "alone here"), (3, "alone here")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, a int")
    kept = near_duplicates.drop_near_duplicates(spark, docs).collect()
    assert sorted(len(r.text) for r in kept)[:2] == [10, 40] and len(kept) == 3
