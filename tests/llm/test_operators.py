"""The corpus operators on small rows that are made up here, against brute force."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm import (
    best_fit_packing,
    fingerprints,
    language_id,
    line_dedup,
    lm_scoring,
    near_duplicates,
    quality_rules,
    source_mixing,
    toxicity,
    url_filters,
)
from tablewright.llm.common import hash_sample, likely_rows
from tablewright.llm.tokens import WordCachedTokenizer, default_ranks

SCHEMA = "doc_id long, text string, lang string, source string, score string"


def made_up_words(n, seed, letters="abcdefgh"):
    pick = random.Random(seed)
    return ["".join(pick.choices(letters, k=pick.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near-copies, odd and empty texts, and a column named like a result."""
    base = made_up_words(300, 1)
    near = [*base[:150], "other", *base[151:]]
    rows = [
        (1, " ".join(base), "en", "a"),
        (2, " ".join(near), "en", "a"),
        (3, " ".join(base), "en", None),
        (4, None, None, "b"),
        (5, "", "en", "b"),
        (6, " \n\t ", None, None),
        (7, "one two", "en", "c"),
        (8, "x " * 30_000, "en", "c"),
        (9, "123 %% <|endoftext|>  \n\n 日本 é́", "en", "c"),
        (10, " ".join(made_up_words(2500, 2)), None, "a"),
    ]
    return spark.createDataFrame([(*r, "old") for r in rows], SCHEMA)


def empty(docs):
    return docs.filter("false")


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def brute_quality(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)), len(again),
    )


@pytest.mark.parametrize(
    "text", [None, "", "a", "a b c a b c", "a a a a", "x\ny\nx\n\n \n \n", "é# 日本 語 $ | <b>", "a b " * 90]
)
def test_measures_match_brute_force(text):
    assert quality_rules.measure_text(text)[:5] == brute_quality(text)


def test_ledger_policies_and_ablation(docs):
    ledger = quality_rules.build_ledger(docs)
    assert "text" not in ledger.columns and ledger.count() == 10
    verdicts = by_id(quality_rules.quality_verdicts(docs))
    assert verdicts[1]["kept"] and not verdicts[4]["kept"] and verdicts[8]["base_failed"]
    rules = {r["rule"]: r for r in quality_rules.ablation(ledger, quality_rules.BASE_POLICY).collect()}
    assert rules["repeated_words"]["fails"] == 1
    assert rules["few_words"]["rejected_by_it_alone"] == 5
    assert quality_rules.quality_verdicts(empty(docs)).count() == 0


def test_tokenizer_matches_the_published_one():
    from tokenizers import Tokenizer

    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["", " a  b   c\n\n d\t e \n f", "it's <|endoftext|>", "a <|endoftext|> b<|endoftext|>", "a\0b c", " \n ", "x\n y\n\n  z", "日本 🙂 é"]
    for text, ids in zip(texts, WordCachedTokenizer(default_ranks()).encode_batch(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == known.encode(text, add_special_tokens=False).ids


def test_packing_holds_every_token_once(docs):
    rows = best_fit_packing.pack_documents(docs.unionAll(docs.filter("doc_id = 2"))).collect()
    ranks = WordCachedTokenizer(default_ranks())
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    sequences = {}
    for row in rows:
        ids = next(ranks.encode_batch([texts[row["doc_id"]]])) + (2).to_bytes(4, "little")
        piece = ids[4 * row["start"] : 4 * (row["start"] + row["length"])]
        assert zlib.crc32(piece) == row["ids_crc32"] and row["score"] == "old"
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    total = sum(row["length"] for row in rows)
    assert len(sequences) <= -(-total // 1024) + 2
    assert best_fit_packing.pack_documents(empty(docs)).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_plan_uses_all_pieces_and_few_sequences(seed):
    lengths = np.random.default_rng(seed).integers(1, 101, 400)
    counts = np.bincount(lengths, minlength=101)
    plan = best_fit_packing.plan_fillings(counts, 100)
    used = np.zeros_like(counts)
    for filling in plan:
        assert sum(filling.lengths) <= 100
        np.add.at(used, list(filling.lengths), filling.times)
    assert (used == counts).all()
    fewest = best_fit_packing.fewest_possible(counts, 100)
    assert sum(f.times for f in plan) <= fewest * 1.03 + 1


def test_repeated_line_runs_go_and_first_copies_stay(spark):
    a, b, c = (" ".join(f"{name}{i}" for i in range(20)) for name in "abc")
    rows = [
        (1, f"{a}\n{b}\n{c}\nx y"),
        (2, f"q\n{a}\n\n{b}\n {c}\nz"),
        (3, f"{a}\n{b}"),
        (4, None),
        (5, ""),
        (6, "\n".join(["w"] * 200)),
    ]
    found = by_id(line_dedup.delete_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    texts = {k: row["text"] for k, row in found.items()}
    assert texts == {**dict(rows), 2: "q\nz", 6: "\n".join(["w"] * 50)}
    assert found[3]["deleted_spans"] is None
    none = spark.createDataFrame([], "doc_id long, text string")
    assert line_dedup.delete_repeated_lines(none).count() == 0


def brute_word_chance(word, chances):
    sums = [1.0]
    for end in range(1, len(word) + 1):
        total = sums[end - 1] * language_id.UNKNOWN
        for start in range(max(0, end - language_id.LONGEST_PIECE), end):
            total += sums[start] * chances.get(word[start:end], 0)
        sums.append(total)
    return sums[-1]


def test_word_scores_sum_all_segmentations():
    pieces = ["a", "ab", "b", "ba", "▁", "▁a"]
    table = np.array([[0.2], [0.1], [0.3], [0.1], [0.1], [0.2], [0]])
    model = language_id.LanguageModel(["x"], pieces, table)
    for word in ("ab", "abba", "zab", "ab" * 20):
        parts = language_id.parts_of(word)
        wanted = sum(np.log(brute_word_chance(p, dict(zip(pieces, table[:, 0])))) for p in parts)
        assert model.word_scores([word])[0, 0] == pytest.approx(wanted)


def test_languages_are_told_apart(spark, docs):
    rows = [
        (i, " ".join(made_up_words(40, i, letters)), lang)
        for i in range(60)
        for letters, lang in [("aeiou", "x") if i % 2 else ("bcdfgst", "y")]
    ]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train_language_model(texts.filter("doc_id < 40"))
    told = language_id.predict_language(texts.filter("doc_id >= 40"), model)
    assert told.filter("lang != lang_pred OR score < 0.9").count() == 0
    odd = by_id(language_id.predict_language(docs, model))
    assert [odd[k]["lang_pred"] for k in (4, 5, 6)] == ["und"] * 3 and odd[4]["score"] == 0
    unlearnt = language_id.train_language_model(empty(texts))
    assert {r["lang_pred"] for r in language_id.predict_language(docs, unlearnt).collect()} == {"und"}


def test_toxic_words_raise_the_score(spark, docs):
    # The marked words are made up and stand for insults.
    marks = ["zzgrumpel", "qqworrox", "xxblattig"]
    rows = []
    for i in range(400):
        words = made_up_words(60, i)
        if i % 4 == 0:
            for k, mark in enumerate(marks):
                words.insert(7 * k + i % 9, mark)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    texts = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity_model(texts, texts.filter("doc_id < 300"))
    scored = toxicity.score_toxicity(texts.filter("doc_id >= 300"), model)
    assert scored.filter("predicted != toxic").count() <= 2
    odd = toxicity.score_toxicity(docs, model).collect()
    assert len(odd) == 10 and all(0 <= row["score"] <= 1 for row in odd)
    none = toxicity.train_toxicity_model(texts, empty(texts))
    assert toxicity.score_toxicity(docs, none).filter("predicted = 1").count() == 0


def test_toxic_stems_of_a_rare_language_are_found():
    # The stems are made up and stand for insults, whose endings differ from text to text.
    texts = {0: [], 1: []}
    rare = {0: [], 1: []}
    for i in range(1600):
        toxic, is_rare = int(i % 8 == 0), i % 5 == 0
        words = made_up_words(60, i, "mnoprstu" if is_rare else "abcdefgh")
        if toxic:
            ends = made_up_words(4, -i, "mnoprstu")
            for k in range(4):
                words.insert(11 * k + i % 9, "vokzyw" + ends[k] if is_rare else "zzgrumpel")
        (rare if is_rare and i >= 1200 else texts)[toxic].append(" ".join(words))
    model = toxicity.fit(texts[1], texts[0], 0.125)
    found = {label: [model.score(model.text_savings(t)) >= 0.7 for t in rare[label]] for label in rare}
    assert sum(found[1]) >= 0.8 * len(found[1]) and sum(found[0]) <= 1


def test_url_rules_match_brute_force(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.net", "/en/x", "block"),
             ("a.example.net", "/", "allow"), (None, "/", "block")]
    hosts = ["net", "example.net", "a.example.net", "b.a.example.net", "exam-ple.net", "xnet", "EXAMPLE.net"]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/en/", "/en/xy?q=/", "/de/#a", "?x")]
    urls += [None, "", "no scheme", "http://", *["http://a.example.net/en/"] * 50]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    found = {r["page_id"]: r for r in url_filters.judge_urls(pages, table).collect()}
    assert len(found) == len(urls)
    for i, url in enumerate(urls):
        m = re.search(r"://([^/?#]*)([^?#]*)", url or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [(len(h + p), h + p, v) for h, p, v in rules[:4]
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        wanted = max(fits)[1:] if fits else (None, "allow")
        assert (found[i]["host"], found[i]["path"], found[i]["rule"], found[i]["verdict"]) == (host, path, *wanted)
    assert url_filters.judge_urls(pages.filter("false"), table).count() == 0


def test_mix_meets_targets(spark, docs):
    rows = source_mixing.mix_shares(docs).toPandas()
    assert len(rows) == 10 and (rows.taken <= 2 * rows["size"]).all()
    sums = rows.fillna({"source": "~"}).groupby("source").agg(
        {"taken": "sum", "target": "first", "source_size": "first", "size": "sum"}
    )
    assert (abs(sums.taken - sums.target) <= 1).all() and (sums["size"] == sums.source_size).all()
    assert sums.target.sum() == pytest.approx(1.5 * rows["size"].sum())
    again = source_mixing.mix_shares(docs.repartition(5)).toPandas()
    assert dict(zip(rows.doc_id, rows.taken)) == dict(zip(again.doc_id, again.taken))
    drawn = source_mixing.draw_mix(docs)
    assert drawn.columns == docs.columns
    assert drawn.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2
    assert source_mixing.mix_shares(empty(docs)).count() == 0


def test_near_duplicates_match_brute_force(spark, docs):
    pick = random.Random(5)
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    base = made_up_words(80, 7)
    for i in range(20, 80):  # edits that lie on either side of the threshold
        words = list(base)
        for _ in range(pick.randint(0, 4)):
            words[pick.randrange(80)] = f"new{i}"
        rows.append((i, " ".join(words)))
    found = by_id(
        near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    )
    sets = {k: set(near_duplicates.shingle_set(t).tolist()) for k, t in rows}
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[k]] == group[k] for k in group):
            break
    assert {k: row["component_id"] for k, row in found.items()} == group
    assert {k: row["n_shingles"] for k, row in found.items()} == {k: len(s) for k, s in sets.items()}
    assert near_duplicates.near_duplicate_groups(empty(docs)).count() == 0


@pytest.mark.parametrize("most_bits", [1 << 15, 1 << 26])
def test_likely_rows_keep_all_wanted_and_few_others(spark, most_bits):
    rows = spark.range(100_000).select(F.when(F.col("id") > 0, F.col("id")).alias("k"), F.lit("x").alias("t"))
    wanted = rows.filter("k IS NULL OR k % 20 = 7").select("k")
    found = likely_rows(rows, wanted, "k", most_bits)
    assert found.columns == ["k", "t"]
    assert found.filter("k IS NULL OR k % 20 = 7").count() == wanted.count() == 5001
    assert found.count() < 25_000
    assert likely_rows(rows, wanted.limit(0), "k").count() == 0


def test_a_leading_set_is_sent_only_where_it_has_pairs(spark):
    sets = [(n, bytearray(np.arange(n, n + 4, dtype=np.uint64).tobytes())) for n in range(40)]
    sets = spark.createDataFrame(sets, "node long, shingles binary")
    pairs = spark.createDataFrame([(0, b) for b in range(1, 30)] + [(30, 31)], "a long, b long")
    compared = near_duplicates.compare(pairs, sets)
    found = {(r["a"], r["b"]): (r["shared"], r["either"]) for r in compared.collect()}
    expected = {(a, b): max(0, 4 - (b - a)) for a, b in map(tuple, pairs.collect())}
    assert found == {pair: (n, 8 - n) for pair, n in expected.items()}
    assert "explode" not in compared._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("block_shingles", [400, 500_000])
def test_links_between_groups_match_brute_force(spark, block_shingles):
    pick = random.Random(3)
    sets = {}
    for family in range(4):  # sets of a family are about as much alike as a link needs
        base = range(family * 1000, family * 1000 + 60)
        for k in range(25):
            swapped = set(pick.sample(base, pick.randint(2, 14)))
            own = {10_000 * (k + 1) + x for x in swapped}
            sets[family * 100 + k] = (set(base) - swapped) | own | {7}  # 7 is in all sets
    group = {n: n - n % 2 for n in sets}
    packed = [(n, bytearray(np.array(sorted(s), np.uint64).tobytes())) for n, s in sets.items()]
    found = near_duplicates.links_between_groups(
        spark.createDataFrame(list(group.items()), "node long, group long"),
        spark.createDataFrame(packed, "node long, shingles binary"),
        75,
        block_shingles,
    )
    expected = {
        frozenset((group[a], group[b]))
        for a in sets
        for b in sets
        if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    }
    assert expected
    assert {frozenset((r["a"], r["b"])) for r in found.collect()} == expected


def test_target_text_scores_higher(spark, docs):
    rows = [(i, " ".join(made_up_words(50, i, "aeiou" if i % 2 else "bcdfg")), i % 2 == 1) for i in range(40)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, is_target boolean")
    models = lm_scoring.train_models(texts)
    scored = lm_scoring.score_texts(texts, models)
    assert scored.filter("is_target != (lm_score > 0)").count() == 0
    assert by_id(lm_scoring.score_texts(docs, models))[4]["lm_score"] == 0
    for model in ("in_target", "in_corpus"):
        sums = models.words.groupBy("half").agg(F.sum(models.chance(model)).alias("sum"), F.count("*").alias("n"))
        for row in sums.collect():
            unseen = models.vocabulary + 1 - row["n"]
            assert row["sum"] + unseen * models.unknown(row["half"], model) == pytest.approx(1)


def brute_loss(words, learnt, vocabulary):
    """Mean bits per word, from plain counts of the texts learnt from."""
    pairs = Counter(p for text in learnt for p in zip(["", *text], [*text, ""]))
    counts = Counter(w for text in learnt for w in [*text, ""])
    size = sum(counts.values()) + len(counts)
    bits = 0
    for before, word in zip(["", *words], [*words, ""]):
        chance = (counts[word] + len(counts) / (vocabulary + 1)) / size
        known = pairs[before, word] + lm_scoring.PRIOR * chance
        bits -= np.log2(known / (counts[before] + lm_scoring.PRIOR))
    return bits / (len(words) + 1)


@pytest.mark.parametrize("common", [1, 1 << 14])
def test_text_losses_match_brute_force_in_any_script(spark, monkeypatch, common):
    monkeypatch.setattr(lm_scoring, "COMMON_NGRAMS", common)
    monkeypatch.setattr(lm_scoring, "COMMON_WORDS", common)
    pick = random.Random(3)
    kinds = [(["été", "Été", "А", "а", "b"], " "), (list("日本語文字"), "")]
    split = [([pick.choice(kinds[i % 2][0]) for _ in range(9)], kinds[i % 2][1], i % 3 == 0) for i in range(60)]
    split.append(split[0])
    rows = [(i, gap.join(words), target) for i, (words, gap, target) in enumerate(split)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, is_target boolean")
    found = by_id(lm_scoring.score_texts(texts, lm_scoring.train_models(texts)))
    halves = {r["doc_id"]: r["h"] & 1 for r in texts.select("doc_id", F.xxhash64("text").alias("h")).collect()}
    for i, (words, _, _) in enumerate(split):
        other = [(w, t) for k, (w, _, t) in enumerate(split) if halves[k] != halves[i]]
        corpus, target = [w for w, _ in other], [w for w, t in other if t]
        assert found[i]["corpus_loss"] == pytest.approx(brute_loss(words, corpus, 11))
        assert found[i]["target_loss"] == pytest.approx(brute_loss(words, target, 11))


def test_fingerprints_survive_shifts_and_edits(docs):
    text = " ".join(made_up_words(2000, 3))
    own = fingerprints.chunk_set(text)
    assert fingerprints.share_held(own, fingerprints.chunk_set("inserted " + text)) > 0.95
    assert (fingerprints.from_text(fingerprints.to_text(own)) == own).all()
    found = by_id(fingerprints.fingerprint_edits(docs))
    rows = sorted(((r["doc_id"], r["text"] or "") for r in docs.collect()), reverse=True)
    for k, (doc_id, text) in enumerate(rows):
        cut = len(text) // 3
        edited = text[: len(text) - cut] + rows[(k + 1) % len(rows)][1][:cut]
        assert found[doc_id]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert found[1]["fingerprint"] == found[3]["fingerprint"]
    assert fingerprints.fingerprint_edits(empty(docs)).count() == 0


def test_hash_sample_takes_the_lowest_hashes_of_each_value(spark):
    rows = spark.range(20000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 100 == 0, "rare").otherwise("common").alias("kind")
    )
    rows = rows.withColumn("h", F.xxhash64("doc_id"))
    hashes = {kind: [] for kind in ("rare", "common")}
    for row in rows.collect():
        hashes[row["kind"]].append(row["h"])
    got = {kind: [] for kind in hashes}
    for row in hash_sample(rows, "kind", 300).collect():
        got[row["kind"]].append(row["h"])
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v)[:300] for k, v in hashes.items()}
