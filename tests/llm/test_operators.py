"""Corpus operators against brute force on small tables; all texts, labels and
credentials in them are made up for the tests."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import (ann_tree, jobs, license_scan, line_dedup, line_quality, main_text, near_duplicates, packing,
                         piece_coding, secret_scan, toxicity)
from tessera.llm import words as W

DOCS = "doc_id long, text string, source string, n_lines long, kept string"
ODD = [(None, "no id here at all", "s1", 1, "x"), (900, None, "s1", 1, "x"), (901, "", None, 1, "x"),
       (902, " \n\t\n ", "s1", 1, "x"), (903, "same row", "s2", 1, "x"), (903, "same row", "s2", 1, "x"),
       (904, "héé 漢字 ▁ <|endoftext|> \x00", "s3", 1, "x"), (905, "long " * 60000, "s3", 1, "x")]


def frame(spark, texts, sources=None):
    rows = [(k, t, f"s{k % 3}" if sources is None else sources[k], 1, "x") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def made_up_words(seed, count):
    draw = random.Random(seed)
    return [f"w{draw.randrange(10 ** 6)}" for _ in range(count)]


# ---- near duplicates

def test_near_duplicates_match_all_pairs(spark):
    draw = random.Random(5)
    texts = []
    passage = made_up_words("passage", 60)
    for group in range(6):  # copies around the threshold, in one large and some small groups
        base = made_up_words(group, 120)
        for _ in range(60 if group == 0 else 5):
            copy = list(base)
            for _ in range(draw.randrange(6)):
                copy[draw.randrange(len(copy))] = f"x{draw.randrange(10 ** 6)}"
            texts.append(" ".join(copy))
    texts += [" ".join(passage + made_up_words(f"own{k}", draw.choice((10, 20, 40)))) for k in range(60)]
    texts += ["one two", "One  TWO", "", "alone"]
    draw.shuffle(texts)
    sets = []
    for text in texts:
        words = text.lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(frame(spark, texts)).collect()}
    assert [got[k].component_id for k in range(len(texts))] == group
    assert [got[k].n_shingles for k in range(len(texts))] == [len(s) for s in sets]
    assert all(got[k].kept == (group[k] == k) for k in got)


def test_superminhash_estimates_similarity():
    hashes = W.mix(np.arange(3000, dtype=np.uint64))
    rows = np.repeat([0, 1], [2000, 2000])
    signature = near_duplicates.superminhash(rows, np.concatenate((hashes[:2000], hashes[400:2400])), 2, 1024)
    assert (signature[0] == signature[1]).mean() == pytest.approx(1600 / 2400, abs=0.05)


def test_near_duplicates_of_odd_rows(odd, empty):
    got = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(odd).collect()}
    assert {(None, 1, None, True), (900, 0, 900, True), (902, 0, 902, True), (903, 1, 903, True)} <= got
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


# ---- line dedup

def test_widespread_lines_keep_their_first_place(spark):
    texts = [f"own line {k}\nshared everywhere\nshared by some" if k < 9 else f"own {k}\nshared everywhere" for k in range(12)]
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(
        frame(spark, texts, [f"s{k}" for k in range(12)]), min_sites=10).collect()}
    assert got[0].text == texts[0] and got[0].n_removed == 0
    assert all(got[k].text == texts[k].replace("\nshared everywhere", "") for k in range(1, 12))


def test_long_lines_need_fewer_sites(spark):
    passage, short = (" ".join(made_up_words("shared", n)) for n in (50, 49))
    texts = [f"own {k}\n{passage}\n{short}" for k in range(10)]
    pair = " ".join(made_up_words("pair", 80))
    texts += [f"{pair}\nown {k}" for k in range(10, 14)]
    sites = [f"s{k % 6}" for k in range(10)] + ["s0", "s1", "s0", "s1"]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(frame(spark, texts, sites)).collect()}
    assert got[0] == texts[0] and all(got[k] == f"own {k}\n{short}" for k in range(1, 10))
    assert all(got[k] == texts[k] for k in range(10, 14))


def test_line_dedup_of_odd_rows(odd, empty):
    got = line_dedup.drop_repeated_lines(odd, min_sites=2)
    key = lambda r: (r[0] is None, r[0], r[1] or "")
    assert sorted(((r.doc_id, r.text) for r in got.collect()), key=key) == sorted(((r[0], r[1]) for r in ODD), key=key)
    assert "kept" in got.columns and line_dedup.drop_repeated_lines(empty).count() == 0


# ---- secrets

def test_secret_spans_equal_plain_matches_and_old_contents_are_not_read_again(spark, odd, empty):
    texts = ['api_key = "abcdefghijkl1234" then deadbeefdeadbeef', "token=password: abcdefghijklmnop", "é AKIA" + "A1" * 8,
             "ghp_" + "a1B2" * 9, "clean words only", "PASSWORD:short"]
    docs = frame(spark, texts)
    ledger = secret_scan.scan_new_contents(docs).cache()
    got = {r.doc_id: r for r in secret_scan.find_secrets(docs, ledger).withColumns({
        "list": secret_scan.span_list(F.col("secret_spans")),
        "masked": secret_scan.mask_spans(F.col("text"), F.col("secret_spans"))}).collect()}
    assign = re.search(r'api_key = "[a-z0-9]+', texts[0])
    assert got[0].list == f"assign:0:{assign.end()},hex:{texts[0].index('dead')}:{len(texts[0])}"
    assert [got[k].list for k in (1, 2, 4, 5)] == ["", f"access:2:{len(texts[2])}", "", ""]
    assert got[3].masked == "[secret]" and got[0].masked == '[secret]" then [secret]' and got[4].masked == texts[4]
    assert secret_scan.scan_new_contents(docs, ledger).count() == 0
    changed = secret_scan.RULES[:2] + (secret_scan.RULES[2]._replace(version=2, pattern="[0-9a-f]{99,}"),) + secret_scan.RULES[3:]
    again = secret_scan.find_secrets(docs, secret_scan.scan_new_contents(docs, ledger, changed))
    assert again.where("doc_id = 0").select(secret_scan.span_list(F.col("secret_spans"))).first()[0] == f"assign:0:{assign.end()}"
    assert secret_scan.find_secrets(odd, secret_scan.scan_new_contents(odd)).count() == len(ODD)
    assert secret_scan.scan_new_contents(empty).count() == 0


def test_an_earlier_ledger_is_carried_on(spark, tmp_path):
    key = "-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00\n\nMIIabc\n-----END RSA PRIVATE KEY-----"
    old = frame(spark, ["x " + "deadbeef" * 3, "plain words"])
    both = frame(spark, ["x " + "deadbeef" * 3, "plain words", key]).withColumn("content", F.lit("own"))
    jobs.secret_ledger(spark, old, path=str(tmp_path / "one"))
    ledger = jobs.secret_ledger(spark, both, str(tmp_path / "one"), str(tmp_path / "two"))
    assert spark.read.parquet(str(tmp_path / "two-new")).count() == 1 and ledger.count() == 3
    got = {r.doc_id: r for r in secret_scan.find_secrets(both, ledger).collect()}
    assert [s.kind for s in got[2].secret_spans] == ["private_key"] and got[2].content == "own"
    assert [s.kind for s in got[0].secret_spans] == ["hex"] and not got[1].secret_spans


# ---- packing

@pytest.mark.parametrize("size", [16, 300])
def test_packing_is_gapless_and_gives_every_text_back(spark, odd, size):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = pytest.importorskip("tokenizers").Tokenizer.from_file(path)
    docs = frame(spark, [" ".join(made_up_words(k, k % 40)) for k in range(80)])
    rows = packing.pack_documents(docs, path, max_tokens=size).collect()
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= size and sum(ends.values()) > 0.8 * size * len(ends)
    for doc in docs.collect():
        ids = [*tokenizer.encode(doc.text, add_special_tokens=False).ids, 2]
        parts = sorted((r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == doc.doc_id)
        assert [p[:2] for p in parts] == [(s, min(size, len(ids) - s)) for s in range(0, len(ids), size)]
        assert all(packing.zlib.crc32(np.array(ids[s:s + n], "<u4").tobytes()) == c for s, n, c in parts)
    assert {r.doc_id for r in packing.pack_documents(odd, path).collect()} == {r[0] for r in ODD}


def test_lengths_go_where_most_room_is_left():
    assert sorted(packing.plan_patterns({10: 1, 8: 1, 6: 1}, 16)) == [((8, 6), 1), ((10,), 1)]
    draw = random.Random(2)
    histogram = {n: draw.randrange(1, 9) for n in draw.sample(range(1, 65), 40)}
    bins = []  # each length placed on its own
    for length in sorted((n for n, count in histogram.items() for _ in range(count)), reverse=True):
        widest = min(bins, key=sum, default=[64])
        if sum(widest) + length > 64:
            bins.append(widest := [])
        widest.append(length)
    planned = packing.plan_patterns(histogram, 64)
    assert sorted(64 - sum(p) for p, count in planned for _ in range(count)) == sorted(64 - sum(b) for b in bins)
    placed = {n: sum(p.count(n) * count for p, count in planned) for n in histogram}
    assert placed == histogram


# ---- texts, labels and models

def test_pieces_restore_every_text_and_score_best(odd, empty):
    names = ["<unk>", *(f"<0x{b:02X}>" for b in range(256)), "▁", "a", "b", "ab", "▁a", "ba", "▁ab", "bab"]
    draw = random.Random(3)
    scores = [0.0] * 257 + [-draw.uniform(1, 9) for _ in names[257:]]
    vocabulary = piece_coding.Vocabulary.from_pieces(names, scores, {0})
    coder = piece_coding.PieceCoder(vocabulary)

    def best(text):
        return max((scores[k] + (best(text[len(names[k]):]) if text != names[k] else 0)
                    for k in range(257, len(names)) if text.startswith(names[k])), default=-1e9)

    for text in ("abba", "bab ab", "a  ba", "babab"):
        found = coder.encode(text)
        assert sum(scores[k] for k in found) == pytest.approx(best("▁" + text.replace(" ", "▁")))
    got = piece_coding.encode_pieces(odd, vocabulary).collect()
    assert len(got) == len(ODD) and all(r.restored for r in got)
    assert piece_coding.encode_pieces(empty, vocabulary).count() == 0


def spellings(pattern):
    """Texts that a license's name pattern matches: every choice of its groups once."""
    pattern = re.sub(r"\(\?=.*\)$", " 2 0", pattern).replace("[sc]", "s").replace("[abc]", "a").replace(r"\w+", "x")
    pattern = re.sub(r"(?<=\w| )\?", "", pattern)
    todo, done = [f"(?:{pattern})"], set()
    while todo:
        text = todo.pop()
        group = re.search(r"\(\?:([^()]*)\)(\??)", text)
        if group is None:
            done.add(text)
            continue
        todo += [text[:group.start()] + choice + text[group.end():] for choice in group[1].split("|") + [""] * bool(group[2])]
    return sorted(done)


def test_license_phrases_and_suppression(spark, odd, empty):
    got = {r.doc_id: r for r in license_scan.scan_licenses(frame(spark, [
        "Licensed under the Apache License, Version 2.0.", "x CC-BY, cc by!", "The MIT license", "nothing to see"])).collect()}
    assert (got[0].n_base, got[0].first_word, got[0].base_labels, got[0].labels) == (1, 3, "apache", "apache,apache-2.0")
    assert [d.label for d in got[0].detections] == ["apache-2.0"]
    assert (got[1].n_words, got[1].n_base, got[1].first_word, got[1].last_word) == (5, 2, 1, 3)
    assert got[2].labels == "mit" and (got[3].n_base, got[3].first_word, got[3].labels, got[3].score) == (0, None, "", 0.0)
    assert license_scan.scan_licenses(odd).count() == len(ODD) and license_scan.scan_licenses(empty).count() == 0


def test_main_text_of_a_page(spark):
    page = ("<html><body><div class='cookie-notice'>We use cookies</div><nav><a href=/>Home</a></nav><article><h1>Big &amp; small</h1>"
            "<p>First  <b>bold</b>\n text.<p>Second<br>line.<script>var p='</p>'</script><div class=comments>Nice!</div></article>"
            "<aside>More</aside><footer>Contact</footer>")
    assert main_text.main_text(page) == "Big & small\nFirst bold text.\nSecond line."
    assert [main_text.main_text(t) for t in (None, "", "<p", "plain", "<nav>x</nav>")] == ["", "", "<p", "plain", ""]
    pages = spark.createDataFrame([(1, None, None), (1, "u", page)], "page_id long, url string, html string")
    assert main_text.extract_main_text(pages).count() == 2


LICENSE_TEXTS = {
    "GNU Library General Public License": "lgpl",
    "GNU Lesser GPL, version 2.1": "lgpl-2.1",
    "Creative Commons BY-NC-SA 4.0": "cc-by-nc-sa-4.0",
    "SPDX-License-Identifier: MIT": "mit",
    "SPDX-License-Identifier: Apache-2.0": "apache-2.0",
    "SPDX-License-Identifier: (MIT OR Apache-2.0) AND BSD-3-Clause": "apache-2.0,bsd-3-clause,mit",
    "SPDX-License-Identifier: GPL-2.0-only OR GPL-3.0-or-later": "gpl-2.0,gpl-3.0",
    "SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception-2.0": "gpl-2.0",
    "Apache-2.0": "apache-2.0",
    "It is licensed under MIT": "mit",
    "GPLv3": "gpl-3",
    "under the LGPL": "lgpl",
    "MPL 2.0": "mpl-2.0",
    "the AGPL": "agpl",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that": "bsd",
    "Eclipse Public License2": "epl-2",
    "They moved from Harvard and MIT to a python farm": "",
}


def test_licenses_by_short_name_identifier_and_wording(spark):
    got = {r.doc_id: r.labels for r in license_scan.scan_licenses(frame(spark, list(LICENSE_TEXTS))).collect()}
    assert dict(zip(LICENSE_TEXTS, (got[k] for k in range(len(got))), strict=True)) == LICENSE_TEXTS


def test_base_phrases_equal_a_plain_count(spark):
    draw = random.Random(4)
    parts = ["gnu", "general", "public", "license", "Apache", "License", "cc", "by", "MIT", "x"]
    texts = ["".join(draw.choice(parts) + draw.choice((" ", " ", "-", "\n", "\u00a0", "\u2003", "\x1f")) for _ in range(60))
             for _ in range(60)] + ["see the\u00a0MIT License", "cc by cc by"]
    rows = {r.doc_id: r for r in license_scan.scan_licenses(frame(spark, texts)).collect()}
    for k, text in enumerate(texts):
        said = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        places = [(at, label) for phrase, label in license_scan.BASE_PHRASES.items() for at in range(len(said))
                  if said[at:at + len(phrase.split())] == phrase.split()]
        assert (rows[k].n_words, rows[k].n_base, rows[k].base_labels) == (
            len(said), len(places), ",".join(sorted({label for _, label in places})))
        assert (rows[k].first_word, rows[k].last_word) == (min(places, default=(None,))[0], max(places, default=(None,))[0])


def test_many_detections_take_time_in_proportion():
    rules, text = license_scan.build_rules(), "licensed under the mit license see apache license version 2 0 or "
    found = license_scan.scan_words((text * 15_000).strip(), rules)
    assert len(found) >= 30_000 and all(a.start < b.start and a.end < b.end for a, b in zip(found, found[1:]))


def test_license_keywords_hide_no_match():
    rules = license_scan.build_rules()
    open_rules = [rule._replace(keywords=("",)) for rule in rules]
    texts = [*LICENSE_TEXTS, *(text for _, name in license_scan.LICENSES.values() for text in spellings(name))]
    for text in texts:
        text = " ".join(re.findall("[a-z0-9]+", text.lower()))
        for said in (text, f"released under the {text} version 2 0"):
            found = license_scan.scan_words(said, open_rules)
            assert license_scan.scan_words(said, rules) == found
            assert not found or not set(said.split()).isdisjoint(license_scan._ANCHORS)


LONG_TEXT = "<p>The first paragraph tells a long story.</p><p>The second one, which is as long, ends it.</p>"


@pytest.mark.parametrize("page", [
    "<div class='content has-sidebar'>{nav}<article><h1>Title</h1>{text}</article>{aside}</div>",
    "<div class='content has-sidebar'>{nav}<h1>Title</h1>{text}{aside}</div>",
    "<div class='content has-sidebar'>{nav}<h2>Title</h2>{text}{aside}</div>",
    "<form action=/ method=post>{nav}<article><h1>Title</h1>{text}</article>{aside}</form>",
    "<form action=/ method=post>{nav}<div><h2>Title</h2>{text}</div>{aside}</form>",
    "{nav}<article><header class='entry-header'><h1>Title</h1></header>{text}</article>{aside}",
    "{nav}<article><div class='entry-header'><h2>Title</h2></div>{text}</article>{aside}",
    "{nav}<main><div class='content no-comments'><article><h1>Title</h1>{text}</article></div></main>{aside}",
    "{nav}<article><h1>Title</h1>{text}</article><div class=comments>{talk}</div>{aside}",
    "{nav}<div><h1>Title</h1>{text}</div><div class=comments>{talk}</div>{aside}",
    "{nav}<article><h1>Title</h1>{text}</article><div class=related>{talk}</div>{aside}",
    "<div class='content has-sidebar'><h2>Title</h2>{text}</div><aside><article>Ad</article></aside>",
])
def test_wrappers_of_the_main_text_stay(page):
    html = page.format(text=LONG_TEXT, nav="<nav><a href=/>Home</a></nav>", aside="<aside>More</aside>",
                       talk="<p>I read it twice and liked the second half most of all.</p>" * 5)
    assert main_text.main_text(html).split("\n") == ["Title", *re.findall("<p>(.*?)</p>", LONG_TEXT)]


def test_ids_and_quotes_in_an_article():
    page = ("<body><nav id=menu>Home</nav><article><h2 id='search'>Search</h2><section id='related-work'><p>Others.</p></section>"
            "<p id='sharing-data'>We share.</p><p data-n=o'brien>Tail text.</p><p title='a > b' class=\"it's\">Quoted.</p>"
            "<div id=comments>Nice!</div><div class=share>Share</div></article></body>")
    assert main_text.main_text(page) == "Search\nOthers.\nWe share.\nTail text.\nQuoted."


def test_quality_measures_and_verdicts(spark, odd, empty):
    good = [" ".join(made_up_words(k, 30)) + ".\n" + " ".join(made_up_words(-k - 1, 20)) + "." for k in range(40)]
    poor = [" ".join(w + "***" for w in made_up_words(f"p{k}", 40)) for k in range(40)]
    docs = frame(spark, good + poor)
    labels = spark.createDataFrame([(k, int(k < 40)) for k in range(80) if k % 2], "doc_id long, quality int")
    judged = line_quality.judge_quality(docs, line_quality.train_line_model(docs, labels)).collect()
    assert all(r.kept == (r.doc_id < 40) for r in judged)
    assert all(r.n_words == len(r.text.split()) and r.n_symbols == len(re.findall(r"[#*$%&|<>]", r.text)) for r in judged)
    neutral = line_quality.train_line_model(empty, labels)
    rows = {r.doc_id: r for r in line_quality.judge_quality(odd, neutral).collect()}
    assert not rows[900].kept and rows[905].n_repeat_words == rows[905].n_words == 60000
    assert line_quality.judge_quality(empty, neutral).count() == 0


def test_viterbi_finds_the_best_path():
    draw = np.random.default_rng(1)
    model = line_quality.LineModel(draw.normal(size=(line_quality.FEATURES, 2)), draw.normal(size=(2, 2)), draw.normal(size=2))
    rows, bits = np.repeat([0, 1, 2], [1, 6, 4]), draw.integers(0, 1 << 18, 11)
    scores = line_quality._matrix(bits) @ model.emission
    got = line_quality.viterbi(model, rows, bits)
    for row in range(3):
        at = np.flatnonzero(rows == row)
        paths = [[(p >> k) & 1 for k in range(len(at))] for p in range(1 << len(at))]
        value = lambda p: model.start[p[0]] + sum(scores[i, s] for i, s in zip(at, p)) + sum(model.transition[a, b] for a, b in zip(p, p[1:]))
        assert value(got[at].tolist()) == pytest.approx(max(map(value, paths)))


def test_toxicity_on_held_out_rows(spark, odd, empty):
    texts = [" ".join(made_up_words(k, 50) + (["grumblefoo", "snarkbar"][k % 4 // 2:] if k % 2 else [])) for k in range(600)]
    docs = frame(spark, texts)
    labels = spark.createDataFrame([(k, k % 2) for k in range(400)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert np.mean([(scores[k] >= 0.5) == bool(k % 2) for k in range(400, 600)]) > 0.95
    assert toxicity.score_toxicity(odd, model).count() == len(ODD)
    assert {r.score for r in toxicity.score_toxicity(odd, toxicity.train_toxicity(empty, labels)).collect()} == {0.0}


def test_nearest_neighbours_against_all_vectors(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(1500, 16)) * draw.uniform(0.5, 2, (1500, 1))
    vectors[500:900] = vectors[500]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [1.0]), (None, vectors[0].tolist()), rows[0]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in ann_tree.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=10, block=300).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert sorted(got) == list(range(0, 1500, 20))
    hits = 0
    for query, found in got.items():
        scores = (vectors * vectors[query]).sum(1)
        scores[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(1500), -scores))[:10].tolist()) & {v for v, _ in found.values()})
        assert sorted(found) == list(range(1, 11)) and all(scores[v] == pytest.approx(s) for v, s in found.values())
    assert hits >= 0.9 * 10 * len(got)
    assert ann_tree.nearest_neighbours(table.limit(0), table, k=10).count() == 0


def test_queries_in_small_leaves_find_as_many_neighbours(spark):
    cluster = np.repeat(np.arange(17), [60] * 16 + [5])
    vectors = np.eye(17)[cluster]  # equal vectors share a leaf
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = ann_tree.nearest_neighbours(table, table, k=20).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in found} == dict.fromkeys(range(len(vectors)), 20)
