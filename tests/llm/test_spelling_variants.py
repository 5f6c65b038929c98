"""Spelling variants against comparing all pairs; all words are made up for the tests."""

import random

import pytest

from tessera.llm import spelling_variants as S


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def compared(counts, times=2):
    result, forms = {}, {}
    for word, n in counts.items():
        near = [v for v in counts if one_edit(word, v)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= times * n else None
        result[word] = len(near)
    rows = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, n, result[word], counts.get(forms[word])))
    return rows


def made_up_vocabulary(seed, count):
    draw = random.Random(seed)
    words = {"aaaaa": 9, "aaaaaa": 3, "aaaaaaa": 40, "aaaab": 18, "ababab": 5, "bababa": 5, "x" * 3000: 4, "x" * 2999: 9}
    while len(words) < count:
        words["".join(draw.choice("abé") for _ in range(draw.randrange(5, 10)))] = draw.choice((3, 4, 5, 6, 9, 20, 100))
    return words


@pytest.mark.parametrize("group_words, batch", [(100_000, 1 << 20), (20, 50), (3, 1000)])
def test_counts_and_best_neighbours_equal_all_pairs(spark, group_words, batch):
    counts = made_up_vocabulary(group_words, 400)
    frame = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {r.word: (r.n, r.n_near, r.form, r.form_n) for r in S.near_word_counts(frame, group_words, batch).collect()}
    expected = {}
    for word, n in counts.items():
        near = [v for v in counts if one_edit(word, v)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        expected[word] = (n, len(near), best, counts.get(best))
    assert got == expected


def test_forms_and_roots_of_documents(spark):
    draw = random.Random(1)
    counts = made_up_vocabulary(2, 150)
    counts.pop("x" * 3000), counts.pop("x" * 2999)
    runs = [w for w, n in counts.items() for _ in range(n)] + ["rare", "onlyonce", "Twice-TWICE"]
    draw.shuffle(runs)
    texts = [(k, " 1".join(runs[k::20]), "x") for k in range(20)] + [(None, None, "x"), (50, "", "x")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, word string")
    got = S.spelling_forms(S.letter_runs(docs)).collect()
    assert {tuple(r) for r in got} == compared(counts) and len(got) == len(counts)


def test_runs_keep_other_capitals(spark):
    docs = spark.createDataFrame([(1, "ÉCOLE d'été_9xŸZ×")], "doc_id long, text string")
    assert [r.word for r in S.letter_runs(docs).collect()] == ["École", "d", "été", "x", "z×"]


def test_no_words_give_no_rows(spark):
    assert S.spelling_forms(spark.createDataFrame([], "word string")).count() == 0
