"""Spelling variants: words of a vocabulary that differ by one character, and the form
that each most likely stands for.

Two words one edit apart share the first half or the last half of the longer search
pattern exactly. Words are therefore dealt to tasks by such halves. A task writes its
words one after the other, each with an end mark, and sorts all their suffixes; a stretch
of text then stands for an interval of suffix ranks. From the end mark on, a half is
matched exactly, character by character, and the search goes on across the other half with
one inserted, deleted or replaced character allowed. Intervals of all words are narrowed
together. The same search runs on the reversed words for the last half.

Halves that very many words share are split by word; each part is searched by all words
with that half, so no group has to fit in one task and no pair is left out.

Odd input: null and empty words are left out; repeated words add up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.word_codes import spans
from tessera.session import checkpointed

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(docs: DataFrame, letters: str = r"A-Za-zÀ-ÿ") -> DataFrame:
    """doc_id and word, one row for each run of ``letters`` in a text, A-Z in lower case."""
    lowered = F.translate(F.coalesce("text", F.lit("")), UPPER, UPPER.lower())
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lowered, F.lit(f"[{letters}]+"), F.lit(0))).alias("word"))


def _codes(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Characters of all strings in one array, and where each string starts and ends."""
    sizes = np.array([len(s) for s in strings], np.int64)
    return (np.frombuffer("".join(strings).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64),
            np.concatenate(([0], np.cumsum(sizes))))


class SuffixRanks:
    """Sorted suffixes of distinct words, each read from its end to its start.

    A pattern is an interval [low, high) of ranks. ``extend`` adds a character at the
    pattern's far end, so patterns grow from the first character of a word on."""

    def __init__(self, codes: np.ndarray, limits: np.ndarray):
        """``codes`` are symbols from 1 on; word w has those from limits[w] to limits[w + 1]."""
        count, sizes = len(limits) - 1, np.diff(limits)
        self.words, self.size, self.symbols = count, len(codes) + count, int(codes.max(initial=0))
        # Each word backwards, then its end mark 0.
        owner = np.repeat(np.arange(count), sizes + 1)
        last = np.cumsum(sizes + 1) - 1
        place = np.arange(self.size)
        text = np.zeros(self.size, np.int64)
        inner = place != last[owner]
        text[inner] = codes[limits[owner[inner]] + last[owner[inner]] - place[inner] - 1]
        rank, step = text, 1
        while step <= sizes.max(initial=0):
            ahead = np.minimum(place + step, last[owner])
            key = rank * (self.size + self.symbols + 1) + np.where(place + step <= last[owner], rank[ahead], 0)
            rank = np.unique(key, return_inverse=True)[1]
            step *= 2
        order = np.lexsort((owner, rank))
        before = np.where(order > last[owner[order]] - sizes[owner[order]], text[order - 1], 0)
        self.before = before
        by_symbol = np.argsort(before, kind="stable")
        self.places = before[by_symbol] * (self.size + 1) + by_symbol
        self.complete = owner[order[by_symbol[:count]]]

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the patterns with one more character each."""
        first = symbol * (self.size + 1)
        return np.searchsorted(self.places, first + low), np.searchsorted(self.places, first + high)

    def followers(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(pattern, character) for all characters that can extend each pattern. A wide
        interval names the whole alphabet instead of reading its rows."""
        sizes = high - low
        wide = sizes > self.symbols
        narrow = np.flatnonzero(~wide)
        seen = self.before[spans(low[narrow], sizes[narrow])]
        pairs = np.unique((np.repeat(narrow, sizes[narrow]) * (self.symbols + 1) + seen)[seen > 0])
        every = np.flatnonzero(wide)
        return (np.concatenate((pairs // (self.symbols + 1), np.repeat(every, self.symbols))),
                np.concatenate((pairs % (self.symbols + 1), np.tile(np.arange(1, self.symbols + 1), len(every)))))


def one_edit_matches(index: SuffixRanks, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                     exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(pattern, word) for all indexed words that share the pattern's first ``exact``
    characters and differ from it by one edit after them; each pair comes once."""
    everyone = np.arange(len(starts))
    low, high = np.zeros(len(starts), np.int64), np.full(len(starts), index.words)
    for place in range(int(exact.max(initial=0))):
        on = everyone[place < exact]
        low[on], high[on] = index.extend(codes[starts[on] + place], low[on], high[on])
    same = [a[low < high] for a in (everyone, low, high)]
    changed = [np.zeros(0, np.int64)] * 3
    found: list[tuple[np.ndarray, np.ndarray]] = []
    step = 0
    while len(same[0]) or len(changed[0]):
        who, low, high = same
        at = starts[who] + exact[who] + step
        over = at >= ends[who]
        here = codes[np.minimum(at, len(codes) - 1)]
        following = np.where(at + 1 < ends[who], codes[np.minimum(at + 1, len(codes) - 1)], 0)
        pattern, symbol = index.followers(low, high)
        other = over[pattern] | (symbol != here[pattern])
        pattern, symbol = pattern[other], symbol[other]
        bounds = index.extend(symbol, low[pattern], high[pattern])
        alive = bounds[0] < bounds[1]
        pattern, grown = pattern[alive], (who[pattern[alive]], bounds[0][alive], bounds[1][alive])
        # An inserted character stays at this place of the pattern, a replaced one moves on.
        who_c, low_c, high_c = (np.concatenate(pair) for pair in zip(changed, grown, strict=True))
        at_c = starts[who_c] + exact[who_c] + step
        ended = at_c >= ends[who_c]
        first, last = index.extend(np.zeros(ended.sum(), np.int64), low_c[ended], high_c[ended])
        found.append((np.repeat(who_c[ended], last - first), index.complete[spans(first, last - first)]))
        who_c, low_c, high_c, at_c = (a[~ended] for a in (who_c, low_c, high_c, at_c))
        low_c, high_c = index.extend(codes[at_c], low_c, high_c)
        alive = low_c < high_c
        replaced = ~over[pattern]
        # Of equal characters in a row, the last one is the deleted one.
        deleted = ~over & (here != following)
        changed = [np.concatenate((a[alive], b[replaced], c[deleted])) for a, b, c in
                   zip((who_c, low_c, high_c), grown, same, strict=True)]
        low, high = index.extend(here[~over], low[~over], high[~over])
        same = [a[low < high] for a in (who[~over], low, high)]
        step += 1
    return tuple(np.concatenate(part) for part in zip(*found, strict=True)) if found else (everyone[:0], everyone[:0])


NEAR = "word string, n long, n_near long, form string, form_n long"


def near_words(words: list[str], counts: list[int], held: list[bool], asking: list[bool],
               from_end: bool, at_once: int = 20_000) -> Iterator[pa.RecordBatch]:
    """For each ``asking`` word, how many ``held`` words share its first (or last) half and
    are one edit away, and the most frequent of them. Words are distinct and sorted. Those
    that also share the first half are left to the search from there if ``from_end``."""
    total, kept = np.array(counts, np.int64), np.flatnonzero(held)
    codes, limits = _codes([w[::-1] for w in words] if from_end else words)
    codes = np.unique(codes, return_inverse=True)[1] + 1
    sizes = np.diff(limits)
    index = SuffixRanks(codes[spans(limits[kept], sizes[kept])], np.concatenate(([0], np.cumsum(sizes[kept]))))
    half = sizes // 2
    asked = np.flatnonzero(asking)
    for part in np.array_split(asked, max(1, -(-len(asked) // at_once))):
        exact = sizes[part] - half[part] if from_end else half[part]
        who, near = one_edit_matches(index, codes, limits[part], limits[part + 1], exact)
        who, near = part[who], kept[near]
        if from_end:
            both = np.ones(len(who), bool)
            for place in range(1, int(half[who].max(initial=0)) + 1):
                on = np.flatnonzero(both & (place <= half[who]))
                both[on] = codes[limits[who[on] + 1] - place] == codes[limits[near[on] + 1] - place]
            who, near = who[~both], near[~both]
        order = np.lexsort((near, -total[near], who))
        who, near = who[order], near[order]
        first = np.flatnonzero(np.concatenate(([True], who[1:] != who[:-1]))) if len(who) else who
        best = dict(zip(who[first].tolist(), near[first].tolist(), strict=True))
        forms = [best.get(k) for k in part.tolist()]
        yield pa.RecordBatch.from_pydict({
            "word": pa.array([words[k] for k in part.tolist()], pa.string()), "n": pa.array(total[part]),
            "n_near": pa.array(np.bincount(who, minlength=len(words))[part].astype(np.int64)),
            "form": pa.array([None if k is None else words[k] for k in forms], pa.string()),
            "form_n": pa.array([None if k is None else counts[k] for k in forms], pa.int64())})


def _search_groups(batch_characters: int):
    """A task that gathers groups of words with equal halves and searches them together."""

    def run(group: dict[str, list], from_end: bool):
        words = sorted(group)
        yield from near_words(words, *([group[w][k] for w in words] for k in range(3)), from_end)

    def search(batches):
        group, characters, last = {}, 0, None
        for batch in batches:
            for from_end, half, part, parts, word, n, holds, asks in zip(
                    *(column.to_pylist() for column in batch.columns), strict=True):
                now = (from_end, half, part, parts)
                # A part of a split group must not meet words that came by another half.
                if group and now != last and (characters > batch_characters or from_end != last[0]
                                              or parts > 1 or last[3] > 1):
                    yield from run(group, last[0])
                    group, characters = {}, 0
                last = now
                known = group.setdefault(word, [n, False, False])
                characters += len(word)
                known[1] |= holds
                known[2] |= asks
        if group:
            yield from run(group, last[0])

    return search


def _halves(from_end: bool) -> Column:
    """Per half under which a word is searched for: the half, and whether it is the word's
    own, under which the word searches. Words one edit away may split a character sooner
    or later."""
    text = F.reverse("word") if from_end else F.col("word")

    def length(size: Column) -> Column:
        first = F.floor(size / 2)
        return (size - first if from_end else first).cast("int")

    size = F.length("word")
    return F.transform(
        F.array_distinct(F.array(length(size), length(size - 1), length(size + 1))),
        lambda k: F.struct(F.lit(from_end).alias("from_end"), text.substr(F.lit(1), k).alias("half"),
                           (k == length(size)).alias("asks")))


def near_word_counts(vocabulary: DataFrame, group_words: int = 100_000, batch_characters: int = 1 << 20) -> DataFrame:
    """word, n, n_near (words one edit away), form and form_n (the most frequent of them,
    ties to the smallest) for every row of ``vocabulary`` (distinct word of 2 characters or
    more, n)."""
    dealt = vocabulary.select("word", "n", F.inline(F.concat(_halves(False), _halves(True))))
    groups = ["from_end", "half"]
    large = checkpointed(dealt.groupBy(*groups).count().where(F.col("count") > group_words)
                         .select(*groups, F.ceil(F.col("count") / group_words).cast("int").alias("parts")))
    # At most one large group per group_words entries; most vocabularies have none.
    dealt = dealt.join(large, groups, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    dealt = (dealt.withColumn("own", own)
             .withColumn("part", F.explode(F.when(F.col("asks"), F.sequence(F.lit(0), F.col("parts") - 1))
                                           .otherwise(F.array("own"))))
             .select(*groups, "part", "parts", "word", "n", (F.col("part") == F.col("own")).alias("holds"), "asks"))
    found = (dealt.repartition(*groups, "part").sortWithinPartitions(*groups, "part")
             .mapInArrow(_search_groups(batch_characters), NEAR))
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), "form")))
    return (found.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n")))


def follow_forms(forms: DataFrame) -> DataFrame:
    """word and root: the end of the chain of forms from each word of ``forms`` (word,
    form). A form is always more frequent than its word, so chains end; each round doubles
    the steps taken."""
    roots = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = checkpointed(roots.join(onward, "root", "left")
                             .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def spelling_forms(words: DataFrame, min_length: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """Group the spellings of ``words``, one row per occurrence.

    Taken are words of ``min_length`` characters and ``min_count`` occurrences (n) or more.
    A word's form is its most frequent neighbour, one edit away, if that occurs ``times`` as
    often; root is the last form of the chain, or the word itself. Returned are word, form,
    root, n, n_near (number of neighbours) and form_n."""
    vocabulary = checkpointed(words.where(F.length("word") >= max(2, min_length)).groupBy("word")
                              .agg(F.count("*").alias("n")).where(F.col("n") >= min_count))
    near = near_word_counts(vocabulary)
    takes = F.col("form_n") >= times * F.col("n")
    near = checkpointed(near.withColumns({"form": F.when(takes, F.col("form")), "form_n": F.when(takes, F.col("form_n"))}))
    roots = follow_forms(near.where("form is not null"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"),
                                                   "n", "n_near", "form_n")
