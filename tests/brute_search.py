"""A plain-Python search over small inputs, written independently of the Spark
operators, used as the expected result in tests."""

from __future__ import annotations

import json
import math
import re

from tessera.functions.porter import porter_stem


def tokens(text):
    if text is None:
        return []
    out = []
    for raw in re.findall(r"[A-Za-z0-9]+", text):
        t = raw.lower()
        if len(t) > 20 or sum(c.isdigit() for c in t) > 4 or re.search(r"(.)\1{3}", t):
            continue
        out.append(t)
    return out


def body(contents, n=5, sep=""):
    if not contents:
        return "", 0
    used = [b for b in contents if b is not None and b.get("subtype") == "paragraph"][:n]
    return sep.join((b.get("content") or "") for b in used), len(used)


def clean(records):
    by_id = {}
    for r in records:
        if r["id"] is None:
            continue
        by_id.setdefault(r["id"], set()).add(json.dumps(r, sort_keys=True, default=str))
    docs = {}
    for doc_id, versions in by_id.items():
        parsed = [json.loads(v) for v in versions]
        key = lambda r: (r["published_date"] is not None, r["published_date"] or 0)
        top = max(key(r) for r in parsed)
        winners = [r for r in parsed if key(r) == top]
        if len(winners) > 1:
            continue
        w = winners[0]
        text, n_par = body(w["contents"])
        docs[doc_id] = {"title": w["title"], "body": text, "n_versions": len(parsed),
                        "n_paragraphs": n_par}
    return docs


def levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def search(records, query_texts, stopwords, k=10, threshold=0.5, arithmetic="truncated"):
    stop = set(stopwords)
    docs = clean(records)
    postings, lengths = {}, {}
    for doc_id, d in docs.items():
        terms = [porter_stem(t) for t in tokens(d["title"]) + tokens(d["body"]) if t not in stop]
        lengths[doc_id] = len(terms)
        for t in terms:
            postings.setdefault(t, {}).setdefault(doc_id, 0)
            postings[t][doc_id] += 1
    n_docs = len(docs)
    total = sum(lengths.values())
    avg = (total // n_docs if arithmetic == "truncated" else total / n_docs) if n_docs else None

    def dph(tf, dl, cf):
        f = 0.99999 if tf == dl else tf / dl
        norm = (1 - f) ** 2 / (tf + 1)
        ratio = n_docs // cf if arithmetic == "truncated" else n_docs / cf
        arg = tf * avg / dl * ratio
        info = tf * (math.log2(arg) if arg > 0 else -math.inf)
        return norm * (info + 0.5 * math.log2(2 * math.pi * tf * (1 - f)))

    hits = {}
    for q in sorted(set(query_texts)):
        terms = [porter_stem(t) for t in tokens(q) if t not in stop]
        if not terms:
            continue
        scores = {}
        for t in set(terms):
            plist = postings.get(t, {})
            cf = sum(plist.values())
            for doc_id, tf in plist.items():
                scores[doc_id] = scores.get(doc_id, 0.0) + dph(tf, lengths[doc_id], cf)
        ranked = sorted(((-round(s / len(terms), 9), d, s / len(terms)) for d, s in scores.items()))
        kept = []
        for _, doc_id, score in ranked:
            title = docs[doc_id]["title"]
            if title is None:
                continue
            if any(levenshtein(title, t) < threshold * max(len(title), len(t)) for _, t, _ in kept):
                continue
            kept.append((doc_id, title, score))
            if len(kept) == k:
                break
        if kept:
            hits[q] = kept
    return hits, docs, lengths
