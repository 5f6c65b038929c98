"""Secret scans over a ledger of text versions, in Spark SQL functions alone.

Every version of a text is addressed by the SHA-256 of its content. The ledger holds one
row per content with the rules that have scanned it and what they found. A scan reads
only contents that some rule, in its present version, has not seen, and findings are
joined back to every row that holds the content.

Odd input: a null text counts as an empty one and has no findings. Repeated rows and ids
each get the findings of their own text. Spans count code points from 0, end exclusive.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A secret's shape. ``hint`` is a literal that every match contains, or empty. Matches
    whose ``value`` group (0: the whole match) is shorter than ``shortest`` are dropped."""

    kind: str
    version: int
    pattern: str
    hint: str = ""
    value: int = 0
    shortest: int = 0

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.version}"


BASE_RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         value=2, shortest=12),
    Rule("access", 1, r"AKIA[A-Z0-9]{14,}", hint="AKIA"),
    Rule("hex", 1, r"[0-9a-f]{16,}"),
)

# Shapes of widely used credentials, beside the general ones above.
MORE_RULES = (
    # Encrypted keys begin with header lines, which hold single hyphens.
    Rule("private_key", 2, r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----[^-]++(?:-[^-]++){0,20}-----END [A-Z ]{0,40}PRIVATE KEY-----",
         hint="PRIVATE KEY-----"),
    Rule("json_token", 1, r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", hint=".eyJ"),
    Rule("code_host", 1, r"gh[pousr]_[A-Za-z0-9]{36,}", hint="gh"),
    Rule("chat", 1, r"xox[abeoprs]-[A-Za-z0-9-]{10,}", hint="xox"),
    Rule("cloud_key", 1, r"AIza[A-Za-z0-9_-]{35}", hint="AIza"),
    Rule("payment", 1, r"[rs]k_live_[A-Za-z0-9]{16,}", hint="k_live_"),
    Rule("url_login", 1, r"[a-z][a-z0-9+.-]{1,15}://[^\s/:@]{1,64}:[^\s/:@]{3,64}@[^\s/]+", hint="://"),
)
RULES = BASE_RULES + MORE_RULES

_SPAN = "array<struct<start:int,place:int,end:int,kind:string>>"


def rule_spans(text: Column, rule: Rule, place: int) -> Column:
    """All leftmost non-overlapping matches of ``rule`` in ``text`` as spans in order.

    Spark's functions return matched strings, not positions, so each match is taken
    together with the gap before it; running sums of their lengths are the positions."""
    step = F.lit(rf"\G((?s:.*?))({rule.pattern})")
    parts = [F.regexp_extract_all(text, step, F.lit(k)) for k in (1, 2, 2 + rule.value)]
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

    def add(done: Column, m: Column) -> Column:
        start = done["at"] + F.length(m["0"])
        end = start + F.length(m["1"])
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        kept = F.when(F.length(m["2"]) >= rule.shortest, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    matches = F.arrays_zip(*parts)
    found = F.aggregate(matches, nothing, add, lambda done: done["spans"])
    likely = F.contains(text, F.lit(rule.hint)) if rule.hint else F.lit(True)
    return F.when(likely & text.rlike(rule.pattern), found).otherwise(F.array().cast(_SPAN))


def content_id(text: Column) -> Column:
    """The address of a text's content."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def scan_new_contents(versions: DataFrame, ledger: DataFrame | None = None,
                      rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows (content, scanned, spans) of the contents in ``versions`` that some rule
    has not seen.

    ``ledger`` holds earlier results. Contents that every rule has seen are not read again;
    for others only the missing rules run, and spans of outdated ones go."""
    names = F.array(*(F.lit(rule.name) for rule in rules))
    texts = versions.select(content_id(F.col("text")).alias("content"), F.coalesce("text", F.lit("")).alias("text"))
    if ledger is None:
        earlier = None
        done = F.array().cast("array<string>")
    else:
        earlier = ledger.select("content", F.col("scanned").alias("earlier"), F.col("spans").alias("found"))
        complete = earlier.where(F.size(F.array_except(names, "earlier")) == 0).select("content")
        texts = texts.join(complete, "content", "left_anti")
        done = F.coalesce("earlier", F.array().cast("array<string>"))
    texts = texts.groupBy("content").agg(F.first("text").alias("text"))
    if earlier is not None:
        texts = texts.join(earlier, "content", "left")
    spans = [F.when(~F.array_contains(done, rule.name), rule_spans(F.col("text"), rule, place))
             .otherwise(F.array().cast(_SPAN)) for place, rule in enumerate(rules)]
    found = F.concat(*spans)
    if earlier is not None:
        current = F.transform(F.array_intersect(done, names), lambda n: F.split_part(n, F.lit(":"), F.lit(1)))
        found = F.concat(found, F.filter(F.coalesce("found", F.array().cast(_SPAN)),
                                         lambda s: F.array_contains(current, s["kind"])))
    return texts.select("content", names.alias("scanned"), F.array_sort(found).alias("spans"))


def merge_ledgers(ledger: DataFrame, newer: DataFrame) -> DataFrame:
    """The rows of both ledgers; a content in both has its ``newer`` row."""
    return ledger.join(newer.select("content"), "content", "left_anti").unionByName(newer)


def find_secrets(versions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every row of ``versions`` with the ``secret_spans`` of its content."""
    found = ledger.where(F.size("spans") > 0).select(F.col("content").alias("_content_id"), F.col("spans").alias("secret_spans"))
    return (versions.drop("secret_spans").withColumn("_content_id", content_id(F.col("text")))
            .join(found, "_content_id", "left").drop("_content_id")
            .withColumn("secret_spans", F.coalesce("secret_spans", F.array().cast(_SPAN))))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined in order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_spans(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with every span, or run of overlapping spans, replaced by ``mask``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def add(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.when(span["start"] >= done["at"], F.struct(
            span["end"].alias("at"), F.concat(done["text"], gap, F.lit(mask)).alias("text"))).otherwise(
            F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                     done["text"].alias("text")))

    masked = F.aggregate(spans, start, add, lambda done: F.concat(
        done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, masked).otherwise(text)
