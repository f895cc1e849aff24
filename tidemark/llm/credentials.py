"""Find secrets in texts, linking the parts of credentials that lie near each other.

Some patterns are reported wherever they occur: assigned secrets, access key
identifiers and long hexadecimal strings. Others are too common to report alone
(web addresses, account names, random-looking strings). These weak candidates
are reported only if a part in another role - identifier, secret or endpoint -
lies within the same scope of ``scope_chars`` characters, and that part is sure
or one of the two is a secret: an account name beside a web address alone gives
nothing away. The link is an interval join: positions are cut into bins of one
scope, so each candidate meets only the parts of the bins it covers and of those
beside them.

Everything runs as built-in column expressions.

Defined results: a NULL or empty text has no spans; rows that repeat a
``doc_id`` give one result with the spans of all. Positions count characters
(code points), ends are exclusive. Further columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import settle


@dataclass(frozen=True)
class Pattern:
    """``least`` characters are asked of ``group``; shorter matches are passed over."""

    kind: str
    role: str
    regex: str
    least: int = 1
    group: int = 0
    sure: bool = True


QUOTED = r"""["']?\x20*[:=]\x20*["']?"""
PATTERNS = (
    Pattern("assign", "secret", rf"(?i)(password|passwd|secret|token|api_?key){QUOTED}([A-Za-z0-9+/_.=-]+)", 6, 2),
    Pattern("access", "identifier", r"AKIA[A-Z0-9]{16,}"),
    Pattern("hex", "secret", r"[0-9a-f]{24,}"),
    Pattern("account", "identifier", rf"(?i)\b(user|username|login|client_?id){QUOTED}([A-Za-z0-9@._-]+)", 3, 2, sure=False),
    Pattern("opaque", "secret", r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])", sure=False),
    Pattern("endpoint", "endpoint", r"""https?://[^\x20\x09-\x0D"'<>]+""", sure=False),
)
#: Matches whose spans are collected at once.
RUN = 64
SPAN = "array<struct<start:int,rank:int,end:int>>"


def located(text: Column, pattern: Pattern, rank: int) -> Column:
    """Spans of the pattern's matches, from the lengths of the matches and of the text between them.

    Matches are taken in runs of ``RUN``, so a text with very many of them takes time in proportion.
    """
    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        long = F.length(F.regexp_extract(part["match"], pattern.regex, pattern.group)) >= pattern.least \
            if pattern.group else F.lit(True)
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(part["match"].isNotNull() & long, F.concat(done["spans"], span))
                        .otherwise(done["spans"]).alias("spans"))

    none = F.array().cast(SPAN)

    def spans_of(steps: Column) -> Column:
        def run(done: Column, number: Column) -> Column:
            found = F.aggregate(F.slice(steps, number * RUN + 1, F.lit(RUN)), F.struct(done["at"].alias("at"), none.alias("spans")), step)
            return F.struct(found["at"].alias("at"), F.concat(done["runs"], F.array(found["spans"])).alias("runs"))

        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("runs"))
        return F.aggregate(F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / RUN).cast("int")), start, run, lambda done: F.flatten(done["runs"]))

    between = F.split(text, pattern.regex, -1)
    steps = F.arrays_zip(between.alias("gap"), F.regexp_extract_all(text, F.lit(pattern.regex), 0).alias("match"))
    # as an element of an array the steps are worked out once and not for each run
    return F.when(text.rlike(pattern.regex), F.transform(F.array(steps), spans_of)[0]).otherwise(none)


def find_secrets(documents: DataFrame, scope_chars: int = 300) -> DataFrame:
    """Per document ``doc_id, spans``, each span with ``start, rank, end, kind``, in order of start and rank.

    ``rank`` is the kind's place in ``PATTERNS``.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    spans = F.concat(*(located(text, pattern, rank) for rank, pattern in enumerate(PATTERNS)))
    rows = settle(documents.select("doc_id", F.explode_outer(spans).alias("span")).select("doc_id", "span.*"))

    def of(values) -> Column:
        return F.element_at(F.array(*map(F.lit, values)), F.col("rank") + 1)

    sure = of(p.sure for p in PATTERNS)
    first, last = F.col("start"), F.col("end")
    role = of(p.role for p in PATTERNS)
    parts = rows.filter(F.col("rank").isNotNull()).select(
        F.col("doc_id").alias("part_doc"), first.alias("part_start"), last.alias("part_end"), role.alias("part_role"), sure.alias("part_sure"),
        F.explode(F.sequence(F.floor(first / scope_chars) - 1, F.floor(last / scope_chars) + 1)).alias("part_bin"))
    weak = rows.filter(~sure).select(
        "*", role.alias("role"), F.explode(F.sequence(F.floor(first / scope_chars), F.floor(last / scope_chars))).alias("bin"))
    near = (F.col("part_start") - last < scope_chars) & (first - F.col("part_end") < scope_chars)
    telling = F.col("part_sure") | (F.col("role") == "secret") | (F.col("part_role") == "secret")
    linked = weak.join(parts, F.col("doc_id").eqNullSafe(F.col("part_doc")) & (F.col("bin") == F.col("part_bin"))
                       & (F.col("role") != F.col("part_role")) & telling & near, "left_semi").select("doc_id", "start", "rank", "end")
    # weak rows stay without a span, so that no document is lost
    kept = rows.withColumn("rank", F.when(sure, F.col("rank"))).unionByName(linked)
    span = F.when(F.col("rank").isNotNull(), F.struct("start", "rank", "end", of(p.kind for p in PATTERNS).alias("kind")))
    return kept.groupBy("doc_id").agg(F.array_sort(F.collect_set(span)).alias("spans"))
