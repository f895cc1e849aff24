"""Measure how far apart the word use of a language's sources lies.

Texts are split into terms where they lie and never sent between tasks. Identical
texts that arrive in one batch are folded: such a text is split only once. Tasks
send sums per source and term, once, and terms that enough documents
hold are kept, each as one row with its counts in all sources that use it.

Every source's share of a term is smoothed, so even sources that lack a term
have one. Pairs of sources are evaluated sparsely: only the terms that one of
the two uses are visited, and the others, whose distance is the same for all,
are added as a product. Tasks return sums per pair, never a row per term and pair.

All arithmetic is exact in whole numbers.

Defined results: NULL texts, languages and sources read as empty strings, which
are a language and a source like any other; repeated rows count as often as they are
there, whatever their ``doc_id``; an empty table gives no rows. Further columns are ignored.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import encoded, map_batches, settle

#: Letters A-Z in lower case; every other ASCII character but a-z parts terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
#: Shares are parts of a thousand million, worked out in steps that stay within 64 bits.
SHARE_STEPS, SHARE_STEP = 3, 1000
#: Places of the table of terms and sources that a task works on at once.
TABLE_PLACES = 1 << 21
#: Sums of a source's term that a task collects before it passes them on.
HELD_SUMS = 1 << 19


class Numbers(dict):
    """A number for each value, in order of appearance."""

    def __missing__(self, value):
        number = self[value] = len(self)
        return number


def sourced_texts(documents: DataFrame) -> DataFrame:
    """``lang, text, copies``: every document's text with ``source, copies`` of where it is from."""
    lang, source, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("lang", "source", "text"))
    own = F.struct(source.alias("source"), F.lit(1).cast("long").alias("copies"))
    return documents.select(lang.alias("lang"), text.alias("text"), F.array(own).alias("copies"))


def summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct keys, ascending, and the sums of their values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, int)
    return keys[first], *(np.add.reduceat(v[order], first) if len(keys) else v for v in values)


def _count_terms(batches):
    """``lang, source, term, count, documents`` summed over as many texts as ``HELD_SUMS`` allows."""
    terms, groups, parts = Numbers(), Numbers(), []

    def rows():
        keys, counts, documents = summed(*(np.concatenate(column) for column in zip(*parts, strict=True)))
        names, spelled = list(groups), pa.array(list(terms), pa.binary())
        lang, source = (pa.array([name[i] for name in names], pa.string()).take(pa.array(keys >> 32)) for i in (0, 1))
        for held in (terms, groups, parts):
            held.clear()
        return pa.RecordBatch.from_arrays([lang, source, spelled.take(pa.array(keys & 0xFFFFFFFF)).cast(pa.string()),
                                           pa.array(counts), pa.array(documents)], ["lang", "source", "term", "count", "documents"])

    for batch in batches:
        texts = Numbers()
        places = [texts[text] for text in encoded(batch["text"])]
        # each text's words become numbers before the next text is split, so the words of only one are held
        numbers = [np.fromiter(map(terms.__getitem__, text.translate(TERM_BYTES).split()), np.int64) for text in texts]
        words = np.concatenate([np.empty(0, np.int64), *numbers])
        pairs, count = summed(np.repeat(np.arange(len(numbers)), [len(n) for n in numbers] or 0) << 32 | words, np.ones(len(words), np.int64))
        # each source that has a text gets its terms, as often as it has the text
        held = [(place, groups[lang, c["source"]], c["copies"]) for place, lang, copies in
                zip(places, batch["lang"].to_pylist(), batch["copies"].to_pylist(), strict=True) for c in copies]
        text, group, copies = np.array(held, np.int64).reshape(-1, 3).T
        start, stop = np.searchsorted(pairs >> 32, text), np.searchsorted(pairs >> 32, text, "right")
        times = stop - start
        at = np.repeat(start - np.cumsum(times) + times, times) + np.arange(times.sum())
        weight = np.repeat(copies, times)
        parts.append(summed(np.repeat(group, times) << 32 | pairs[at] & 0xFFFFFFFF, count[at] * weight, weight))
        if sum(len(keys) for keys, *_ in parts) > HELD_SUMS:
            yield rows()
    if parts:
        yield rows()


def term_table(documents: DataFrame, min_documents: int) -> DataFrame:
    """``lang, term, counts``: the terms that at least so many of a language's documents hold, with ``source, count`` of each user."""
    counted = map_batches(sourced_texts(documents), _count_terms, "lang string, source string, term string, count long, documents long")
    # a term's rows of all sources meet in one task, so both sums need no further exchange
    return (counted.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
            .groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "count")).alias("counts"))
            .filter(F.col("documents") >= min_documents).select("lang", "term", "counts"))


def share(count: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """One more than the smoothed count's whole parts of a thousand million."""
    rest, parts = count + 2, np.zeros(1, np.int64)
    for _ in range(SHARE_STEPS):
        rest = rest * SHARE_STEP
        parts, rest = parts * SHARE_STEP + rest // whole, rest % whole
    return parts + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


class Comparison:
    """Sums over terms for each pair of one language's sources, and each source's most telling terms."""

    def __init__(self, totals: dict[str, int], terms: int, top: int):
        self.sources = {source: n for n, source in enumerate(sorted(totals))}
        self.whole = np.array([totals[s] for s in self.sources], np.int64) + 2 * terms
        self.whole_lang = np.array([sum(totals.values()) + 2 * terms])
        size = len(self.sources)
        self.sums, self.top, self.telling = np.zeros((size, size), np.int64), top, [[] for _ in range(size)]
        absent = share(np.zeros(size, np.int64), self.whole)
        self.both_absent = distance(absent[:, None], absent)

    def add(self, terms: list[str], counts: list[list[dict]]) -> None:
        table = np.zeros((len(terms), len(self.sources)), np.int64)
        for row, found in zip(table, counts, strict=True):
            row[[self.sources[c["source"]] for c in found]] = [c["count"] for c in found]
        shares, used = share(table, self.whole), table > 0
        general = share(table.sum(1), self.whole_lang)
        for n in range(len(self.sources)):
            mine = np.flatnonzero(used[:, n])
            apart, too = distance(shares[mine], shares[mine, n, None]), used[mine]
            self.sums[n] += apart.sum(0)
            self.sums[:, n] += np.where(too, 0, apart).sum(0)
            # terms that only the other source uses are added when that one is visited
            users = len(mine) + used.sum(0) - too.sum(0)
            self.sums[n] += (len(terms) - users) * self.both_absent[n]
            above = mine[shares[mine, n] > general[mine]]
            found = zip((-distance(shares[above, n], general[above])).tolist(), [terms[i].encode() for i in above], strict=True)
            self.telling[n] = heapq.nsmallest(self.top, [*self.telling[n], *found])

    def rows(self):
        names = list(self.sources)
        for n, source in enumerate(names):
            yield from ((source, "pair", other, int(self.sums[n, k])) for k, other in enumerate(names) if k != n)
            yield from ((source, "term", term.decode(), -value) for value, term in self.telling[n])


def audit_sources(documents: DataFrame, min_documents: int = 10, top: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank`` for each source of each language.

    Part ``pair`` ranks the language's other sources by their distance, part ``term`` the ``top``
    terms that the source uses more than its language does. The sources of a language are known
    to every task; the result has a row for each pair of them, so they are few.
    """
    documents = documents.select("lang", "source", "text")
    terms = settle(term_table(documents, min_documents))
    groups = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    totals: dict[str, dict[str, int]] = defaultdict(dict)
    for row in groups.collect():
        totals[row.lang][row.source] = 0
    for row in terms.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.count").alias("n")).collect():
        totals[row.lang][row.source] = row.n
    sizes = {row.lang: row.n for row in terms.groupBy("lang").agg(F.count("*").alias("n")).collect()}

    def compare(batches):
        found: dict[str, Comparison] = {}
        for batch in batches:
            by_lang = defaultdict(list)
            for row in batch.to_pylist():
                by_lang[row["lang"]].append(row)
            for lang, rows in by_lang.items():
                if lang not in found:
                    found[lang] = Comparison(totals[lang], sizes[lang], top)
                step = max(1, TABLE_PLACES // len(totals[lang]))
                for first in range(0, len(rows), step):
                    part = rows[first:first + step]
                    found[lang].add([r["term"] for r in part], [r["counts"] for r in part])
        for lang, comparison in found.items():
            columns = list(zip(*comparison.rows(), strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(columns[0]), pa.string()), *map(pa.array, columns[:3], [pa.string()] * 3),
                                              pa.array(columns[3], pa.int64())], ["lang", "source", "part", "item", "value"])

    found = map_batches(terms, compare, "lang string, source string, part string, item string, value long")
    # languages without a kept term still have pairs
    others = groups.withColumnsRenamed({"lang": "other_lang", "source": "item"})
    pairs = groups.join(others, (F.col("lang") == F.col("other_lang")) & (F.col("source") != F.col("item"))).select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (found.unionAll(pairs).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
            .withColumn("rank", F.row_number().over(order)).filter((F.col("part") == "pair") | (F.col("rank") <= top)))
