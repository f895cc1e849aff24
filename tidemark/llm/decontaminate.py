"""Find benchmark passages in documents with Wu-Manber multi-pattern search over words.

A benchmark item is cut into windows of consecutive words. All windows of one
length form a search: a shift table keyed by blocks of two words says how far
the scan may jump, so in ordinary text it looks at about one word in nine;
where the shift is 0, the bucket of that suffix block holds the windows to
compare.

Windows are broadcast in blocks of a bounded number. A benchmark of any size
works: each further block is one more pass over the documents, and the hits of
all passes are merged per document.

Defined results: a NULL or wordless text has no words and no hits; a NULL or
wordless item matches nothing; an item with a NULL id marks words but is not
listed; repeated items count once; rows that repeat a ``doc_id`` are merged
into one result. Further columns are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import encoded, map_batches, words_of

WINDOWS_PER_PASS = 200_000
RESULT = "doc_id {}, n_words long, spans array<struct<start:int,end:int>>, items array<string>"


class WindowSearch:
    """Wu-Manber search for word windows that all have ``length`` words."""

    def __init__(self, length: int, windows: Iterable[tuple[tuple[bytes, ...], str | None]]):
        self.length, self.block = length, min(2, length)
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = defaultdict(dict)
        for window, item in windows:
            for end in range(self.block, length + 1):
                block = window[end - self.block:end]
                self.shift[block] = min(self.shift.get(block, length), length - end)
            self.buckets[window[-self.block:]].setdefault(window, set()).update([] if item is None else [item])

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """Start of each occurrence, ascending, with the items that hold the window."""
        length, block, shift = self.length, self.block, self.shift
        jump, end, n = length - block + 1, length, len(words)
        while end <= n:
            suffix = tuple(words[end - block:end])
            step = shift.get(suffix, jump)
            if step == 0:
                items = self.buckets[suffix].get(tuple(words[end - length:end]))
                if items is not None:
                    yield end - length, items
                step = 1
            end += step


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of half-open spans as disjoint ascending spans."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Distinct ``window, item``: each item's windows, or the whole item where it is shorter."""
    def cut(batches):
        for batch in batches:
            rows = []
            for text, item in zip(encoded(batch["text"]), batch["item"].to_pylist(), strict=True):
                words = words_of(text)
                rows += [(b" ".join(words[i:i + window_words]), item)
                         for i in range(max(1, len(words) - window_words + 1)) if words]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())],
                ["window", "item"])

    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text"))
    return map_batches(items, cut, "window binary, item string").distinct()


def find_passages(documents: DataFrame, benchmark: DataFrame, window_words: int = 10,
                  windows_per_pass: int = WINDOWS_PER_PASS) -> DataFrame:
    """Per document ``doc_id, n_words, spans, items``.

    ``spans`` are the disjoint word ranges ``[start, end)`` covered by
    benchmark windows; ``items`` lists the benchmark items found, sorted as
    strings.
    """
    spark = documents.sparkSession
    windows = benchmark_windows(benchmark, window_words).persist()
    passes = max(1, ceil(windows.count() / windows_per_pass))
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    found = None
    for number in range(passes):
        block = windows.filter(F.pmod(F.xxhash64("window", "item"), F.lit(passes)) == number).collect()
        one = _scan(texts, spark.sparkContext.broadcast([(bytes(r.window), r.item) for r in block]))
        found = one if found is None else found.unionAll(one)
    windows.unpersist()
    hits = found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return map_batches(hits, _merge_spans, RESULT.format(texts.schema["doc_id"].dataType.simpleString()))


def _merge_spans(batches):
    """Union of the spans that several passes found."""
    for batch in batches:
        spans = [merged((s["start"], s["end"]) for s in row) for row in batch["spans"].to_pylist()]
        yield batch.set_column(2, "spans", span_array(spans))


def span_array(rows: list[list[tuple[int, int]]]) -> pa.Array:
    return pa.array([[{"start": a, "end": b} for a, b in row] for row in rows],
                    pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))


def _scan(texts: DataFrame, block) -> DataFrame:
    def scan(batches):
        by_length = defaultdict(list)
        for window, item in block.value:
            words = tuple(window.split(b" "))
            by_length[len(words)].append((words, item))
        searches = [WindowSearch(length, windows) for length, windows in by_length.items()]
        for batch in batches:
            counts, spans, items = [], [], []
            for text in encoded(batch["text"]):
                words = words_of(text)
                found = [(start, start + s.length, held) for s in searches for start, held in s.matches(words)]
                counts.append(len(words))
                spans.append(merged((a, b) for a, b, _ in found))
                items.append(sorted(set().union(*(held for _, _, held in found))))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), span_array(spans),
                 pa.array(items, pa.list_(pa.string()))], ["doc_id", "n_words", "spans", "items"])

    return map_batches(texts, scan, RESULT.format(texts.schema["doc_id"].dataType.simpleString()))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """The documents without any benchmark passage, with all their columns."""
    hit = find_passages(documents, benchmark, window_words).filter(F.size("spans") > 0).select(F.col("doc_id").alias("hit_id"))
    return documents.join(hit, documents["doc_id"].eqNullSafe(hit["hit_id"]), "left_anti")
