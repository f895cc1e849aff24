"""Group near-duplicate documents by min-max hashing of their word shingles.

Each hash function gives two signature values, the smallest and the largest
hash of a document's shingles. Both agree between two documents with a
probability equal to their Jaccard similarity, so half as many hash functions
make a signature of the same length. Values are banded; documents that share
a band are candidates, and every link is confirmed on the full shingle sets.

Documents with equal sets are folded into one before anything is compared.
A bucket of near copies may still be very large, so its pairs are never listed
as such. In each round a document is compared with one pivot of its buckets
that isn't in its own group yet, and groups that link are joined. Once a round
leaves more than a quarter of the pairs between different groups, the documents in them
are dealt into blocks of bounded size, and tasks compare every two blocks
that share a bucket. They return only which groups belong together, and
documents of a group that fills blocks by itself aren't compared with each other, so
no candidate link between groups is lost and no list of pairs is made.

With 30 bands of 5 values, a pair at the similarity of 0.8 is missed with a
probability below 0.00001; more similar pairs are missed less.

Defined results: documents without words, or with a NULL ``doc_id``, link with
nothing and are kept. Rows that repeat a ``doc_id`` share its group. Further
columns are ignored.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import encoded, map_batches, settle
from tidemark.llm.components import components

BANDS, BAND_VALUES = 30, 5
HASHES = BANDS * BAND_VALUES // 2
_random = np.random.default_rng(20)
FACTORS = _random.integers(0, 2**63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _random.integers(0, 2**63, HASHES, np.uint64)
STEP = np.uint64(0x9E3779B97F4A7C15)
ROWS_AT_ONCE = 4096
CACHED_WORDS = 600_000
#: Shingles of the documents in one block.
BLOCK_SHINGLES = 1 << 18


class WordHashes(dict):
    """64-bit hash of each word, remembered."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(29))) * STEP
    return values ^ (values >> np.uint64(32))


def shingles(text: bytes, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``size`` words, or of all its words if it has fewer."""
    words = text.lower().split()  # bytes: parts at ASCII blanks and lowers A-Z only
    if not words:
        return np.empty(0, np.uint64)
    if len(hashes) > CACHED_WORDS:
        hashes.clear()
    one = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(one))
    runs = np.full(len(one) - size + 1, size, np.uint64)
    for i in range(size):
        runs = runs * STEP + one[i:len(one) - size + 1 + i]
    return np.unique(mixed(runs))


def bands(shingle_set: np.ndarray) -> np.ndarray:
    """The band keys of a non-empty set."""
    low, high = np.full(HASHES, 2**64 - 1, np.uint64), np.zeros(HASHES, np.uint64)
    for first in range(0, len(shingle_set), ROWS_AT_ONCE):
        hashed = (shingle_set[first:first + ROWS_AT_ONCE, None] ^ OFFSETS) * FACTORS
        np.minimum(low, hashed.min(0), out=low)
        np.maximum(high, hashed.max(0), out=high)
    values = np.concatenate([low, high]).reshape(BANDS, BAND_VALUES)
    key = np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_VALUES):
        key = mixed(key * STEP + values[:, i])
    return key.view(np.int64)


def signatures(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, n, content, bands``: set size, a 128-bit hash of the set and its band keys."""
    def sign(batches):
        hashes = WordHashes()
        for batch in batches:
            sizes, contents, keys = [], [], []
            for text, known in zip(encoded(batch["text"]), batch["doc_id"].is_valid().to_pylist(), strict=True):
                found = shingles(text, shingle_words, hashes)
                linkable = known and len(found) > 0
                sizes.append(len(found))
                contents.append(xxhash.xxh3_128_digest(found.tobytes()) if linkable else None)
                keys.append(bands(found) if linkable else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n", "content", "bands"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_batches(texts, sign, "doc_id long, n long, content binary, bands array<long>")


def confirmed(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets reach the similarity."""
    def compare(batches):
        hashes = WordHashes()
        last, other = None, None
        for batch in batches:
            good = []
            for a, b in zip(encoded(batch["text_a"]), encoded(batch["text_b"]), strict=True):
                if b != last:
                    last, other = b, shingles(b, shingle_words, hashes)
                one = shingles(a, shingle_words, hashes)
                union = len(np.union1d(one, other))
                good.append(100 * (len(one) + len(other) - union) >= percent * union)
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return map_batches(pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b"), compare, "a long, b long")


def group_near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Per document ``doc_id, n_shingles, component_id, kept``.

    Documents link if their sets of ``shingle_words``-word shingles share at
    least ``percent`` of a hundred parts of their union; ``component_id`` is the
    smallest ``doc_id`` that links lead to, and that document is kept.
    """
    signed = settle(signatures(documents, shingle_words))
    copies = settle(signed.filter(F.col("content").isNotNull()).groupBy("content")
                    .agg(F.min("doc_id").alias("first"), F.count("*").alias("rows")).filter(F.col("rows") > 1).select("content", "first"))
    distinct = signed.join(copies, "content", "left").filter(F.col("first").isNull() | (F.col("first") == F.col("doc_id")))
    entries = distinct.select(F.explode("bands").alias("key"), F.col("doc_id").alias("id"), "n")
    crowded = settle(entries.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most"))
                     .filter(F.col("least") < F.col("most")).select("key"))
    buckets = settle(entries.join(crowded, "key"))
    groups = _join_groups(buckets, documents, shingle_words, percent)

    placed = (signed.select("doc_id", "n", "content").join(copies, "content", "left")
              .select("doc_id", "n", F.coalesce("first", "doc_id").alias("id")))
    component = F.coalesce("label", "id")
    return placed.join(groups, "id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def _join_groups(buckets: DataFrame, documents: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``id, label`` of all documents in ``buckets``; the label is the group's smallest id."""
    ids = settle(buckets.select("id").distinct())
    texts = settle(documents.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text")).join(ids, "id"))
    labels = ids.select("id", F.col("id").alias("label"))
    before = None
    for number in count():
        placed = settle(buckets.join(labels, "id"))
        mixed_buckets = _mixed(placed)
        if (left := mixed_buckets.agg(F.sum("pairs")).first()[0] or 0) == 0:
            break
        last = before is not None and 4 * left > before
        before = left
        rest = settle(placed.join(mixed_buckets.select("key"), "key"))
        if last:
            ends = settle(_compare_blocks(_paired_blocks(rest).join(texts, "id"), shingle_words, percent))
        else:
            links = settle(confirmed(_pivot_pairs(rest, percent, number), texts, shingle_words, percent))
            ends = (links.join(labels.toDF("a", "label_a"), "a").join(labels.toDF("b", "label_b"), "b")
                    .select(F.col("label_a").alias("a"), F.col("label_b").alias("b")))
        if not ends.isEmpty():
            moved = components(ends)
            labels = settle(labels.join(moved, F.col("label") == F.col("node"), "left")
                            .select("id", F.coalesce("root", "label").alias("label")))
        if last:
            break
    return labels


def _mixed(placed: DataFrame) -> DataFrame:
    """Buckets that hold several groups, with the number of pairs between different groups."""
    sizes = placed.groupBy("key", "label").agg(F.count("*").alias("rows")).groupBy("key").agg(
        F.sum("rows").alias("all"), F.sum(F.col("rows") * F.col("rows")).alias("own"))
    return settle(sizes.filter(F.col("own") < F.col("all") * F.col("all"))
                  .select("key", ((F.col("all") * F.col("all") - F.col("own")) / 2).alias("pairs")))


def _similar_sizes(n, other, percent: int):
    """Sets that differ more than this in size can't reach the similarity."""
    return 100 * F.least(n, other) >= percent * F.greatest(n, other)


def _pivot_pairs(rest: DataFrame, percent: int, number: int) -> DataFrame:
    """For each document one pivot in another group: a bucket's first document in an order that changes by round."""
    order = F.col("id") if number == 0 else F.xxhash64(F.lit(number), "id")
    pivots = settle(rest.groupBy("key").agg(F.min(F.struct(order.alias("order"), "id", "n", "label")).alias("pivot")))
    chosen = F.min(F.struct(F.col("pivot.order"), F.col("pivot.id").alias("id")))
    return (rest.join(pivots, "key")
            .filter((F.col("label") != F.col("pivot.label")) & _similar_sizes(F.col("n"), F.col("pivot.n"), percent))
            .groupBy(F.col("id").alias("a")).agg(chosen.alias("with")).select("a", F.col("with.id").alias("b")))


def _paired_blocks(rest: DataFrame) -> DataFrame:
    """``left, right, id, label``: the documents of every two blocks that share a bucket and may hold a link between groups."""
    # documents near each other should share a block: they get the smallest id that two steps over buckets lead to
    near = rest.select("key", "id", F.col("id").alias("cell"))
    for _ in range(2):
        low = near.groupBy("key").agg(F.min("cell").alias("low"))
        cells = near.join(low, "key").groupBy("id").agg(F.min("low").alias("cell"))
        near = settle(rest.select("key", "id").join(cells, "id"))
    members = rest.select("id", "n", "label").distinct().join(near.select("id", "cell").distinct(), "id")
    # a group that fills a block gets blocks of its own, which need no look inside
    sizes = members.groupBy("cell", "label").agg(F.sum("n").alias("shingles"))
    own = settle(sizes.withColumn("only", F.when(F.col("shingles") >= BLOCK_SHINGLES, F.col("label"))))
    parts = own.groupBy("cell", "only").agg(F.ceil(F.sum("shingles") / BLOCK_SHINGLES).alias("parts"))
    dealt = members.join(own.drop("shingles"), ["cell", "label"]).join(
        parts.select(F.col("cell").alias("of"), F.col("only").alias("of_only"), "parts"), (F.col("cell") == F.col("of")) & F.col("only").eqNullSafe(F.col("of_only")))
    blocks = settle(dealt.select("id", "label", "only", F.xxhash64("cell", F.coalesce("only", F.lit(-1)), F.pmod(F.xxhash64("id"), "parts")).alias("block")))

    spots = settle(near.select("key", "id").join(blocks, "id").select("key", "block", "only").distinct())
    pairs = (spots.withColumnRenamed("block", "left").join(spots.select("key", F.col("block").alias("right"), F.col("only").alias("right_only")), "key")
             .filter((F.col("left") <= F.col("right")) & ~F.coalesce(F.col("only") == F.col("right_only"), F.lit(False))).select("left", "right").distinct())
    sides = pairs.select("*", F.explode(F.array_distinct(F.array("left", "right"))).alias("block"))
    return settle(sides.join(blocks, "block").select("left", "right", "id", "label"))


def _compare_blocks(blocks: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``a, b``: labels of groups that a link joins, as few as connect them."""
    def compare(group: pa.Table) -> pa.Table:
        hashes = WordHashes()
        sets = [shingles(text, shingle_words, hashes) for text in encoded(group["text"].combine_chunks())]
        labels = group["label"].to_numpy()
        size, bits = np.array([len(s) for s in sets]), shared_bits(sets)
        root, links = labels.copy(), []
        for i in range(len(sets)):
            others = i + 1 + np.flatnonzero(root[i + 1:] != root[i])
            common = np.bitwise_count(bits[others] & bits[i]).sum(1, dtype=np.int64)
            linked = others[100 * common >= percent * (size[others] + size[i] - common)]
            for other in np.unique(root[linked]).tolist():
                links.append((int(root[i]), other))
                root[root == other] = root[i]
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return blocks.groupBy("left", "right").applyInArrow(compare, "a long, b long")


def shared_bits(sets: list[np.ndarray]) -> np.ndarray:
    """A row of bits for each set, with one place for each value that several sets hold."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, value, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    place, use = (np.cumsum(shared) - 1)[value], shared[value]
    bits = np.zeros((len(sets), int(shared.sum()) // 64 + 1), np.uint64)
    np.bitwise_or.at(bits, (owner[use], place[use] >> 6), np.uint64(1) << (place[use] & 63).astype(np.uint64))
    return bits


def keep_one_of_each(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near duplicates of one with a smaller ``doc_id``, with all their columns."""
    groups = group_near_duplicates(documents, shingle_words, percent)
    extra = groups.filter(~F.col("kept")).select(F.col("doc_id").alias("extra_id")).distinct()
    return documents.join(extra, documents["doc_id"] == extra["extra_id"], "left_anti")
