"""Remove long word sequences that already occur earlier in the corpus, by recompression.

Naming. In rounds, runs of one symbol and then pairs of neighbouring symbols
become new symbols. A pair is joined if a hash puts its first symbol in the
left half of the alphabet and its second in the right half, so what happens to a
symbol depends only on its neighbours, and equal word sequences get the same
symbols but near their ends. New names are fingerprints of what they stand for:
every task arrives at the same name by itself, and no round has to shuffle.

Finding. Each window of ``window`` words picks the longest symbol whose making
lies wholly inside the window. Equal windows pick equal symbols, wherever they
are. Neighbouring windows mostly pick the same one and travel together as one
stretch of text: about one row for six words instead of one per window.
Sorting the rows by symbol and content brings repeats together:

- a stretch whose whole content occurred before is a repeat;
- where one symbol has stretches of different content, such as at the ends of a
  repeated passage, the first stretch of each content is compared window by
  window.

Rows are dealt out by symbol. What a task can tell from the texts it holds at once
it tells before that: later stretches of one content are repeats, and the contents
of a symbol that has several are to be compared. Of these only two go on to stand
for the symbol, so a passage found in a third of all documents overloads no task.

Defined results: a NULL text has no words; texts shorter than a window keep all
words. Texts that share a ``doc_id`` are documents of their own, in an order that
depends on the texts alone; of rows equal in both, one is the first and the others
repeat it. Rows with a NULL ``doc_id`` are kept whole and make nothing else a
repeat. An empty table gives no rows. Other columns stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import encoded, map_batches, settle
from tidemark.llm.near_dedup import STEP, mixed

ROUNDS = 4
BYTES_AT_ONCE = 1_600_000
#: Words of more bytes are hashed one by one.
LONG_WORD = 64
#: Keeps the first 0 to 8 bytes of a little-endian number.
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
NONE = np.uint64(2**64 - 1)
BEYOND = 1 << 40


class Symbols:
    """Symbols of a word sequence in order.

    ``first`` and ``last`` (exclusive) are the words a symbol stands for,
    ``low`` and ``high`` (exclusive) the words that had a say in its making.
    """

    def __init__(self, words: np.ndarray):
        self.name = words
        self.first = self.low = np.arange(len(words))
        self.last = self.high = self.first + 1

    def _replace(self, starts: np.ndarray, ends: np.ndarray, name: np.ndarray, before: np.ndarray, after: np.ndarray) -> None:
        """New symbols from those at ``starts`` to ``ends``, on which those from ``before`` to ``after`` had a say."""
        # what lies beyond either end is unknown, so no window holds it; both bounds rise from symbol to symbol
        self.low = np.where(before < 0, -1, self.low[np.maximum(before, 0)])
        self.high = np.where(after >= len(self.name), BEYOND, self.high[np.minimum(after, len(self.name) - 1)])
        self.name, self.first, self.last = name, self.first[starts], self.last[ends]

    def name_runs(self) -> None:
        """One symbol for each run of equal symbols; where a run ends depends on the symbols beside it."""
        starts = np.flatnonzero(np.concatenate([[True], self.name[1:] != self.name[:-1]]))
        ends = np.append(starts[1:], len(self.name)) - 1
        count = (ends - starts + 1).astype(np.uint64)
        name = np.where(count > 1, mixed(self.name[starts] + count * STEP), self.name[starts])
        self._replace(starts, ends, name, starts - 1, ends + 1)

    def name_pairs(self, number: int) -> None:
        """One symbol for each left symbol followed by a right one."""
        right = (mixed(self.name + np.uint64(number + 1)) >> np.uint64(63)).astype(bool)
        join = np.append(~right[:-1] & right[1:], False)  # with the symbol after it
        starts = np.flatnonzero(~np.concatenate([[False], join[:-1]]))
        ends = starts + join[starts]
        pair = ends > starts
        name = np.where(pair, mixed(mixed(self.name[starts]) * STEP + self.name[ends]), self.name[starts])
        # a symbol stays single because of the one beside it that it could have joined
        self._replace(starts, ends, name, starts - (~pair & right[starts]), ends + (~pair & ~right[starts]))


def window_hashes(words: np.ndarray, window: int) -> np.ndarray:
    out = np.zeros(max(0, len(words) - window + 1), np.uint64)
    for i in range(window):
        out = out * STEP + words[i:i + len(out)]
    return mixed(out)


class SpanHashes:
    """Hash of any span of words in constant time, from running sums of a polynomial."""

    def __init__(self, words: np.ndarray):
        power = np.full(len(words) + 1, STEP)
        power[0] = 1
        back = np.full(len(words) + 1, np.uint64(pow(int(STEP), -1, 2**64)))
        back[0] = 1
        self.back = np.cumprod(back)
        self.total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * np.cumprod(power)[:-1])])

    def of(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return mixed((self.total[last] - self.total[first]) * self.back[first] + (last - first).astype(np.uint64))


def picked_symbols(words: np.ndarray, window: int) -> np.ndarray:
    """For each window a key of the longest symbol made inside it; equal windows get equal keys.

    The key stands for all words that had a say in the symbol, which chance
    repeats far less often than the symbol alone.
    A window without one, such as within a long run, gets the key ``NONE``.
    """
    count = len(words) - window + 1
    levels = max(1, (window - 1).bit_length())
    best = np.full((levels + 1, count), NONE)
    symbols, spans = Symbols(words), SpanHashes(words)
    for number in range(ROUNDS):
        symbols.name_runs()
        symbols.name_pairs(number)
        # the windows that hold all that made a symbol begin from start to stop
        start, stop = np.maximum(symbols.high - window, 0), np.minimum(symbols.low, count - 1)
        seen = stop >= start
        start, stop, width = start[seen], stop[seen], (stop - start + 1)[seen]
        length = np.minimum(symbols.last - symbols.first, 255)[seen].astype(np.uint64)
        key = (np.uint64(255) - length) << np.uint64(56) | spans.of(symbols.low[seen], symbols.high[seen]) >> np.uint64(8)
        level = np.log2(width).astype(int)
        for k in range(levels + 1):  # two spans of a power of two cover each range
            of = level == k
            np.minimum.at(best[k], start[of], key[of])
            np.minimum.at(best[k], stop[of] - (1 << k) + 1, key[of])
    for k in range(levels, 0, -1):
        half = 1 << (k - 1)
        np.minimum(best[k - 1], best[k], out=best[k - 1])
        np.minimum(best[k - 1][half:], best[k][:-half], out=best[k - 1][half:])
    return best[0]


def stretches(words: np.ndarray, inside: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """``start, count, key, content`` of runs of windows that picked the same symbol.

    ``inside`` marks windows that lie in one document. Runs hold at most
    ``window`` windows, so the first and last one together cover all their text.
    """
    key, hashed = picked_symbols(words, window), window_hashes(words, window)
    key = np.where(key == NONE, hashed, key)
    turn = np.concatenate([[True], (key[1:] != key[:-1]) | (inside[1:] != inside[:-1])])
    for period in range(1, window):  # text that repeats itself at once: no stretch may hold equal windows
        turn[period:] |= hashed[period:] == hashed[:-period]
    place = np.arange(len(key))
    turn |= (place - np.maximum.accumulate(np.where(turn, place, 0))) % window == 0
    start = np.flatnonzero(turn)
    count = np.diff(start, append=len(key))
    use = inside[start]
    start, count = start[use], count[use]
    content = mixed(hashed[start] * STEP + hashed[start + count - 1] + count.astype(np.uint64))
    return start, count, key[start], content


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and its hash; ``data`` begins with a blank and ends with eight."""
    raw = np.frombuffer(data, np.uint8)
    blank = (raw == 32) | (raw - np.uint8(9) < 5)
    turns = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    start, length = turns[::2], turns[1::2] - turns[::2]
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))  # the eight bytes from each place on
    value = length.astype(np.uint64)
    for at in range(0, min(length.max(initial=0), LONG_WORD), 8):
        rest = np.flatnonzero(length > at)
        part = eight[start[rest] + at] & FIRST_BYTES[np.minimum(length[rest] - at, 8)]
        value[rest] = mixed(mixed(value[rest] * STEP ^ part))
    for n in np.flatnonzero(length > LONG_WORD):
        value[n] = xxhash.xxh64_intdigest(data[start[n]:start[n] + length[n]])
    return start, value


def _hashed(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Groups of texts as ``numbers, words, owner``: one hash per word, and a unique one after each text."""
    first = size = 0
    for stop, text in enumerate(texts, 1):
        size += len(text) + 1
        if size > BYTES_AT_ONCE or stop == len(texts):
            numbers, group = np.arange(first, stop), texts[first:stop]
            start, value = word_hashes(b"".join([b" ", b" ".join(group), b" " * 8]))
            ends = np.cumsum([len(t) + 1 for t in group])
            counts = np.diff(np.searchsorted(start, ends), prepend=0)
            owner = np.repeat(np.arange(len(group)), counts + 1)
            words, mark = np.empty(len(owner), np.uint64), np.zeros(len(owner), bool)
            mark[np.cumsum(counts + 1) - 1] = True
            words[mark], words[~mark] = mixed(numbers.astype(np.uint64) + np.uint64(1)), value
            yield numbers, words, owner
            first, size = stop, 0


def with_version(documents: DataFrame) -> DataFrame:
    """Adds ``__version``, which tells texts of one ``doc_id`` apart.

    It is 0 for a ``doc_id`` that only one row has, and so takes no space in most
    tables. Rows without a ``doc_id`` get one too, which spreads them over tasks.
    """
    shared = settle(documents.filter(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").alias("__shared")).agg(F.count("*").alias("__rows"))
                    .filter("__rows > 1").select("__shared"))
    version = F.when(F.col("__shared").isNull() & F.col("doc_id").isNotNull(), F.lit(0)).otherwise(F.xxhash64(F.col("text").cast("string")))
    return documents.join(shared, F.col("doc_id") == F.col("__shared"), "left").withColumn("__version", version.cast("long")).drop("__shared")


def told_at_once(symbol: np.ndarray, content: np.ndarray, *place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What some stretches tell about each other: masks of rows that are ``copies``, ``repeats`` or to ``compare``.

    Copies are equal in place as well. Two contents of a symbol are left untold,
    so that its stretches elsewhere are compared too.
    """
    copies, repeats, compare = np.zeros((3, len(symbol)), bool)
    order = np.argsort(symbol)
    same = symbol[order[1:]] == symbol[order[:-1]]
    order = order[np.append(same, False) | np.append(False, same)] if len(order) else order
    if len(order):
        order = order[np.lexsort([column[order] for column in (*place[::-1], content, symbol)])]

        def as_before(*columns):
            return np.append(False, np.logical_and.reduce([c[order[1:]] == c[order[:-1]] for c in columns]))

        again = as_before(symbol, content)
        copies[order] = copy = again & as_before(*place)
        repeats[order] = again & ~copy
        number = np.cumsum(~again)
        compare[order] = ~again & (number - np.maximum.accumulate(np.where(as_before(symbol), 0, number)) > 1)
    return copies, repeats, compare


def text_stretches(documents: DataFrame, window: int) -> DataFrame:
    """``symbol, content, doc_id, version, start, count, repeat`` of every stretch of all documents.

    ``repeat`` is NULL where other texts have a say.
    """
    def cut(batches):
        for batch in batches:
            ids, versions = batch["doc_id"].to_numpy(), batch["version"].to_numpy()
            for numbers, words, owner in _hashed(encoded(batch["text"])):
                if len(words) <= window:
                    continue
                offset = np.searchsorted(owner, np.arange(len(numbers)))
                # the last word of a text's part is the mark behind it
                inside = owner[:len(words) - window + 1] == np.append(owner, -1)[window:][:len(words) - window + 1]
                start, count, key, content = stretches(words, inside, window)
                own = owner[start]
                row, start = numbers[own], start - offset[own]
                copies, repeats, compare = told_at_once(key, content, ids[row], versions[row], start)
                found = pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(content.view(np.int64)),
                     pa.array(ids[row]), pa.array(versions[row]), pa.array(start.astype(np.int32)),
                     pa.array(count.astype(np.int32)), pa.array(repeats, mask=~(repeats | compare))],
                    ["symbol", "content", "doc_id", "version", "start", "count", "repeat"])
                yield found.filter(pa.array(~copies)) if copies.any() else found

    return map_batches(documents.select("doc_id", "version", "text"), cut,
                       "symbol long, content long, doc_id long, version long, start int, count int, repeat boolean")


def _sort_out(batches):
    """Of sorted stretches, tell repeats from those to compare by window.

    Keeps no more than one row: the first stretch of a symbol waits until
    another content of that symbol turns up. Stretches
    equal in place as well come from rows that are in the table more than once,
    and count as one.
    """
    symbol = content = place = None
    waiting: pa.RecordBatch | None = None
    for batch in batches:
        known = batch["repeat"].is_valid()
        if batch["repeat"].null_count < len(batch):
            told = batch.filter(known)
            yield _told(told, told["repeat"].to_numpy(zero_copy_only=False))
            batch = batch.filter(pc.invert(known))
        if not len(batch):
            continue
        places = [batch[c].to_numpy() for c in ("symbol", "content", "doc_id", "version", "start")]
        copy = np.append([place == [p[0] for p in places]], np.logical_and.reduce([p[1:] == p[:-1] for p in places]))
        place = [p[-1] for p in places]
        if copy.any():
            batch = batch.filter(pa.array(~copy))
            if not len(batch):
                continue
        names, contents = batch["symbol"].to_numpy(), batch["content"].to_numpy()
        same = np.concatenate([[names[0] == symbol], names[1:] == names[:-1]])
        repeat = same & np.concatenate([[contents[0] == content], contents[1:] == contents[:-1]])
        # rows that open a new content of a symbol, and among them the first of each symbol
        new = np.flatnonzero(~repeat)
        heads = ~same[new]
        alone = heads & np.append(heads[1:], False)  # the next new row opens another symbol
        compare = np.zeros(len(names), bool)
        compare[new[~alone]] = True
        if waiting is not None and len(new):
            if not heads[0]:
                yield _told(waiting, np.zeros(1, bool))
            waiting = None
        if len(new) and heads[-1]:
            compare[new[-1]] = False
            waiting = batch.slice(int(new[-1]), 1)
        use = compare | repeat
        yield _told(batch.filter(pa.array(use)), repeat[use])
        symbol, content = names[-1], contents[-1]


def _told(batch: pa.RecordBatch, repeat: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([batch[c] for c in ("symbol", "doc_id", "version", "start", "count")] + [pa.array(repeat)],
                                      ["symbol", "doc_id", "version", "start", "count", "repeat"])


def _listed(column: pa.ListArray, *fields: str) -> tuple[np.ndarray, ...]:
    """Where each row's structs begin and end among all of them, and their fields; a NULL list has none."""
    sizes, structs = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False), column.flatten()
    return np.append(0, np.cumsum(sizes)), *(structs.field(f).to_numpy(zero_copy_only=False) for f in fields)


def _windows(window: int):
    def cut(batches):
        for batch in batches:
            ids, versions = batch["doc_id"].to_numpy(), batch["version"].to_numpy()
            ends, *found = _listed(batch["stretches"], "symbol", "start", "count")
            for numbers, words, owner in _hashed(encoded(batch["text"])):
                hashed = window_hashes(words, window)
                symbol, start, count = (f[ends[numbers[0]]:ends[numbers[-1] + 1]] for f in found)
                own = np.repeat(np.repeat(np.arange(len(numbers)), np.diff(ends)[numbers]), count)
                at = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
                offset = np.searchsorted(owner, np.arange(len(numbers)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(symbol, count)), pa.array(hashed[at + offset[own]].view(np.int64)),
                     pa.array(ids[numbers[own]]), pa.array(versions[numbers[own]]), pa.array(at.astype(np.int32))],
                    ["symbol", "content", "doc_id", "version", "start"])
    return cut


def told_stretches(texts: DataFrame, window: int) -> DataFrame:
    """``symbol, doc_id, version, start, count, repeat``: stretches that are repeats, and others to compare by window."""
    # told ones need no others, so they are spread evenly
    group = F.when(F.col("repeat").isNull(), F.col("symbol")).otherwise(F.col("doc_id").bitwiseXOR(F.col("start").cast("long")))
    dealt = text_stretches(texts, window).repartition(group).sortWithinPartitions("symbol", "content", "doc_id", "version", "start")
    return map_batches(dealt, _sort_out, "symbol long, doc_id long, version long, start int, count int, repeat boolean")


def repeated_stretches(documents: DataFrame, window: int) -> DataFrame:
    """``doc_id, version, start, count``: runs of windows whose words also start earlier in the corpus."""
    texts = documents.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("__version").alias("version"), F.col("text").cast("string").alias("text"))
    told = settle(told_stretches(texts, window))
    unsure = (told.filter(~F.col("repeat")).groupBy("doc_id", "version")
              .agg(F.collect_list(F.struct("symbol", "start", "count")).alias("stretches")))
    held = texts.join(unsure.hint("shuffle_hash"), ["doc_id", "version"]).select("doc_id", "version", "text", "stretches")
    windows = settle(map_batches(held, _windows(window), "symbol long, content long, doc_id long, version long, start int"))
    place = F.struct("doc_id", "version", "start")
    firsts = settle(windows.groupBy("symbol", "content").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                    .filter(F.col("first") < F.col("last")).select("symbol", "content", "first"))
    later = windows.join(firsts, ["symbol", "content"]).filter(place > F.col("first")).select("doc_id", "version", "start", F.lit(1).alias("count"))
    return told.filter("repeat").select("doc_id", "version", "start", "count").unionByName(later)


def remove_repeats(documents: DataFrame, window: int = 20) -> DataFrame:
    """The documents with repeated passages cut from ``text``, plus ``n_words`` and ``n_removed``.

    A word goes if a run of ``window`` words around it also starts earlier: in a
    smaller ``doc_id``, or earlier in the same document. What is left is joined by
    single spaces.
    """
    documents = with_version(documents.drop("n_words", "n_removed"))
    repeats = (repeated_stretches(documents, window).groupBy(F.col("doc_id").alias("__repeated_in"), F.col("version").alias("__repeated_version"))
               .agg(F.collect_list(F.struct("start", "count")).alias("__repeats")))
    same = Window.partitionBy("doc_id", "__version").orderBy("__version")
    rest = documents.withColumn("text", F.col("text").cast("string"))
    numbered = rest.withColumn("__again", F.col("doc_id").isNotNull() & (F.row_number().over(same) > 1))
    joined = numbered.join(repeats.hint("shuffle_hash"), (F.col("doc_id") == F.col("__repeated_in")) & (F.col("__version") == F.col("__repeated_version")),
                           "left").drop("__repeated_in", "__repeated_version", "__version")

    def cut(batches):
        for batch in batches:
            texts, totals, removed = [], [], []
            ends, starts, counts = _listed(batch["__repeats"], "start", "count")
            for n, (text, again) in enumerate(zip(encoded(batch["text"]), batch["__again"].to_pylist(), strict=True)):
                kept = words = text.split()
                start, count = starts[ends[n]:ends[n + 1]], counts[ends[n]:ends[n + 1]]
                if again and len(words) >= window:  # every window is in the first of these rows
                    kept = []
                elif len(start):
                    gone = np.zeros(len(words) + 1, np.int64)
                    np.add.at(gone, start, 1)
                    np.add.at(gone, start + count - 1 + window, -1)
                    kept = list(compress(words, (np.cumsum(gone)[:-1] == 0).tolist()))
                texts.append(b" ".join(kept))
                totals.append(len(words))
                removed.append(len(words) - len(kept))
            place = batch.schema.get_field_index("text")
            yield (batch.set_column(place, "text", pa.array(texts, pa.binary()).cast(pa.string())).drop_columns(["__repeats", "__again"])
                   .append_column("n_words", pa.array(totals, pa.int64())).append_column("n_removed", pa.array(removed, pa.int64())))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.drop("__version").schema)
    return map_batches(joined, cut, f"{schema}, n_words long, n_removed long")
