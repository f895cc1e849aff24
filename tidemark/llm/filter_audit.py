"""Count what quality filters remove from a corpus, alone and in every order of applying them.

Documents arrive as a stream of files, a number of them per micro-batch. Each one
is checked once; the filters it fails form a mask, and what is kept per source is
the number of documents with each mask. Four filters look at one text
only. The fifth asks whether a document with a smaller number has the same text,
which may still arrive: keyed state remembers each text's smallest number so far, and
when a smaller one comes, the document counted as the first is taken back from the
counters and counted anew as a copy. A few texts share one state, since calling
Python for each text alone would cost more than checking it.

Tasks fold their own rows before they shuffle: a text with very many copies sends
one row per task to its state, and everything that is already decided is sent as sums.

The counters answer every question about orders: a filter removes, after others, the
documents whose mask has its bit and none of theirs.

Defined results: NULL texts read as empty, NULL sources as an empty string; a document
without ``doc_id`` is no copy and has none; rows that repeat a ``doc_id`` and its text are each
other's equals, not copies; documents with several labels are good or toxic if one of them says
so; an empty table gives no rows. Further columns are ignored.
"""

from __future__ import annotations

import json
from collections import Counter
from itertools import permutations
from math import factorial

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark.llm.common import encoded, map_batches
from tidemark.session import run_folder

FILTERS = "ABCDE"
SHORT, REPETITIVE, SHOUTING, SYMBOLS, COPY = (1 << n for n in range(len(FILTERS)))
CAPITALS = bytes(range(65, 91))
INNER_BYTES = bytes(range(128, 192))  # all bytes of a character but its first
SYMBOL_BYTES = b"#$%&*|"
FOLDED = ["text_hash", "doc_id", "source", "fails", "good", "toxic", "count"]
COUNTER = "source string, fails int, good boolean, toxic boolean, count long"
#: Texts that a task folds before it sends them on.
FOLDED_TEXTS = 100_000


def failed(text: bytes) -> int:
    """The mask of the filters that a text fails by itself."""
    words = text.split()  # bytes: parts at ASCII blanks
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return (SHORT * (len(words) < 50) | REPETITIVE * (100 * len(set(words)) < 65 * len(words))
            | SHOUTING * (100 * capitals > 5 * len(text.translate(None, INNER_BYTES)))
            | SYMBOLS * (len(text.translate(None, SYMBOL_BYTES)) < len(text)))


def _check(batches):
    for batch in batches:
        texts = encoded(batch["text"])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["source"], pa.array(map(xxhash.xxh3_128_digest, texts), pa.binary()), pa.array(map(failed, texts), pa.int32())],
            ["doc_id", "source", "text_hash", "fails"])


def _fold(batches):
    """One row per text for its first document here, without a count, and sums of all that is known.

    A document counts as the first of its text unless this task has a smaller one; the state of the text corrects that.
    """
    counts: Counter = Counter()
    firsts: dict[bytes, tuple[int, Counter]] = {}

    def rows():
        keys, ids, counters = [], [], []
        for text, (number, held) in firsts.items():
            for counter, count in held.items():
                keys.append(text)
                ids.append(number)
                counters.append((*counter, count))
                counts[counter] += count
        for counter, count in counts.items():
            keys.append(repr(counter).encode())
            ids.append(None)
            counters.append((*counter, count))
        source, fails, good, toxic, count = zip(*counters, strict=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.binary()), pa.array(ids, pa.int64()), pa.array(source, pa.string()), pa.array(fails, pa.int32()),
             pa.array(good), pa.array(toxic), pa.array(count, pa.int64())], FOLDED)
        counts.clear()
        firsts.clear()

    for batch in batches:
        for number, source, text, fails, good, toxic in zip(*(batch[c].to_pylist() for c in (
                "doc_id", "source", "text_hash", "fails", "good", "toxic")), strict=True):
            counter = source, fails, good, toxic
            if number is None:
                counts[counter] += 1
                continue
            first, held = firsts.get(text, (None, None))
            if first is None or number < first:
                for (*earlier, mask, is_good, is_toxic), count in (held or {}).items():
                    counts[(*earlier, mask | COPY, is_good, is_toxic)] += count
                firsts[text] = number, Counter([counter])
            elif number == first:
                held[counter] += 1
            else:
                counts[source, fails | COPY, good, toxic] += 1
        if len(firsts) > FOLDED_TEXTS:
            yield from rows()
    if firsts or counts:
        yield from rows()


def _correct(_, parts, state: GroupState):
    """Take documents back that were counted as the first of their text and are not."""
    firsts = json.loads(state.get[0]) if state.exists else {}
    changes, seen = [], len(firsts)
    for part in parts:
        for text, number, source, fails, good, toxic, count in zip(*(part[c].tolist() for c in FOLDED), strict=True):
            counter = [source, fails, good, toxic, count]
            if pd.isna(number):  # a sum that needs no correction
                changes.append(counter)
                continue
            first, held = firsts.get(key := text.hex(), (number, []))
            if number > first:
                late = [counter]
            else:
                late = held if number < first else []
                firsts[key] = int(number), ([] if number < first else held) + [counter]
            for source, fails, good, toxic, count in late:
                changes += [(source, fails, good, toxic, -count), (source, fails | COPY, good, toxic, count)]
    if firsts or seen:
        state.update((json.dumps(firsts),))
    if changes:
        yield pd.DataFrame(changes, columns=FOLDED[2:])


def count_failures(documents: DataFrame, labels: DataFrame, states: int = 1 << 20) -> DataFrame:
    """``source, fails, good, toxic, count``: the documents of each source that fail the same filters.

    ``documents`` is a stream; all that is there when the call begins is processed.
    ``states`` is the number of states that texts are dealt to, best a sixteenth of their number.
    """
    labels = labels.groupBy("doc_id").agg(F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
                             F.col("text").cast("string").alias("text"))
    checked = map_batches(texts, _check, "doc_id long, source string, text_hash binary, fails int")
    labelled = checked.join(labels, "doc_id", "left").select("doc_id", "source", "text_hash", "fails", *(
        F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("good", "toxic")))
    folded = map_batches(labelled, _fold, f"text_hash binary, doc_id long, {COUNTER}")
    dealt = folded.withColumn("state", F.pmod(F.xxhash64("text_hash"), F.lit(states)))
    changes = dealt.groupBy("state").applyInPandasWithState(
        _correct, COUNTER, "firsts string", "append", GroupStateTimeout.NoTimeout)
    folder = run_folder(documents.sparkSession, "filters")
    (changes.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{folder}/progress")
     .trigger(availableNow=True).start(f"{folder}/changes").awaitTermination())
    return (documents.sparkSession.read.schema(COUNTER).parquet(f"{folder}/changes")
            .groupBy("source", "fails", "good", "toxic").agg(F.sum("count").alias("count")).filter("count <> 0"))


def compare_orders(counts: DataFrame) -> DataFrame:
    """What each filter removes from each source at each step of every order.

    Returns ``part`` (the source), ``filter_order`` and ``step`` with the numbers of documents ``kept`` after
    it, ``removed`` by it, ``redundant`` (failing it, but gone before), ``unique_fails`` (failing nothing
    else), ``good_lost`` and ``toxic_lost`` by it, and ``shapley``: what the filter removes over all orders.
    """
    size = len(FILTERS)
    places = [(1 << n, before) for n in range(size) for before in range(1 << size) if not before >> n & 1]
    place = F.explode(F.array(*(F.struct(F.lit(own).alias("own"), F.lit(before).alias("before")) for own, before in places)))
    rows = counts.select("*", place.alias("at")).select("*", "at.*")
    fails, gone = F.col("fails").bitwiseAND(F.col("own")) != 0, F.col("fails").bitwiseAND(F.col("before")) != 0

    def total(which, name: str):
        return F.sum(F.when(which, F.col("count")).otherwise(0)).alias(name)

    # orders in which exactly these filters come before this one
    orders = F.element_at(F.array(*(F.lit(factorial(n) * factorial(size - 1 - n)) for n in range(size))), F.bit_count("before").cast("int") + 1)
    steps = rows.groupBy(F.col("source").alias("part"), "own", "before").agg(
        total(~fails & ~gone, "kept"), total(fails & ~gone, "removed"), total(fails & gone, "redundant"), total(F.col("fails") == F.col("own"), "unique_fails"),
        total(fails & ~gone & F.col("good"), "good_lost"), total(fails & ~gone & F.col("toxic"), "toxic_lost"))
    steps = steps.withColumn("shapley", F.sum(F.col("removed") * orders).over(Window.partitionBy("part", "own")))
    listed = [(1 << order[n], sum(1 << k for k in order[:n]), "".join(FILTERS[k] for k in order), n + 1)
              for order in permutations(range(size)) for n in range(size)]
    names = counts.sparkSession.createDataFrame(listed, "own int, before int, filter_order string, step int")
    return steps.join(F.broadcast(names), ["own", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
