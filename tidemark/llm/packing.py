"""Pack tokenised documents into fixed-length training sequences, keeping their order.

Each task turns its documents into one stream of tokens and cuts it into
windows of at most ``capacity`` tokens. A cut after a document is free, a cut
after a sentence costs a little and a cut inside a sentence more; dynamic
programming finds the cuts with the least padding plus penalties. The best
predecessor of a position is the minimum over a sliding window of earlier
positions, which a monotone queue gives in constant time.

The stream is solved in blocks, and the last window of a block opens the next
one, so memory stays bounded and only the last sequence of a task is short.

Defined results: a NULL or empty text is a document of one end token; texts of
any length are cut as needed; repeated rows are packed each on its own; an
empty table gives no pieces. Columns other than ``doc_id`` and ``text`` are
ignored. Sequence numbers are unique, and repeat when a task is run again.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tidemark.llm.common import map_batches

#: Costs of a cut, in tokens of padding.
SENTENCE_CUT, INNER_CUT = 4.0, 40.0
#: Within longer sentences, one possible cut for each so many tokens.
INNER_STEP = 32
#: Sequences solved at once.
BLOCK_SEQUENCES = 256
#: How byte-level vocabularies split text before they merge bytes.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary: printable ones stand for themselves, others begin at U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + n): byte for n, byte in enumerate(others)}


def byte_ranks(tokenizer: Tokenizer) -> dict[bytes, int] | None:
    """Every token's bytes with its id, if merging by the lowest id gives the tokenizer's own result.

    That holds for plain byte-level vocabularies whose ids follow the order of
    their merges and whose tokens each encode to themselves: then no other pair
    of neighbours can ever form a token. None for any other vocabulary.
    """
    parts = json.loads(tokenizer.to_str())
    splitter, model, letters = parts["pre_tokenizer"] or {}, parts["model"], byte_letters()
    plain = (parts["normalizer"] is None and splitter.get("type") == "ByteLevel" and splitter.get("use_regex")
             and not splitter["add_prefix_space"] and model["type"] == "BPE" and not model["dropout"]
             and not model["ignore_merges"] and not model["continuing_subword_prefix"] and not model["end_of_word_suffix"])
    if not plain or not all(letters.keys() >= set(token) for token in model["vocab"]):
        return None
    merged = [model["vocab"]["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in model["merges"]]
    whole = all([t.id for t in tokenizer.model.tokenize(token)] == [number] for token, number in model["vocab"].items())
    ranks = {bytes(letters[c] for c in token): number for token, number in model["vocab"].items()}
    alphabet = [ranks.get(bytes([byte])) for byte in range(256)]
    if not whole or None in alphabet or any(a >= b for a, b in pairwise(merged)):
        return None
    return ranks


def encoder(description: str, ranks: dict[bytes, int] | None) -> Callable[[str], np.ndarray]:
    """The function that turns a text into token ids; special tokens written out in it get their own ids."""
    @cache
    def tokenizer() -> Tokenizer:
        return Tokenizer.from_str(description)

    def plain(text: str) -> np.ndarray:
        return np.array(tokenizer().encode(text, add_special_tokens=False).ids, "<u4")

    if not ranks:
        return plain
    special = [token["content"] for token in json.loads(description)["added_tokens"]]
    merger = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def quick(text: str) -> np.ndarray:
        if any(token in text for token in special):
            return plain(text)
        try:
            return merger.encode_to_numpy(text, disallowed_special=())
        except ValueError:  # its splitter gives up on runs of about a million blanks
            return plain(text)

    return quick


def sentence_ends(tokenizer: Tokenizer) -> np.ndarray:
    """For each id, whether a sentence or line may end with that token."""
    size = tokenizer.get_vocab_size()
    texts = tokenizer.decode_batch([[i] for i in range(size)], skip_special_tokens=False)
    return np.array([text.rstrip(" \"')").endswith((".", "!", "?", "\n")) for text in texts])


def possible_cuts(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions after which one document may be cut, ascending, and what each cut costs."""
    stops = np.append(np.flatnonzero(ends[ids[:-1]]) + 1, len(ids))
    stops = np.unique(stops[stops > 0])
    gaps = np.diff(stops, prepend=0)
    inner = [np.arange(stop - gap + INNER_STEP, stop, INNER_STEP) for stop, gap in
             zip(stops[gaps > INNER_STEP], gaps[gaps > INNER_STEP], strict=True)]
    positions = np.concatenate([stops, *inner])
    costs = np.full(len(positions), INNER_CUT)
    costs[:len(stops)] = SENTENCE_CUT
    costs[len(stops) - 1] = 0.0
    order = np.argsort(positions, kind="stable")
    return positions[order], costs[order]


def best_windows(positions: Iterable[int], costs: Iterable[float], capacity: int) -> list[int]:
    """The cuts, ascending from 0 to the last position, with the least padding plus cut costs.

    Neighbouring positions must lie at most ``capacity`` apart.
    """
    # The cost up to a place plus the place itself: what makes one predecessor better than another.
    places, worth, previous = [0], [0.0], [0]
    queue = deque([0])  # indices whose worth ascends: the best predecessor is in front
    for place, cost in zip(positions, costs, strict=True):
        while place - places[queue[0]] > capacity:
            queue.popleft()
        best = queue[0]
        own = worth[best] + capacity + cost
        while queue and worth[queue[-1]] >= own:
            queue.pop()
        queue.append(len(places))
        places.append(place)
        worth.append(own)
        previous.append(best)
    cuts, at = [], len(places) - 1
    while at:
        cuts.append(places[at])
        at = previous[at]
    return [0, *reversed(cuts)]


class Packer:
    """Collects documents and hands out the pieces of full sequences."""

    def __init__(self, ends: np.ndarray, capacity: int, first_sequence: int):
        self.ends, self.capacity, self.sequence = ends, capacity, first_sequence
        self.waiting: list[tuple[object, int, np.ndarray]] = []  # document, tokens before, ids left
        self.tokens = 0

    def add(self, doc: tuple, ids: np.ndarray) -> Iterator[tuple]:
        self.waiting.append((doc, 0, ids))
        self.tokens += len(ids)
        if self.tokens >= BLOCK_SEQUENCES * self.capacity:
            yield from self.flush(last=False)

    def flush(self, last: bool = True) -> Iterator[tuple]:
        if not self.waiting:
            return
        base, places, costs = 0, [], []
        for _, _, ids in self.waiting:
            at, cost = possible_cuts(ids, self.ends)
            places += (at + base).tolist()
            costs += cost.tolist()
            base += len(ids)
        cuts = best_windows(places, costs, self.capacity)
        if not last:
            cuts.pop()
        pieces, self.waiting, start = self.waiting, [], 0
        window = 1
        for doc, before, ids in pieces:
            done = 0
            while done < len(ids) and window < len(cuts):
                take = min(len(ids) - done, cuts[window] - start)
                yield doc, before + done, ids[done:done + take], self.sequence, start - cuts[window - 1]
                done, start = done + take, start + take
                if start == cuts[window]:
                    window, self.sequence = window + 1, self.sequence + 1
            if done < len(ids):
                self.waiting.append((doc, before + done, ids[done:]))
        self.tokens = sum(len(ids) for _, _, ids in self.waiting)


def pack(documents: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece of a document.

    ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``: ``ids``
    holds the piece's token ids as little-endian unsigned 32-bit numbers,
    ``start`` counts the document's tokens before it and ``offset`` those
    before it in its sequence. Every document ends with ``end_id``.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    vocabulary = documents.sparkSession.sparkContext.broadcast(
        (tokenizer.to_str(), byte_ranks(tokenizer), sentence_ends(tokenizer)))

    def run(batches):
        description, ranks, ends = vocabulary.value
        encode = encoder(description, ranks)
        packer = Packer(ends, capacity, TaskContext.get().partitionId() << 32)
        for batch in batches:
            keys, texts = batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            rows = []
            for key, text in zip(keys, texts, strict=True):
                ids = np.append(encode(text or ""), np.uint32(end_id))
                rows += packer.add((key, len(ids)), ids)
            yield pieces(rows, batch.schema.field("doc_id").type)
            key_type = batch.schema.field("doc_id").type
        if packer.waiting:
            yield pieces(list(packer.flush()), key_type)

    texts = documents.selectExpr("doc_id", "cast(text as string) as text")
    return map_batches(texts, run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, start long, length long, "
                                   "ids binary, doc_tokens long, sequence_id long, offset long")


def pieces(rows: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
    columns = {
        "doc_id": pa.array([doc[0] for doc, *_ in rows], key_type),
        "start": pa.array([start for _, start, *_ in rows], pa.int64()),
        "length": pa.array([len(ids) for _, _, ids, *_ in rows], pa.int64()),
        "ids": pa.array([ids.tobytes() for _, _, ids, *_ in rows], pa.binary()),
        "doc_tokens": pa.array([doc[1] for doc, *_ in rows], pa.int64()),
        "sequence_id": pa.array([row[3] for row in rows], pa.int64()),
        "offset": pa.array([row[4] for row in rows], pa.int64()),
    }
    return pa.RecordBatch.from_pydict(columns)
