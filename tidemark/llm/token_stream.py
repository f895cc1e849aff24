"""Turn texts into token ids and back, as streams with bounded memory.

Encoding. Byte-pair merges can look far ahead, but only so far: whether two
pieces of a word stay apart depends on the bytes after them over a distance
that the merge list itself sets. ``sufficient_lookahead`` computes it. A word
is merged in blocks, and a token is emitted once that many bytes behind it are
known, so a word of any length needs the memory of one block. Short pieces of
text between blanks repeat a lot; their ids are remembered.

Decoding. Tokens become bytes and bytes become text in a state machine that
holds no more than an unfinished character.

Both give what the ``tokenizers`` package gives for the same vocabulary file,
special tokens written out in a text included.

Defined results: a NULL or empty text has no tokens, and no tokens are an empty
text; repeated rows give repeated results; an empty table gives no rows. Further
columns of the documents are ignored.
"""

from __future__ import annotations

import codecs
import heapq
import json
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.common import encoded, map_batches

#: Pieces of text up to this many bytes are remembered with their ids, about this many pieces and as many words.
SHORT_PIECE, REMEMBERED = 200, 200_000
#: Bytes of text that are split into pieces at once.
SPLIT_BYTES = 1 << 20
#: Characters normalised at once, and letters merged at once beyond the lookahead.
TEXT_BLOCK, MERGE_BLOCK = 1 << 16, 1 << 12
#: Added to the last letter of a word if the vocabulary marks word ends; byte letters lie below it.
WORD_END = 0x200

#: Pieces whose characters every Unicode version puts in the same class, none of them a blank.
PLAIN = re.compile("[!-~\u00a1-\u052f]+")

#: The rank of each pair that merges.
Merges = dict[tuple[str, str], int]


def byte_letters() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary: printable ones stand for themselves, others begin at U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + n): byte for n, byte in enumerate(others)}


BYTE_LETTERS = {byte: letter for letter, byte in byte_letters().items()}


class Vocabulary:
    """A byte-level merge vocabulary: its merges over letters, its ids and its lookahead."""

    def __init__(self, description: str):
        self.tokenizer = Tokenizer.from_str(description)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(description)
        model, splitter = parts["model"], parts["pre_tokenizer"]
        steps = splitter.get("pretokenizers", [splitter])
        drops_blanks = steps[0].get("type") == "Split" and steps[0]["behavior"] == "Removed" and steps[0]["invert"]
        if (model["type"] != "BPE" or steps[-1]["type"] != "ByteLevel" or not drops_blanks or parts["post_processor"]
                or model["dropout"] or model["ignore_merges"] or model["continuing_subword_prefix"]):
            raise ValueError("only byte-level merge vocabularies that leave out blanks are supported")
        self.mark = model["end_of_word_suffix"] or ""
        self.ids = {self.letters(token): number for token, number in model["vocab"].items()}
        self.merges: Merges = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = map(self.letters, pair if isinstance(pair, list) else pair.split(" "))
            self.merges[left, right] = rank
        self.pattern = regex.compile(steps[0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        if any(re.search(r"\s", token) or t["normalized"] for token, t in zip(self.special, parts["added_tokens"], strict=True)):
            raise ValueError("special tokens must be free of blanks and stand for themselves")
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def letters(self, token: str) -> str:
        """The token with one letter per byte, also where it ends a word."""
        if self.mark and token.endswith(self.mark):
            return self.ended(token[:-len(self.mark)])
        return token

    def ended(self, letters: str) -> str:
        return letters[:-1] + chr(ord(letters[-1]) + WORD_END) if self.mark else letters

    def normal(self, text: str) -> str:
        return self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text

    def words(self, text: str) -> list[tuple[str, tuple[int, int]]]:
        """The words of a normalised text in byte letters, each with its first and last place (exclusive)."""
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(text)


@cache
def vocabulary(description: str) -> Vocabulary:
    return Vocabulary(description)


def merged(letters: str, merges: Merges) -> list[str]:
    """The tokens of ``letters``: the pair that comes first in the merge list, leftmost first, until none is left."""
    tokens = list(letters)
    count = len(tokens)
    after, before = list(range(1, count + 1)), list(range(-1, count - 1))
    queue = [(merges[pair], at) for at, pair in enumerate(pairwise(tokens)) if pair in merges]
    heapq.heapify(queue)
    while queue:
        rank, at = heapq.heappop(queue)
        follower = after[at]
        if follower == count or merges.get((tokens[at], tokens[follower])) != rank:
            continue  # one of the two has merged with another since
        tokens[at] += tokens[follower]
        tokens[follower] = ""
        after[at] = follower = after[follower]
        if follower < count:
            before[follower] = at
            if (rank := merges.get((tokens[at], tokens[follower]))) is not None:
                heapq.heappush(queue, (rank, at))
        if (leader := before[at]) >= 0 and (rank := merges.get((tokens[leader], tokens[at]))) is not None:
            heapq.heappush(queue, (rank, leader))
    return [token for token in tokens if token]


def sufficient_lookahead(merges: Merges) -> int:
    """Letters that must be known behind a place to tell whether a merge will ever cross it.

    A merge of ``u`` and ``v`` is called off only if an earlier one takes a part of
    ``v`` away: a merge of ``s`` and ``y``, where ``s`` is a part of ``v`` and ``y`` begins with
    the rest of ``v`` and goes beyond it. That one depends in turn on merges earlier
    still behind ``y``. Going through the list in order, the longest such chain is
    known for all earlier merges when a merge comes up.
    """
    beyond: dict[tuple[str, str], int] = defaultdict(int)
    ends: dict[str, list[tuple[str, str]]] = {}  # parts of a token, each with what follows it in the token
    made: dict[str, int] = {}

    def parts(token: str) -> list[tuple[str, str]]:
        return ends.get(token) or [(token, "")]

    farthest = 0
    for (left, right), rank in merges.items():
        token = left + right
        if max(made.get(left, -1), made.get(right, -1)) >= rank:
            raise ValueError("a merge comes before the one that makes its parts")
        reach = len(right) + max(beyond.get(part, 0) for part in parts(right))
        farthest = max(farthest, reach)
        for known in range(len(right)):
            key = left, right[:known]
            beyond[key] = max(beyond[key], reach - known)
        if token not in made:
            made[token] = rank
            ends[token] = [(token, ""), *((part, rest + right) for part, rest in parts(left)), *parts(right)]
    return farthest


class Merger:
    """Merges one word that arrives in parts; tokens come out once nothing that follows can change them."""

    def __init__(self, merges: Merges, lookahead: int, block: int = MERGE_BLOCK):
        self.merges, self.lookahead, self.block, self.held = merges, lookahead, block, ""

    def push(self, letters: str) -> Iterator[str]:
        for first in range(0, len(letters), self.block):
            self.held += letters[first:first + self.block]
            # the last letter may still turn out to end the word
            settled = len(self.held) - 1 - self.lookahead
            if settled < self.block:
                continue
            done = 0
            for token in merged(self.held[:-1], self.merges):
                if done + len(token) > settled:
                    break
                done += len(token)
                yield token
            self.held = self.held[done:]

    def finish(self, ended) -> list[str]:
        rest, self.held = self.held, ""
        return merged(ended(rest), self.merges) if rest else []


def safe_blocks(text: str, size: int) -> Iterator[str]:
    """Cuts of ``text`` that can be normalised each on its own: no cut before a character that may join the one before it."""
    first = 0
    while first < len(text):
        stop = first + size
        while stop < len(text) and (unicodedata.category(text[stop])[0] in "MC" or "ᄀ" <= text[stop] <= "ᇿ"):
            stop += 1
        yield text[first:stop]
        first = stop


def word_parts(blocks: Iterable[str], words, size: int = TEXT_BLOCK) -> Iterator[tuple[str, bool]]:
    """Words of a text that arrives in blocks, as ``letters, whether the word ends here``.

    A word is settled once two more characters are known. Of a run longer than a
    block all but its end is given away, and one character in its place tells what
    kind of run goes on.
    """
    held, stand_in = "", 0
    for block in [*blocks, None]:
        held += block or ""
        keep = len(held)
        for letters, (first, last) in words(held):
            if block is not None and last + 2 > len(held):
                keep = first
                if last - first > size:
                    tail = held[last - 4:last]
                    yield letters[stand_in:len(letters) - len(tail.encode())], False
                    held, keep, stand_in = ("a" if tail[0].isalpha() else "!") + held[last - 4:], 0, 1
                break
            yield letters[stand_in:], True
            stand_in = 0
        held = held[keep:]


class Encoder:
    """Ids of texts as little-endian 32-bit numbers, remembered for each piece of text between blanks."""

    def __init__(self, known: Vocabulary, lookahead: int):
        self.known, self.lookahead = known, lookahead
        self.pieces: dict[bytes, bytes] = {}
        self.words: dict[str, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        found, first, size = [], 0, 0
        for last, text in enumerate(texts, 1):
            size += len(text)
            if size > SPLIT_BYTES or last == len(texts):
                found += self._encode(texts[first:last])
                first, size = last, 0
        return found

    def _encode(self, texts: list[bytes]) -> list[bytes]:
        for memory in (self.pieces, self.words):
            if len(memory) > REMEMBERED:
                memory.clear()
        split = [text.split() for text in texts]
        new = set().union(*split) - self.pieces.keys()
        long = {piece: self._stream(piece.decode()) for piece in new if len(piece) > SHORT_PIECE}
        self._learn([piece.decode() for piece in new if len(piece) <= SHORT_PIECE])
        self.pieces |= long
        found = [b"".join(map(self.pieces.__getitem__, pieces)) for pieces in split]
        for piece in long:
            del self.pieces[piece]
        return found

    def _learn(self, pieces: list[str]) -> None:
        """Remember the ids of new short pieces; plain ones are normalised all at once."""
        known, plain = self.known, []
        for piece in pieces:
            if PLAIN.fullmatch(piece) and not any(token in piece for token in known.special):
                plain.append(piece)
            else:
                self.pieces[piece.encode()] = self._stream(piece)
        for piece, normal in zip(plain, known.normal(" ".join(plain)).split(" ") if plain else [], strict=True):
            words = known.pattern.findall(normal)
            self.pieces[piece.encode()] = b"".join([self.words.get(word) or self._word(word) for word in words])

    def _word(self, word: str) -> bytes:
        known = self.known
        letters = word.encode().decode("latin-1").translate(BYTE_LETTERS)
        ids = self.words[word] = b"".join([known.ids[token].to_bytes(4, "little") for token in merged(known.ended(letters), known.merges)])
        return ids

    def _stream(self, text: str) -> bytes:
        """Ids of a piece of any length and any characters."""
        return np.fromiter(self._stream_ids(text), "<u4").tobytes()

    def _stream_ids(self, text: str) -> Iterator[int]:
        known, word = self.known, Merger(self.known.merges, self.lookahead)
        for part in known.special_pattern.split(text) if known.special_pattern else [text]:
            if part in known.special:
                yield known.special[part]
                continue
            for letters, ends in word_parts(map(known.normal, safe_blocks(part, TEXT_BLOCK)), known.words):
                yield from map(known.ids.__getitem__, word.push(letters))
                if ends:
                    yield from map(known.ids.__getitem__, word.finish(known.ended))


@cache
def shared_encoder(description: str, lookahead: int) -> Encoder:
    """One for all tasks that a worker runs in turn."""
    return Encoder(vocabulary(description), lookahead)


def encode(documents: DataFrame, vocabulary_file: str) -> DataFrame:
    """Per document ``doc_id, n_tokens, ids``; ``ids`` holds little-endian unsigned 32-bit numbers."""
    description = Tokenizer.from_file(vocabulary_file).to_str()
    lookahead = sufficient_lookahead(vocabulary(description).merges)

    def run(batches):
        encoder = shared_encoder(description, lookahead)
        for batch in batches:
            found = encoder.encode(encoded(batch["text"]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(i) // 4 for i in found], pa.int64()), pa.array(found, pa.binary())],
                ["doc_id", "n_tokens", "ids"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_batches(texts, run, "doc_id long, n_tokens long, ids binary")


class TextDecoder:
    """Ids to text in steps of any length; an unfinished character waits for its other bytes."""

    def __init__(self, tokenizer: Tokenizer):
        tokens = {number: token for token, number in tokenizer.get_vocab(with_added_tokens=True).items()}
        kind = json.loads(tokenizer.to_str())["decoder"]
        if kind is None:  # tokens as they are, with a blank between them
            self.table, self.between = {i: token.encode() for i, token in tokens.items()}, b" "
        elif kind["type"] == "ByteLevel":
            letters = byte_letters()
            self.table = {i: bytes(map(letters.__getitem__, t)) if letters.keys() >= set(t) else t.encode() for i, t in tokens.items()}
            self.between = b""
        else:
            raise ValueError(f"unknown decoder {kind['type']}")
        self.start()

    def start(self) -> None:
        self.characters, self.begun = codecs.getincrementaldecoder("utf-8")("replace"), False

    def push(self, ids: Iterable[int], last: bool = False) -> str:
        parts = [token for token in map(self.table.get, ids) if token is not None]
        lead = self.between if self.begun and parts else b""
        self.begun = self.begun or bool(parts)
        return self.characters.decode(lead + self.between.join(parts), last)


def decode(tokens: DataFrame, vocabulary_file: str, step: int = 1 << 16) -> DataFrame:
    """The rows of ``encode`` with the text of their ids as a further column ``text``."""
    description = Tokenizer.from_file(vocabulary_file).to_str()

    def run(batches):
        decoder = TextDecoder(Tokenizer.from_str(description))
        for batch in batches:
            texts = []
            for ids in encoded(batch["ids"]):
                decoder.start()
                numbers = np.frombuffer(ids, "<u4")
                parts = [decoder.push(numbers[i:i + step].tolist()) for i in range(0, len(numbers), step)]
                texts.append("".join([*parts, decoder.push([], last=True)]))
            yield batch.append_column("text", pa.array(texts, pa.string()))

    rows = tokens.drop("text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return map_batches(rows, run, f"{schema}, text string")
