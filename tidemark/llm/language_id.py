"""Identify languages word by word with a linear-chain conditional random field.

A word's features are its beginnings and endings, its character n-grams and
the lexicons (frequent words of each language) that hold it. Feature weights
and the transitions between the languages of neighbouring words are learned
together by gradient ascent on the likelihood of labelled texts. Forward and
backward passes then give every word of a text its probability of being in each
language, so text that switches languages gets a label for each part; a
document's language is the one with the highest mean over its words.

Passes run over many texts at once, one word position after another, with the
work bounded by ``WORDS_AT_ONCE`` whatever the lengths of the texts.

Defined results: a NULL text, or one without a letter, gets ``und`` and score 0.
Training rows with a NULL text or language teach nothing; without any, every
text gets ``und``. Repeated rows are labelled each on its own.
"""

from __future__ import annotations

from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import map_batches, words_of

UNKNOWN = "und"
BUCKETS = 1 << 17
LEXICON_WORDS = 1_000
WORDS_AT_ONCE = 500_000
CACHED_WORDS = 300_000


def words(text: str | None) -> list[bytes]:
    return words_of((text or "").lower().encode())


def features(word: bytes, lexicon: dict[bytes, int]) -> np.ndarray:
    """Hashed ids of the word's affixes, n-grams and lexicons."""
    framed = b"^" + word + b"$"
    parts = [b"p" + word[:n] for n in (1, 2, 3, 4)] + [b"s" + word[-n:] for n in (1, 2, 3, 4)]
    parts += [framed[i:i + n] for n in (2, 3, 4) for i in range(len(framed) - n + 1)]
    parts.append(b"x%d" % lexicon.get(word, 0))
    return np.array([crc32(part) % BUCKETS for part in parts], np.int32)


def forward_backward(emission: np.ndarray, transition: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Normalised forward and backward messages of sequences that lie one after another.

    ``emission`` holds positive factors, a row per word.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    sizes = lengths[order]
    longest = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(longest), side="left")  # sequences longer than each position
    forward, backward = emission.copy(), np.ones_like(emission)
    forward[starts[:active[0]] if longest else []] /= forward[starts[:active[0]] if longest else []].sum(1, keepdims=True)
    for t in range(1, longest):
        at = starts[:active[t]] + t
        step = (forward[at - 1] @ transition) * emission[at]
        forward[at] = step / step.sum(1, keepdims=True)
    for t in range(longest - 1, 0, -1):
        at = starts[:active[t]] + t
        step = (backward[at] * emission[at]) @ transition.T
        backward[at - 1] = step / step.sum(1, keepdims=True)
    return forward, backward


class Tagger:
    """The learned field. ``weights`` has a row per feature bucket and a column per language."""

    def __init__(self, languages: list[str], lexicon: dict[bytes, int]):
        self.languages, self.lexicon = languages, lexicon
        self.weights = np.zeros((BUCKETS, len(languages)), np.float32)
        self.transition = np.zeros((len(languages), len(languages)), np.float32)
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[bytes, int] = {}
        self.scores = np.zeros((1024, len(self.languages)), np.float32)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("rows", "scores")}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._forget()

    def emissions(self, tokens: list[bytes]) -> np.ndarray:
        """Factors of each word, scaled to at most 1; frequent words are worked out once."""
        if len(self.rows) > CACHED_WORDS:
            self._forget()
        for word in set(tokens).difference(self.rows):
            row = self.rows[word] = len(self.rows)
            if row >= len(self.scores):
                self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
            ids = features(word, self.lexicon)
            self.scores[row] = self.weights[ids].sum(0) / np.sqrt(len(ids))
        score = self.scores[np.fromiter(map(self.rows.__getitem__, tokens), np.int64, len(tokens))]
        return np.exp(np.maximum(score - score.max(1, keepdims=True), -30))

    def label(self, texts: list[list[bytes]]) -> np.ndarray:
        """Probabilities of each language for each word of all texts."""
        emission = self.emissions([word for text in texts for word in text])
        ahead, back = forward_backward(emission, np.exp(self.transition), np.array([len(t) for t in texts]))
        both = ahead * back
        return both / both.sum(1, keepdims=True)


def learn(texts: list[tuple[list[bytes], str]], epochs: int = 2, rate: float = 0.3, decay: float = 1e-4,
          sequence_words: int = 40, batch: int = 256) -> Tagger:
    """Fit the field to texts whose words all carry the text's language."""
    languages = sorted({language for _, language in texts})
    counts = {language: Counter() for language in languages}
    for tokens, language in texts:
        counts[language].update(tokens)
    lexicon: dict[bytes, int] = {}
    for bit, language in enumerate(languages):
        for word, _ in sorted(counts[language].items(), key=lambda x: (-x[1], x[0]))[:LEXICON_WORDS]:
            lexicon[word] = lexicon.get(word, 0) | 1 << bit
    tagger = Tagger(languages, lexicon)
    known = {word: features(word, lexicon) for word in set().union(*counts.values())}
    sequences = [(tokens[i:i + sequence_words], languages.index(language))
                 for tokens, language in texts for i in range(0, len(tokens), sequence_words)]
    w, a = tagger.weights, tagger.transition
    seen_w, seen_a = np.full_like(w, 1e-6), np.full_like(a, 1e-6)
    random = np.random.default_rng(0)
    for _ in range(epochs):
        order = random.permutation(len(sequences))
        for first in range(0, len(order), batch):
            part = [sequences[i] for i in order[first:first + batch]]
            ids = [known[word] for tokens, _ in part for word in tokens]
            sizes = np.array([len(x) for x in ids])
            flat, share = np.concatenate(ids), np.repeat(1 / np.sqrt(sizes), sizes).astype(np.float32)
            score = np.add.reduceat(w[flat] * share[:, None], np.cumsum(sizes) - sizes)
            emission = np.exp(np.maximum(score - score.max(1, keepdims=True), -30))
            lengths = np.array([len(tokens) for tokens, _ in part])
            truth = np.eye(len(languages), dtype=np.float32)[np.repeat([k for _, k in part], lengths)]
            moves = np.exp(a)
            ahead, back = forward_backward(emission, moves, lengths)
            both = ahead * back
            error = truth - both / both.sum(1, keepdims=True)
            inside = np.ones(len(emission), bool)
            inside[np.cumsum(lengths) - lengths] = False
            later = np.flatnonzero(inside)
            pairs = ahead[later - 1][:, :, None] * moves * (emission * back)[later][:, None, :]
            expected = (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)
            slope = (truth[later - 1].T @ truth[later] - expected) / len(part) - decay * a
            seen_a += slope**2
            a += rate * slope / np.sqrt(seen_a)
            touched, place = np.unique(flat, return_inverse=True)
            spread = np.repeat(error, sizes, axis=0) * share[:, None]
            grade = np.column_stack([np.bincount(place, spread[:, k], len(touched)) for k in range(len(languages))])
            grade = (grade / len(part) - decay * w[touched]).astype(np.float32)
            seen_w[touched] += grade**2
            w[touched] += rate * grade / np.sqrt(seen_w[touched])
    return tagger


def fit(labelled: DataFrame, max_documents: int = 2_000) -> Tagger | None:
    """Learn from at most ``max_documents`` rows of ``doc_id, text, lang``, chosen by a hash of ``doc_id``."""
    rows = labelled.filter(F.col("text").isNotNull() & F.col("lang").isNotNull())
    chosen = rows.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    sample = rows.join(F.broadcast(chosen), "doc_id").select("text", "lang").collect()
    texts = [(tokens, row.lang) for row in sorted(sample) if (tokens := words(row.text))]
    return learn(texts) if texts else None


def identify(documents: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Per document ``doc_id, lang_pred, score, parts``.

    ``parts`` lists the stretches of words in one language as ``lang, words``,
    in the order of the text.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tagger)
    part_type = pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int64())]))

    def run(batches):
        own = shared.value
        for batch in batches:
            texts = batch["text"].to_pylist()
            tokens = [words(text) if own and any(map(str.isalpha, text or "")) else [] for text in texts]
            found = [(UNKNOWN, 0.0, [])] * len(texts)
            for group in _groups(tokens):
                for i, result in zip(group, _summaries(own, [tokens[i] for i in group]), strict=True):
                    found[i] = result
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()),
                 pa.array([f[2] for f in found], part_type)], ["doc_id", "lang_pred", "score", "parts"])

    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return map_batches(texts, run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, lang_pred string, "
                                   "score double, parts array<struct<lang:string,words:bigint>>")


def _groups(tokens: list[list[bytes]]):
    """Indices of texts with words, in groups of a bounded number of words."""
    group, size = [], 0
    for i in sorted((i for i, t in enumerate(tokens) if t), key=lambda i: len(tokens[i])):
        if group and size + len(tokens[i]) > WORDS_AT_ONCE:
            yield group
            group, size = [], 0
        group.append(i)
        size += len(tokens[i])
    if group:
        yield group


def _summaries(tagger: Tagger, texts: list[list[bytes]]):
    chance = tagger.label(texts)
    lengths = np.array([len(t) for t in texts])
    starts = np.cumsum(lengths) - lengths
    means = np.add.reduceat(chance, starts, dtype=np.float64) / lengths[:, None]
    best = chance.argmax(1)
    turns = np.flatnonzero(np.diff(best, prepend=-1))
    turns = np.union1d(turns, starts)
    sizes = np.diff(turns, append=len(best))
    first = np.searchsorted(turns, starts).tolist() + [len(turns)]
    for i, mean in enumerate(means):
        k = int(mean.argmax())
        parts = [{"lang": tagger.languages[best[turns[j]]], "words": int(sizes[j])} for j in range(first[i], first[i + 1])]
        yield tagger.languages[k], min(1.0, float(mean[k])), parts
