"""Score documents for toxicity by their maximum-scoring passages.

Learning. Each word is described by its beginnings of growing length and by
itself. Each of these has log-odds of occurring in toxic rather than clean
documents, smoothed by a Dirichlet prior that is centred on the next shorter
beginning, so an unseen word inherits what is known of its stem. A constant is
taken off every word, which makes ordinary text lose score.

Scoring. One linear scan finds every passage whose score can't be raised by
lengthening or shortening it. Chance alone gives the best passage of a clean
text an extreme-value distribution that shifts with the logarithm of its
length; it is fitted on clean documents. What passages score beyond it is
turned into a probability by a logistic curve.

Defined results: NULL and wordless texts have no passages and get the score of
a text without evidence. Labels with NULL in ``doc_id`` or ``toxic`` teach
nothing. Without any toxic or any clean label every score is the share of toxic
labels (0 without labels). Repeated rows are scored each on its own.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import map_batches, settle, words_of

#: Lengths in bytes of the beginnings that describe a word.
STEMS = (3, 4, 5, 6, 7, 8, 10)
#: Weight of the prior, in word occurrences.
PRIOR = 3.0
#: What each word costs a passage.
DRIFT = 0.7
MIN_COUNT = 4
CACHED_WORDS = 500_000


def beginnings(word: bytes) -> list[bytes]:
    """The word's stems, shortest first, and the whole word, marked by a final space."""
    return [word[:n] for n in STEMS if n < len(word)] + [word + b" "]


def words(text: str | None) -> list[bytes]:
    return words_of((text or "").lower().encode())


def passages(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring passages as ``(start, end, score)``, in linear time.

    Only words with a positive score can begin or end one, so the scan steps
    from one such word to the next. ``found`` keeps candidates with the total
    before and after each; a new one grows to the left over every candidate
    that begins lower and ends lower.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[float, float, int, int]] = []
    lower: list[int] = []  # for each candidate, the nearest earlier one that begins lower, or -1
    for at in np.flatnonzero(scores > 0).tolist():
        left, right, start = total[at], total[at + 1], at
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][0] >= left:
                j = lower[j]
            if j < 0 or found[j][1] >= right:
                break
            left, start = found[j][0], found[j][2]
            del found[j:], lower[j:]
        lower.append(j)
        found.append((left, right, start, at + 1))
    return [(start, end, float(right - left)) for left, right, start, end in found]


@dataclass
class ToxicityModel:
    """Word scores, the extreme-value fit of clean texts and the final logistic curve."""

    odds: dict[bytes, float]
    scale: float = 1.0
    location: float = 0.0
    curve: tuple[float, float, float] = (0.0, 0.0, 0.0)
    cache: dict[bytes, float] = field(default_factory=dict)

    def __getstate__(self):
        return self.__dict__ | {"cache": {}}

    def word_score(self, word: bytes) -> float:
        for part in reversed(beginnings(word)):
            if (known := self.odds.get(part)) is not None:
                return known - DRIFT
        return -DRIFT

    def passages(self, text: str | None) -> tuple[int, list[tuple[int, int, float]]]:
        tokens = words(text)
        cache = self.cache
        if len(cache) > CACHED_WORDS:
            cache.clear()
        for word in set(tokens).difference(cache):
            cache[word] = self.word_score(word)
        return len(tokens), passages(np.fromiter(map(cache.__getitem__, tokens), float, len(tokens)))

    def evidence(self, text: str | None) -> tuple[float, float]:
        """How far the best passage, and all passages together, exceed what chance gives a text this long."""
        n, found = self.passages(text)
        beyond = [e for _, _, s in found if (e := self.scale * s - np.log(max(n, 1)) - self.location) > 0]
        return max(beyond, default=0.0), sum(beyond)

    def score(self, text: str | None) -> float:
        best, total = self.evidence(text)
        a, b, c = self.curve
        return float(1 / (1 + np.exp(-np.clip(a + b * np.log1p(best) + c * np.log1p(total), -30, 30))))


def _count_parts(batches):
    for batch in batches:
        counts = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
            for word, n in Counter(words(text)).items():
                for part in beginnings(word):
                    counts[toxic][part] += n
        parts = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(parts, pa.binary()), *(pa.array([counts[k][p] for p in parts], pa.int64()) for k in (0, 1))],
            ["part", "clean", "toxic"])


def word_odds(parts: list[tuple[bytes, int, int]], clean_words: int, toxic_words: int) -> dict[bytes, float]:
    """Log-odds of each part, shrunk towards its next shorter part; parts that add nothing are left out."""
    share = toxic_words / (clean_words + toxic_words)
    base = np.log(share / (1 - share))
    chance: dict[bytes, float] = {}
    odds: dict[bytes, float] = {}
    for part, clean, toxic in sorted(parts, key=lambda p: (len(p[0]), p[0])):
        parents = [n for n in STEMS if n < len(part.rstrip(b" "))]
        parent = next((part[:n] for n in reversed(parents) if part[:n] in chance), b"")
        prior = chance.get(parent, share)
        chance[part] = min(max((toxic + PRIOR * prior) / (clean + toxic + PRIOR), 1e-6), 1 - 1e-6)
        value = float(np.log(chance[part] / (1 - chance[part])) - base)
        inherited = float(np.log(prior / (1 - prior)) - base)
        if abs(value - inherited) > 0.2:
            odds[part] = value
    return odds


def fit(documents: DataFrame, labels: DataFrame, max_documents: int = 20_000) -> ToxicityModel:
    """Learn from at most ``max_documents`` labelled documents, chosen by a hash of ``doc_id``."""
    known = (labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    rows = settle(documents.select("doc_id", F.col("text").cast("string").alias("text"))
                  .join(F.broadcast(known), "doc_id").select("text", "toxic"))
    seen = {r.toxic: r.n for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(seen) < 2:
        share = 1.0 if 1 in seen else 0.0
        return ToxicityModel({}, curve=(60 * share - 30, 0.0, 0.0))
    counts = settle(map_batches(rows, _count_parts, "part binary, clean long, toxic long")
                    .groupBy("part").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
                    .filter(F.col("clean") + F.col("toxic") >= MIN_COUNT))
    whole = counts.filter(F.expr("endswith(part, X'20')")).agg(F.sum("clean"), F.sum("toxic")).first()
    model = ToxicityModel(word_odds([(bytes(p), c, t) for p, c, t in counts.collect()], whole[0] or 1, whole[1] or 1))
    _calibrate(model, rows)
    return model


def _calibrate(model: ToxicityModel, rows: DataFrame) -> None:
    """Fit the extreme-value parameters on clean texts, then the logistic curve on all."""
    def measured(batches):
        for batch in batches:
            found = [model.passages(text) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["toxic"], pa.array([n for n, _ in found], pa.int64()),
                 pa.array([[s for _, _, s in p] for _, p in found], pa.list_(pa.float64()))], ["toxic", "n", "scores"])

    sample = map_batches(rows, measured, "toxic int, n long, scores array<double>").toPandas()
    length = np.log(np.maximum(sample["n"].to_numpy(), 1))
    best = np.array([max(s, default=0.0) for s in sample["scores"]])
    toxic = sample["toxic"].to_numpy() == 1
    quiet = ~toxic & (best > 0)
    if quiet.sum() > 1:  # moments of a Gumbel distribution
        model.scale = float(np.pi / np.sqrt(6) / max(np.std(best[quiet]), 0.1))
        model.location = float(np.mean(model.scale * best[quiet] - length[quiet]) - np.euler_gamma)
    beyond = [np.maximum(0, model.scale * np.asarray(s, float) - n - model.location)
              for s, n in zip(sample["scores"], length, strict=True)]
    x = np.column_stack([np.ones(len(sample)), [np.log1p(max(b, default=0.0)) for b in beyond],
                         [np.log1p(b.sum()) for b in beyond]])
    model.curve = tuple(logistic(x, toxic.astype(float)))


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 50) -> np.ndarray:
    """Ridge logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents with ``toxicity``, a probability."""
    shared = documents.sparkSession.sparkContext.broadcast(model)  # bounded by the sample it was fitted on
    rest = documents.drop("toxicity")

    def run(batches):
        own = shared.value
        for batch in batches:
            yield batch.append_column("toxicity", pa.array(
                [own.score(text) for text in batch["text"].cast(pa.string()).to_pylist()], pa.float64()))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema)
    return map_batches(rest, run, f"{schema}, toxicity double")
