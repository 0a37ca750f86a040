"""Toxic words and toxicity scores by a linear-chain conditional random field.

The chain tags each word as toxic or not. Only documents are labelled, so the
words to learn from are labelled first: a word of a toxic document counts as
toxic when it, or the way it begins, is many times as frequent among toxic
documents as among clean ones. The field is then fitted to those tagged words.
Word beginnings are features too, so unseen forms of known stems are found.

The model is fitted on a bounded sample of labelled documents and is a small
table of weights. Scoring reads every word of every text: forward and backward
passes give each word's marginal probability, their sum gives the document's
score, and words more likely toxic than not are reported with their offsets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.datasets import read_table

WORD = re.compile(r"\w+")
#: Lengths of the word beginnings that are features, besides the whole word.
STEMS = (3, 4, 5, 6, 7, 8)
#: Words in one chain; longer texts are tagged as several chains.
CHAIN = 50
#: Labelled documents that the model is fitted on, half of them toxic if there are enough.
SAMPLE_DOCUMENTS = 3000
#: Longer texts are left out of that sample (never out of scoring).
SAMPLE_CHARACTERS = 20_000
# How much more frequent a word must be among toxic documents to be labelled toxic, and by how
# much (in logarithms) its counts must be less likely by chance than one in the number of features.
_ODDS, _SURE = 20.0, 3.0
_WORDS_AT_ONCE = 200_000
_REMEMBERED_WORDS = 300_000


def _features(word: str) -> list[str]:
    return [word + "$", *(word[:n] for n in STEMS if len(word) >= n)]


def _chains(lengths: np.ndarray) -> tuple[np.ndarray, int]:
    """The place of each word when every text starts a new chain, and the number of chains."""
    padded = -(-lengths // CHAIN) * CHAIN
    shift = np.cumsum(padded) - padded - (np.cumsum(lengths) - lengths)
    return np.arange(lengths.sum()) + np.repeat(shift, lengths), int(padded.sum()) // CHAIN


def marginals(scores: np.ndarray, real: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains: P(toxic) of each word and the expected count of each move.

    ``scores`` holds the log-odds of each word for ``toxic``, one chain per
    column; ``real`` is false where a chain has ended; ``moves[i, j]`` is the
    potential of going from tag i to tag j.
    """
    steps, n = scores.shape
    odds = np.exp(np.clip(scores, -30, 30))
    ahead, back = np.empty((steps, n)), np.full((steps, n), 0.5)
    ahead[0] = odds[0] / (1 + odds[0])
    for t in range(1, steps):
        toxic = odds[t] * ((1 - ahead[t - 1]) * moves[0, 1] + ahead[t - 1] * moves[1, 1])
        clean = (1 - ahead[t - 1]) * moves[0, 0] + ahead[t - 1] * moves[1, 0]
        ahead[t] = toxic / (toxic + clean)
    expected = np.zeros((2, 2))
    for t in range(steps - 2, -1, -1):
        after = (1 - back[t + 1], odds[t + 1] * back[t + 1])
        from_clean = moves[0, 0] * after[0] + moves[0, 1] * after[1]
        from_toxic = moves[1, 0] * after[0] + moves[1, 1] * after[1]
        back[t] = np.where(real[t + 1], from_toxic / (from_toxic + from_clean), 0.5)
        here = (1 - ahead[t], ahead[t])
        share = real[t + 1] / (here[0] * from_clean + here[1] * from_toxic)
        for i in (0, 1):
            for j in (0, 1):
                expected[i, j] += (here[i] * after[j]) @ share * moves[i, j]
    both = ahead * back
    return both / (both + (1 - ahead) * (1 - back)), expected


def _words(text: str) -> list[str]:
    """The words of a text in lower case; one by one where that may change the text's length."""
    return WORD.findall(text.lower()) if text.isascii() else [w.lower() for w in WORD.findall(text)]


class WordScores(dict):
    """The log-odds of words, remembered up to a fixed number."""

    def __init__(self, weights: dict[str, float], bias: float):
        super().__init__()
        self.weights, self.bias = weights, bias

    def __missing__(self, word: str) -> float:
        if len(self) >= _REMEMBERED_WORDS:
            self.clear()
        score = self[word] = self.bias + sum(self.weights.get(f, 0.0) for f in _features(word))
        return score

    def __reduce__(self):
        return WordScores, (self.weights, self.bias)


@dataclass
class ToxicTagger:
    """A fitted field: feature weights, move potentials and the document score's calibration."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -20.0
    moves: np.ndarray = field(default_factory=lambda: np.ones((2, 2)))
    slope: float = 1.0
    offset: float = 0.0

    def __post_init__(self):
        self._scores = WordScores(self.weights, self.bias)

    def tag(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """P(toxic) of every word of the texts, end to end, and each text's number of words."""
        words = [_words(text) for text in texts]
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        if not lengths.sum():
            return np.empty(0), lengths
        place, chains = _chains(lengths)
        scores, real = np.zeros(chains * CHAIN), np.zeros(chains * CHAIN, dtype=bool)
        scores[place] = np.fromiter(map(self._scores.__getitem__, chain.from_iterable(words)), float, len(place))
        real[place] = True
        p, _ = marginals(scores.reshape(-1, CHAIN).T, real.reshape(-1, CHAIN).T, self.moves)
        return p.T.reshape(-1)[place], lengths

    def calibrated(self, toxic_words: np.ndarray) -> np.ndarray:
        """Document scores from the expected number of toxic words."""
        return 1 / (1 + np.exp(-np.clip(self.offset + self.slope * np.log(toxic_words + 0.01), -30, 30)))

    def judge(self, texts: list[str]) -> Iterator[tuple[float, list[dict[str, int]]]]:
        """For each text its score and the offsets of its toxic words."""
        p, lengths = self.tag(texts)
        ends = np.cumsum(lengths)
        sums = np.r_[0.0, np.cumsum(p)]
        scores = self.calibrated(np.maximum(sums[ends] - sums[ends - lengths], 0))
        for text, score, end, n in zip(texts, scores, ends, lengths):
            own = p[end - n:end]
            spans = []
            if n and own.max() > 0.5:
                found = [m.span() for m in WORD.finditer(text)]
                spans = [{"start": found[i][0], "end": found[i][1]} for i in np.flatnonzero(own > 0.5)]
            yield float(score), spans


def _without_near_copies(texts: list[list[str]]) -> np.ndarray:
    """Places of texts that share no smallest shingle hash with an earlier one.

    Copies of one document would make all its words look typical of its label.
    """
    seen: set[tuple[int, int]] = set()
    kept = []
    for i, words in enumerate(texts):
        shingles = np.array([xxhash.xxh3_64_intdigest(" ".join(x)) for x in zip(words, words[1:], words[2:])] or [xxhash.xxh3_64_intdigest(" ".join(words))], dtype=np.uint64)
        lowest = {(k, int((shingles * np.uint64(odd)).min())) for k, odd in enumerate((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))}
        if not lowest & seen:
            kept.append(i)
        seen |= lowest
    return np.array(kept, dtype=np.int64)


def fit_tagger(texts: list[str], toxic: np.ndarray, weight: np.ndarray | None = None, rounds: int = 40) -> ToxicTagger:
    """Fit the field on labelled texts. ``weight`` says how many documents each text stands for.

    Without texts of both labels nothing can be learned; the tagger then finds no toxic word.
    """
    toxic = np.asarray(toxic, dtype=bool)
    if toxic.all() or not toxic.any():
        return ToxicTagger(offset=-5.0)
    number: dict[str, int] = {}
    spelled = [_words(t) for t in texts]
    single = _without_near_copies(spelled)
    spelled, toxic = [spelled[i] for i in single], toxic[single]
    weight = np.ones(len(single)) if weight is None else np.asarray(weight, dtype=float)[single]
    docs = [np.array([number.setdefault(w, len(number)) for w in words], dtype=np.int64) for words in spelled]
    names: dict[str, int] = {"": 0}
    of_word = np.zeros((len(number), len(STEMS) + 1), dtype=np.int64)
    for word, k in number.items():
        own = _features(word)
        of_word[k, :len(own)] = [names.setdefault(f, len(names)) for f in own]
    seen = np.zeros((2, len(names)))
    for words, label in zip(docs, toxic):
        seen[int(label), np.unique(of_word[np.unique(words)])] += 1
    often = seen.sum(axis=0) >= 3  # rarer features say nothing about other texts
    often[0] = False
    odds = ((seen[1] + 0.5) / toxic.sum()) / ((seen[0] + 0.5) / (~toxic).sum())
    share = toxic.mean()
    chance = sum(n * np.log(np.maximum(n, 1e-9) / seen.sum(axis=0).clip(1) / prior) for n, prior in ((seen[1], share), (seen[0], 1 - share)))
    telling = often & (odds >= _ODDS) & (chance > np.log(often.sum() + 1) + _SURE)
    of_word = np.where(often[of_word], of_word, 0)
    known = np.unique(of_word, axis=0, return_inverse=True)  # words with the same features are one word from here on
    of_word, same = known[0], known[1].reshape(-1)
    docs = [same[d] for d in docs]
    marked = telling[of_word].any(axis=1)

    lengths = np.array([len(d) for d in docs])
    place, chains = _chains(lengths)
    words = np.concatenate(docs)
    word_at = np.zeros(chains * CHAIN, dtype=np.int64)
    real, tag = np.zeros(chains * CHAIN, dtype=bool), np.zeros(chains * CHAIN, dtype=bool)
    word_at[place], real[place] = words, True
    tag[place] = marked[words] & np.repeat(toxic, lengths)
    word_at, real, tag = (x.reshape(-1, CHAIN).T for x in (word_at, real, tag))
    pairs = real[1:]
    true_moves = np.array([[(pairs & (tag[:-1] == i) & (tag[1:] == j)).sum() for j in (0, 1)] for i in (0, 1)], dtype=float)

    # Gradient ascent on the regularised likelihood, with a step size of its own for each weight.
    w, bias, log_moves = np.zeros(len(names)), float(np.log((tag.sum() + 1) / real.sum())), np.zeros((2, 2))
    past_w, past_moves = np.full(len(names), 1e-6), np.full((2, 2), 1e-6)
    for _ in range(rounds):
        score = w[of_word].sum(axis=1) + bias
        p, expected = marginals(np.where(real, score[word_at], 0), real, np.exp(log_moves))
        missed = np.bincount(word_at[real], (tag - p)[real], minlength=len(of_word))
        slope = np.bincount(of_word.ravel(), np.repeat(missed, of_word.shape[1]), minlength=len(names)) - 0.05 * w
        slope[0] = 0
        past_w += slope ** 2
        w += 0.7 * slope / np.sqrt(past_w)
        turn = true_moves - expected - 0.05 * log_moves
        past_moves += turn ** 2
        log_moves += 0.1 * turn / np.sqrt(past_moves)
    kept = {f: float(w[k]) for f, k in names.items() if abs(w[k]) > 1e-3}
    tagger = ToxicTagger(kept, bias, np.exp(log_moves))

    # Calibrate the document score on the same texts: two parameters, Newton's method.
    p = marginals(np.where(real, (w[of_word].sum(axis=1) + bias)[word_at], 0), real, tagger.moves)[0].T.reshape(-1)[place]
    ends, sums = np.cumsum(lengths), np.r_[0.0, np.cumsum(p)]
    x = np.stack([np.ones(len(docs)), np.log(np.maximum(sums[ends] - sums[ends - lengths], 0) + 0.01)], axis=1)
    weight = weight / weight.mean()
    beta = np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (weight * (toxic - p)) - 0.1 * beta
        beta += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), gradient)
    tagger.offset, tagger.slope = float(beta[0]), float(beta[1])
    return tagger


def learn_tagger(docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> ToxicTagger:
    """Fit on at most ``sample_documents`` labelled texts, chosen by a hash of their id.

    ``labels`` has doc_id and toxic (0 or 1; rows without either are ignored).
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    half = sample_documents // 2
    parts = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(half) for label in (0, 1)]
    chosen = F.broadcast(parts[0].unionByName(parts[1]))
    rows = (docs.where(F.length("text") <= SAMPLE_CHARACTERS).select("doc_id", "text").join(chosen, "doc_id")
            .groupBy("text").agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")).toArrow().sort_by("doc_id"))
    toxic = np.array(rows["toxic"].to_pylist(), dtype=int)
    taken = np.bincount(toxic, minlength=2)
    weight = np.array([totals[t] / taken[t] for t in toxic])
    return fit_tagger(rows["text"].to_pylist(), toxic, weight)


def score_texts(docs: DataFrame, tagger: ToxicTagger, text_col: str = "text", to: str = "toxicity") -> DataFrame:
    """The documents with a struct column ``to``: score (0 to 1) and spans, the offsets of toxic words.

    Null and empty texts get the score of a text without toxic words. A column
    already named ``to`` is replaced; all others stay.
    """
    model = docs.sparkSession.sparkContext.broadcast(tagger)

    @F.arrow_udf("struct<score: double, spans: array<struct<start: int, end: int>>>")
    def judge(texts: pa.Array) -> pa.Array:
        own, part, size, found = model.value, [], 0, []
        for text in texts:
            part.append(text.as_py() or "")
            size += len(part[-1])
            if size >= 6 * _WORDS_AT_ONCE:
                found += own.judge(part)
                part, size = [], 0
        found += own.judge(part)
        kind = pa.struct([("score", pa.float64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
        return pa.array([{"score": score, "spans": spans} for score, spans in found], kind)

    return docs.withColumn(to, judge(F.col(text_col)))


def held_out(id_col: str = "doc_id"):
    """True for the quarter of ids whose labels are kept for measuring, never for fitting."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score, with the number of toxic words found; the held-out quarter measures accuracy."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    tagger = learn_tagger(docs, read_table(spark, root, "labels").where(~held_out()))
    scored = score_texts(docs, tagger)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity.score").alias("score"),
                         (F.col("toxicity.score") >= 0.3).cast("int").alias("predicted"),
                         F.size("toxicity.spans").cast("long").alias("n_toxic_words"))
