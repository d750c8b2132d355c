"""Toxicity scores from a linear-chain conditional random field that tags offending words."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.common import read_table, slices, stored, text_or_empty, unused, with_fields

#: Labelled texts that the model is fitted on, at most, chosen by a hash of their id.
TRAINING_ROWS = 20_000
#: Cues kept, at most: the strongest ones.
MOST_CUES = 50_000
#: A cue occurs in this many toxic training texts at least, and is this much likelier there (natural logarithm).
LEAST_TEXTS, LEAST_STRENGTH = 5, 2.5
#: Lengths of the word beginnings that may be cues, besides whole words.
BEGINNINGS = (4, 5, 6)
#: Words whose score a worker remembers.
REMEMBERED_WORDS = 500_000
#: Longer runs of cue words are learned from in pieces of this many words.
TRAINING_RUN = 100
#: Log odds below this all mean that a text has nothing toxic.
LEAST_ODDS = -6.0

LETTERS = re.compile(r"[^\W\d_]+")


def features(word: str) -> list[str]:
    """What can be a cue in a lower-case word: the word, and its beginnings marked by ``-``."""
    return [word, *(word[:n] + "-" for n in BEGINNINGS if len(word) >= n)]


def neighbours(words: list[str], place: int) -> list[str]:
    """The context of a word: the word before it, marked by ``<``, and the one after it, marked by ``>``."""
    return ["<" + w.lower() for w in words[max(place - 1, 0):place]] + [">" + w.lower() for w in words[place + 1:place + 2]]


@dataclass
class Tagger:
    """A linear-chain random field with the tags clean and toxic.

    Only words with a cue can be toxic. A toxic tag scores ``base``, the weights of the
    word's cues and neighbours, and ``stay`` if the word before it is toxic too; a
    clean tag scores 0. ``scale`` and ``shift`` turn the log odds of any toxic tag into
    the score of a text.
    """

    weights: dict[str, float] = field(default_factory=dict)
    base: float = 0.0
    stay: float = 0.0
    scale: float = 1.0
    shift: float = 0.0


class WordScores(dict):
    """Score of a toxic tag for each word by its own cues, -inf without one; remembers the words it was asked for."""

    def __init__(self, tagger: Tagger):
        super().__init__()
        self.tagger = tagger

    def __missing__(self, word: str) -> float:
        found = [self.tagger.weights[f] for f in features(word.lower()) if f in self.tagger.weights]
        value = self.tagger.base + sum(found) if found else -np.inf
        if len(self) < REMEMBERED_WORDS:
            self[word] = value
        return value


def cue_words(words: list[str], known: WordScores) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words with a cue, and their scores without the neighbours' weights."""
    own = np.fromiter(map(known.__getitem__, words), np.float64, len(words))
    places = np.flatnonzero(own > -np.inf)
    return places, own[places]


def forward_backward(score: np.ndarray, first: np.ndarray, stay: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """P(toxic) of each cue word, P(toxic together with the word before it), and each run's log sum over its taggings.

    ``first`` marks where runs of consecutive cue words begin. The word before a run has
    no cue and is clean, so runs are independent; all are worked through side by side.
    """
    begins = np.flatnonzero(first)
    lengths = np.diff(np.append(begins, len(score)))
    order = np.argsort(-lengths, kind="stable")
    by_length = -lengths[order]
    at = [begins[order[:np.searchsorted(by_length, -step)]] + step for step in range(max(lengths, default=0))]
    clean, toxic = np.zeros(len(score)), score.copy()  # log sums over the taggings up to a word, by its tag
    for now in at[1:]:
        clean[now] = np.logaddexp(clean[now - 1], toxic[now - 1])
        toxic[now] += np.logaddexp(clean[now - 1], stay + toxic[now - 1])
    after_clean, after_toxic = np.zeros(len(score)), np.zeros(len(score))  # the same over the words after it
    for now in reversed(at[1:]):
        next_toxic = score[now] + after_toxic[now]
        after_clean[now - 1] = np.logaddexp(after_clean[now], next_toxic)
        after_toxic[now - 1] = np.logaddexp(after_clean[now], stay + next_toxic)
    last = begins + lengths - 1
    log_sum = np.logaddexp(clean[last], toxic[last])
    total, both = np.repeat(log_sum, lengths), np.zeros(len(score))
    inner = np.flatnonzero(~first)
    both[inner] = np.exp(toxic[inner - 1] + stay + score[inner] + after_toxic[inner] - total[inner])
    return np.exp(toxic + after_toxic - total), both, log_sum


def log_odds(log_sum: np.ndarray) -> np.ndarray:
    """Log odds of any toxic tag, from the log sum over all taggings: the all-clean one has probability exp(-log sum)."""
    log_sum = np.maximum(log_sum, 1e-12)
    return np.maximum(log_sum + np.log(-np.expm1(-log_sum)), LEAST_ODDS)


def tag_texts(texts: list[str], tagger: Tagger, known: WordScores) -> tuple[np.ndarray, list[np.ndarray]]:
    """Log odds of any toxic word in each text, and the places of the words that are likelier toxic than clean."""
    places, scores = [np.zeros(0, np.int64)], [np.zeros(0)]
    for text in texts:
        words = LETTERS.findall(text)
        found, own = cue_words(words, known)
        for k, place in enumerate(found.tolist()):
            own[k] += sum(tagger.weights.get(c, 0.0) for c in neighbours(words, place))
        places.append(found)
        scores.append(own)
    sizes = [len(p) for p in places[1:]]
    place, text_of = np.concatenate(places), np.repeat(np.arange(len(texts)), sizes)
    first = np.ones(len(place), bool)
    first[1:] = (np.diff(place) != 1) | (np.diff(text_of) != 0)
    chance, _, log_sum = forward_backward(np.concatenate(scores), first, tagger.stay)
    odds = log_odds(np.bincount(text_of[first], log_sum, minlength=len(texts)))
    ends = np.cumsum(sizes, dtype=np.int64)
    return odds, [place[end - n:end][chance[end - n:end] >= 0.5] for n, end in zip(sizes, ends)]


def fit_field(runs: list[tuple[list[list[str]], int, int]], steps: int = 100, prior: float = 1.0) -> tuple[dict[str, float], float, float]:
    """Weights, ``base`` and ``stay`` of greatest likelihood for runs of cue words (names of each word, tag, count).

    The gradient is the observed less the expected counts, the latter by forward-backward.
    Each weight moves by its own step, which grows while the gradient keeps its sign and is
    halved when it turns. A normal prior keeps the weights finite. Neighbours seen fewer than
    ``LEAST_TEXTS`` times get no weight.
    """
    seen = Counter()
    for words, _, n in runs:
        for name in (name for word in words for name in word):
            seen[name] += n
    names = sorted(name for name, n in seen.items() if name[0] not in "<>" or n >= LEAST_TEXTS)
    ids = {name: i for i, name in enumerate(names)}
    lengths = [len(words) for words, _, _ in runs]
    first = np.zeros(sum(lengths), bool)
    first[np.cumsum([0, *lengths[:-1]])] = True
    tag, count = (np.repeat(np.array([r[k] for r in runs], float), lengths) for k in (1, 2))
    pairs = [(place, ids[name]) for place, word in enumerate(w for words, _, _ in runs for w in words) for name in word if name in ids]
    word_of, name_of = np.array(pairs, np.int64).reshape(-1, 2).T
    weights, step, before = np.zeros(len(names) + 2), np.full(len(names) + 2, 0.1), np.zeros(len(names) + 2)
    for _ in range(steps):
        *own, base, stay = weights
        score = base + np.bincount(word_of, np.array(own)[name_of], minlength=len(first))
        toxic, both, _ = forward_backward(score, first, stay)
        missing = count * (tag - toxic)
        slope = np.concatenate([np.bincount(name_of, missing[word_of], minlength=len(names)),
                                [missing.sum(), (count * (tag - both))[~first].sum()]]) - prior * weights
        step = np.clip(step * np.where(slope * before > 0, 1.2, np.where(slope * before < 0, 0.5, 1.0)), 1e-6, 1.0)
        weights, before = weights + np.sign(slope) * step, slope
    *own, base, stay = weights.tolist()
    return dict(zip(names, own)), base, stay


def fit_scores(x: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve through (x, label), by Newton's method with a weak prior."""
    w, data = np.zeros(2), np.stack([x, np.ones_like(x)], axis=1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(data @ w, -30, 30)))
        slope = data.T @ (toxic - p) - 0.1 * w
        curve = (data * (p * (1 - p))[:, None]).T @ data + 0.1 * np.eye(2)
        change = np.clip(np.linalg.solve(curve, slope), -2, 2)
        w = w + change
        if np.abs(change).max() < 1e-6:
            break
    return float(w[0]), float(w[1])


def train_tagger(docs: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                 label_column: str = "toxic", most_rows: int = TRAINING_ROWS) -> Tagger:
    """Fit a tagger on at most ``most_rows`` labelled texts, chosen by a hash of their id.

    Cues are words and word beginnings much likelier in toxic texts. Their words are labelled
    toxic in toxic texts and clean in others; the random field learns from all of them.
    An id labelled more than once counts as toxic if any label says so; null labels
    are left out. Without texts of both kinds the tagger finds nothing toxic.
    """
    chosen = (labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
              .groupBy(F.col(id_column).alias("_id")).agg((F.max(F.col(label_column).cast("int")) > 0).cast("int").alias("_toxic"))
              .orderBy(F.xxhash64("_id"), "_id").limit(most_rows))
    texts = docs.select(F.col(id_column).alias("_id"), text_or_empty(text_column).alias("text"))
    sample = stored(texts.join(F.broadcast(chosen), "_id").select("text", F.col("_toxic").alias("toxic")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: tuple[Counter, Counter] = (Counter(), Counter())
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                seen[toxic].update({f for w in set(LETTERS.findall(text)) for f in features(w.lower())})
            names = list(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([c[f] for f in names], pa.int64()) for c in seen)], ["cue", "clean", "toxic"])

    texts_of = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(texts_of) < 2:
        return Tagger()
    counts = sample.mapInArrow(count, "cue string, clean long, toxic long").groupBy("cue").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    strength = F.log((F.col("toxic") + 0.5) / (texts_of[1] + 1)) - F.log((F.col("clean") + 0.5) / (texts_of[0] + 1))
    strongest = (counts.where(F.col("toxic") >= LEAST_TEXTS).withColumn("strength", strength)
                 .where(F.col("strength") >= LEAST_STRENGTH).orderBy(F.desc(F.col("strength") * F.log("toxic")), "cue").limit(MOST_CUES))
    cues = Tagger({r["cue"]: 0.0 for r in strongest.collect()})

    def cue_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordScores(cues)
        for batch in batches:
            runs, tags = [], []
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words, last = LETTERS.findall(text), -2
                for place in cue_words(words, known)[0].tolist():
                    if last != place - 1 or len(runs[-1]) == TRAINING_RUN:
                        runs.append([])
                        tags.append(toxic)
                    runs[-1].append([f for f in features(words[place].lower()) if f in cues.weights] + neighbours(words, place))
                    last = place
            yield pa.RecordBatch.from_arrays([pa.array(runs, pa.list_(pa.list_(pa.string()))), pa.array(tags, pa.int32())], ["run", "toxic"])

    runs = sample.mapInArrow(cue_runs, "run array<array<string>>, toxic int").groupBy("run", "toxic").count().collect()
    if not runs:
        return Tagger()
    tagger = Tagger(*fit_field(sorted((r["run"], r["toxic"], r["count"]) for r in runs)))

    def odds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordScores(tagger)
        for batch in batches:
            for part in slices(batch, "text"):
                found, _ = tag_texts(part.column("text").to_pylist(), tagger, known)
                yield pa.RecordBatch.from_arrays([pa.array(found), part.column("toxic")], ["odds", "toxic"])

    judged = np.array(sorted(map(tuple, sample.mapInArrow(odds, "odds double, toxic int").collect())), float)
    tagger.scale, tagger.shift = fit_scores(judged[:, 0], judged[:, 1])
    return tagger


def score_texts(docs: DataFrame, tagger: Tagger, *, text_column: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_spans``: offsets of the offending words in the text.

    A span covers consecutive words, each of which is tagged toxic with a probability
    of at least one half; begin and end count characters. A null or empty text gets
    the score of a text without any cue and no spans. Rows are neither dropped nor
    shuffled; columns already so named are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(tagger)  # bounded by MOST_CUES and the words next to them in the sample
    others, own = [c for c in docs.columns if c not in {"toxicity", "toxic_spans"}], unused(docs, "_text")

    def spans(text: str, toxic: np.ndarray) -> list[dict]:
        found, at = [], set(toxic.tolist())
        last = -2
        for k, match in enumerate(LETTERS.finditer(text)):
            if k in at:
                if last == k - 1:
                    found[-1]["end"] = match.end()
                else:
                    found.append({"begin": match.start(), "end": match.end()})
                last = k
        return found

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = model.value
        known = WordScores(tagger)
        for batch in batches:
            for part in slices(batch, own):
                texts = part.column(own).to_pylist()
                odds, toxic = tag_texts(texts, tagger, known)
                scores = 1 / (1 + np.exp(-np.clip(tagger.scale * odds + tagger.shift, -30, 30)))
                offsets = [spans(text, at) if len(at) else [] for text, at in zip(texts, toxic)]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in others), pa.array(scores, pa.float64()),
                     pa.array(offsets, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))], [*others, "toxicity", "toxic_spans"])

    schema = with_fields(docs.select(*others), "toxicity double, toxic_spans array<struct<begin:bigint,end:bigint>>")
    return docs.select(*others, text_or_empty(text_column).alias(own)).mapInArrow(score, schema)


def held_out(id_column: str = "doc_id"):
    """Whether a document belongs to the fifth that no model learns from."""
    return F.crc32(F.col(id_column).cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, by a tagger fitted on labelled documents outside the held-out fifth."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    tagger = train_tagger(docs, labels.where(~held_out()))
    scored = score_texts(docs.select("doc_id", "text"), tagger)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), F.size("toxic_spans").alias("n_spans"))
