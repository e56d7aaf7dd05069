"""Toxicity scoring with a small convolutional network over hashed word embeddings.

A word's embedding is the sum of the embeddings of its hashed features: the word
and its first letters, so that inflected and compound forms are recognised.
Filters of several widths slide over the text, each keeps its highest response
anywhere in it, and a logistic output weighs these. The network learns from every
labelled text: tasks go through their share of the texts, and after each pass the
mean of their weights is what all start the next one with.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.llm.languages import held_out, words_of
from cellpulse.llm.sieve import sift
from cellpulse.llm.staging import rows_at_once, stage, table

BUCKETS = 1 << 17
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 4
PREFIXES = (4, 5)
FEATURES = 1 + len(PREFIXES)
#: Features whose presence depends on the label less clearly than this (likelihood ratio) carry no weight.
CLEARNESS = 12.0
EPOCHS = 6
BATCH = 32
RATE = 0.02
#: Texts that a task should at least learn from in a pass.
TASK_TEXTS = 3000
#: Texts that a task holds at a time, in whole batches.
HELD_TEXTS = 32 * BATCH
REMEMBERED_WORDS = 200_000
#: Weights are added up as whole multiples of this, so that their mean does not depend on the order of the tasks.
WEIGHT_STEP = 2.0 ** -24
#: Outputs are told apart in steps of this size when thresholds are set.
OUTPUT_STEP = 2.0 ** -8
#: What a step of the training adds up over all texts.
SUMS = "lang string, place long, n long"
#: Labelled documents of a language needed to give it a threshold of its own.
LANGUAGE_DOCUMENTS = 50


def word_features(word: str) -> list[int]:
    """The buckets of a lower-case word and of its first letters."""
    names = [word] + [f"{word[:n]}-" for n in PREFIXES]
    return [zlib.crc32(x.encode()) % BUCKETS for x in names]


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class ToxicityModel:
    embeddings: np.ndarray = field(repr=False)      # buckets x dimensions
    filters: list[np.ndarray] = field(repr=False)   # per width: width x dimensions x filters
    biases: np.ndarray
    weights: np.ndarray
    offset: float = 0.0
    #: Score from which a document counts as toxic, by language; others use ``threshold``.
    thresholds: dict[str, float] = field(default_factory=dict)
    threshold: float = 0.5

    def responses(self, features: np.ndarray) -> np.ndarray:
        """What every position of every filter adds for words with these features."""
        vectors = self.embeddings[features].sum(axis=1)
        return np.concatenate([vectors @ w[k] for w in self.filters for k in range(len(w))], axis=1)

    def pool(self, responses: np.ndarray, starts: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's highest response over a text and where it starts. Short texts end in blanks.

        With ``starts`` only windows that start at one of the first so many words count.
        """
        blanks = np.zeros((max(WIDTHS) - 1, responses.shape[1]), np.float32)
        padded, best, where, column = np.concatenate([responses, blanks]), [], [], 0
        n = min(len(responses), starts or len(responses))
        for width in WIDTHS:
            total = np.zeros((n, FILTERS), np.float32)
            for k in range(width):
                total += padded[k:k + n, column:column + FILTERS]
                column += FILTERS
            at = total.argmax(axis=0)
            where.append(at)
            best.append(total[at, np.arange(FILTERS)])
        return np.concatenate(best), np.concatenate(where)

    def output(self, pooled: np.ndarray) -> float:
        return float(np.maximum(pooled + self.biases, 0) @ self.weights + self.offset)

    def scorer(self):
        """A column function: text to a score from 0 to 1. Texts without words get the score of no response."""
        shared = SparkSession.getActiveSession().sparkContext.broadcast(self)

        @F.pandas_udf("double")
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            known = _Responses(shared.value)
            for texts in batches:
                yield pd.Series([known.score(t) for t in texts], dtype="float64")
        return score

    def is_toxic(self, score: Column, lang: Column) -> Column:
        """Whether a score reaches the threshold of the document's language."""
        limit = F.lit(self.threshold)
        for name, value in self.thresholds.items():
            limit = F.when(lang == name, value).otherwise(limit)
        return score >= limit


class _WordRows(dict):
    """Row numbers of words in a growing table with what is known of their features.

    Most words have only features that carry no weight; they share row 0, which is all zeros.
    """

    def __init__(self, weighted: np.ndarray, width: int, kind: type):
        super().__init__()
        self.weighted = weighted.tolist()
        self.table = np.zeros((4096, width), kind)
        self.used = 1

    def row(self, features: list[int]) -> np.ndarray:
        raise NotImplementedError

    def __missing__(self, word: str) -> int:
        features = word_features(word)
        if not any(self.weighted[f] for f in features):
            self[word] = 0
            return 0
        row = self[word] = self.used
        self.used += 1
        if row == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[row] = self.row(features)
        return row

    def rows(self, text: str | None) -> np.ndarray:
        """The rows of a text's words, without what adds no new window: long runs of words without weight are cut."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
            self.used = 1
        words = words_of(text)
        rows, at = np.fromiter(map(self.__getitem__, words), np.int64, len(words)), np.arange(len(words))
        weighted_before = np.maximum.accumulate(np.where(rows > 0, at, -1))
        return rows[at - weighted_before <= max(WIDTHS)]


class _Responses(_WordRows):
    """The filter responses of words."""

    BLOCK = 1 << 16

    def __init__(self, model: ToxicityModel):
        super().__init__(np.any(model.embeddings != 0, axis=1), FILTERS * sum(WIDTHS), np.float32)
        self.model = model

    def row(self, features: list[int]) -> np.ndarray:
        return self.model.responses(np.array([features]))[0]

    def score(self, text: str | None) -> float:
        rows = self.rows(text)
        pooled = np.zeros(FILTERS * len(WIDTHS), np.float32)
        if len(rows):
            overlap = max(WIDTHS) - 1
            pooled = np.max([self.model.pool(self.table[rows[a:a + self.BLOCK + overlap]], self.BLOCK)[0]
                             for a in range(0, len(rows), self.BLOCK)], axis=0)
        return float(_sigmoid(self.model.output(pooled)))


class _Places(_WordRows):
    """The places of the words' weighted features among all weighted features, counted from 1."""

    def __init__(self, places: np.ndarray):
        super().__init__(places > 0, FEATURES, np.int32)
        self.places = places

    def row(self, features: list[int]) -> np.ndarray:
        return self.places[features]

    def gist(self, text: str) -> np.ndarray:
        """The places of a text's words, one blank for a text without words."""
        rows = self.rows(text)
        return self.table[rows if len(rows) else [0]]


def _count_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many texts of each label each feature occurs; the last place of a label counts its texts."""
    seen, known = np.zeros((2, BUCKETS + 1), np.int64), {}
    for rows in batches:
        for text, label in zip(rows["text"], rows["toxic"]):
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            found = set()
            for word in set(words_of(text)):
                if word not in known:
                    known[word] = word_features(word)
                found.update(known[word])
            seen[label, list(found) + [BUCKETS]] += 1
    place = np.flatnonzero(seen)
    yield pd.DataFrame({"lang": "", "place": place, "n": seen.ravel()[place]})


def _starting_embeddings(seen: np.ndarray, size: np.ndarray, rng) -> np.ndarray:
    """Embeddings whose first number is the log odds of a toxic document with the feature, the rest small noise.

    Features that say nothing clear about the label stay zero, so rare words are not learnt by heart.
    """
    size = size[:, None]
    share = seen.sum(axis=0) / size.sum()
    present, absent = seen, size - seen
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = 2 * np.nansum(present * np.log(present / (size * share))
                              + np.where(absent > 0, absent * np.log(absent / (size * (1 - share))), 0), axis=0)
    odds = np.log((seen[1] + 0.5) / size[1]) - np.log((seen[0] + 0.5) / size[0])
    out = rng.normal(0, 0.02, (BUCKETS, DIMENSIONS)).astype(np.float32)
    out[:, 0] = odds
    out[~(ratio >= CLEARNESS)] = 0
    return out


class _Batch:
    """The gists of some texts behind one another, each followed by blanks, and what the filters find in them."""

    def __init__(self, model: ToxicityModel, gists: list[np.ndarray]):
        lengths = np.array([len(g) // FEATURES for g in gists])
        ends = np.cumsum(lengths + max(WIDTHS) - 1)
        starts = ends - lengths - max(WIDTHS) + 1
        self.features = np.zeros((ends[-1] + max(WIDTHS), FEATURES), np.int64)
        inside = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        self.features[inside] = np.concatenate(gists).reshape(-1, FEATURES)
        self.vectors = model.embeddings[self.features].sum(axis=1)
        n, first = len(inside), np.cumsum(lengths) - lengths
        best, where = [], []
        for w in model.filters:
            total = sum(self.vectors[inside + k] @ w[k] for k in range(len(w)))
            top = np.maximum.reduceat(total, first)
            hit = np.where(total == np.repeat(top, lengths, axis=0), np.arange(n)[:, None], n)
            best.append(top)
            where.append(inside[np.minimum.reduceat(hit, first)])
        self.pooled, self.where = np.concatenate(best, axis=1), where
        self.active = np.maximum(self.pooled + model.biases, 0)
        self.outputs = self.active @ model.weights + model.offset


def _step(model: ToxicityModel, gists: list[np.ndarray], labels: np.ndarray, balance: np.ndarray, rate: float) -> None:
    """One step of gradient descent; only the windows that won the pooling are touched."""
    batch = _Batch(model, gists)
    error = ((_sigmoid(batch.outputs) - labels) * balance[labels] / len(labels)).astype(np.float32)
    back = error[:, None] * model.weights * (batch.active > 0)
    moved = np.zeros_like(model.embeddings)
    for i, w in enumerate(model.filters):
        g, grown = back[:, i * FILTERS:(i + 1) * FILTERS], np.zeros_like(w)
        for k in range(len(w)):
            at = batch.where[i] + k
            grown[k] = np.einsum("bf,bfd->df", g, batch.vectors[at])
            np.add.at(moved, batch.features[at], (g[:, :, None] * w[k].T)[:, :, None, :])
        w -= rate * grown
    model.biases -= rate * back.sum(axis=0)
    model.weights -= rate * (error @ batch.active)
    model.offset -= rate * float(error.sum())
    moved[0] = 0  # blanks and features without weight
    model.embeddings -= rate * moved


def _pack(model: ToxicityModel) -> np.ndarray:
    return np.concatenate([x.ravel() for x in (model.embeddings, *model.filters, model.biases, model.weights)] + [[model.offset]])


def _unpack(values: np.ndarray) -> ToxicityModel:
    shapes = [(w, DIMENSIONS, FILTERS) for w in WIDTHS] + [(FILTERS * len(WIDTHS),)] * 2
    sizes = [int(np.prod(x)) for x in shapes]
    embeddings, *rest = np.split(values.astype(np.float32), np.cumsum([len(values) - sum(sizes) - 1] + sizes))
    *filters, biases, weights = [x.reshape(shape) for x, shape in zip(rest, shapes)]
    return ToxicityModel(embeddings.reshape(-1, DIMENSIONS), filters, biases, weights, float(values[-1]))


def _learn(values: np.ndarray, balance: np.ndarray, rate: float) -> Callable:
    """A pass over a task's texts that gives the weights it ends with, times the number of texts."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, n = _unpack(values), 0
        for rows in batches:
            gists, labels = rows["gist"].tolist(), rows["toxic"].to_numpy(np.int64)
            for a in range(0, len(rows), BATCH):
                _step(model, gists[a:a + BATCH], labels[a:a + BATCH], balance, rate)
            n += len(rows)
        if n:
            ends = np.rint(_pack(model) / WEIGHT_STEP).astype(np.int64) * n
            yield pd.DataFrame({"lang": "", "place": np.arange(len(ends)), "n": ends})
    return run


def _count_outputs(values: np.ndarray) -> Callable:
    """How many texts of each language and label have each output: place is twice the output's step plus the label."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = _unpack(values)
        for rows in batches:
            gists = rows["gist"].tolist()
            outputs = np.concatenate([_Batch(model, gists[a:a + BATCH]).outputs for a in range(0, len(rows), BATCH)])
            step = np.rint(np.clip(outputs, -30, 30) / OUTPUT_STEP).astype(np.int64)
            found = pd.DataFrame({"lang": rows["lang"].fillna("").to_numpy(), "place": 2 * step + rows["toxic"].to_numpy(np.int64), "n": 1})
            yield found.groupby(["lang", "place"], as_index=False)["n"].sum()
    return run


def _shorten(places: np.ndarray) -> Callable:
    """Texts as their gists."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _Places(places)
        for rows in batches:
            yield pd.DataFrame({"lang": rows["lang"], "toxic": rows["toxic"], "gist": [known.gist(t).ravel() for t in rows["text"]]})
    return run


class _Local:
    """Marked texts in memory."""

    def __init__(self, rows: pd.DataFrame):
        self.rows = rows

    def total(self, step: Callable) -> pd.DataFrame:
        return pd.concat(list(step(iter([self.rows])))).groupby(["lang", "place"], as_index=False)["n"].sum()

    def shortened(self, places: np.ndarray, n: int) -> _Local:
        return _Local(pd.concat(list(_shorten(places)(iter([self.rows])))))


class _Spread:
    """Marked texts of a Spark table; only sums of fixed size reach the driver."""

    def __init__(self, rows: DataFrame):
        self.rows = rows

    def total(self, step: Callable) -> pd.DataFrame:
        with rows_at_once(self.rows.sparkSession, HELD_TEXTS):
            return self.rows.mapInPandas(step, SUMS).groupBy("lang", "place").agg(F.sum("n").alias("n")).toPandas()

    def shortened(self, places: np.ndarray, n: int) -> _Spread:
        with rows_at_once(self.rows.sparkSession, HELD_TEXTS):
            gists = stage(self.rows.mapInPandas(_shorten(places), "lang string, toxic int, gist array<int>"), "toxicity-gists")
        return _Spread(gists.coalesce(max(1, n // TASK_TEXTS)))


def _train(texts: _Local | _Spread, seed: int) -> ToxicityModel:
    """Train on all marked texts, then set the thresholds on them.

    With a label missing altogether the model gives every text that label's share as its score.
    """
    rng = np.random.default_rng(seed)
    filters = [rng.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for w in filters:
        w[:, 0, :] = 1 / np.sqrt(len(w))
    model = ToxicityModel(np.zeros((BUCKETS, DIMENSIONS), np.float32), filters,
                          np.zeros(FILTERS * len(WIDTHS), np.float32),
                          np.full(FILTERS * len(WIDTHS), 0.3, np.float32), -1.0)
    counts, seen = texts.total(_count_features), np.zeros(2 * (BUCKETS + 1))
    seen[counts["place"].to_numpy(np.int64)] = counts["n"]
    seen = seen.reshape(2, -1)
    size = seen[:, -1]
    if not size.all():
        model.weights[:] = 0
        model.offset = 30.0 if size[1] else -30.0
        return model
    start = _starting_embeddings(seen[:, :-1], size, rng)
    weighted = np.flatnonzero(np.any(start != 0, axis=1))
    places = np.zeros(BUCKETS, np.int32)
    places[weighted] = np.arange(1, len(weighted) + 1)
    gists = texts.shortened(places, int(size.sum()))
    model.embeddings = np.concatenate([np.zeros((1, DIMENSIONS), np.float32), start[weighted]])
    values, balance = _pack(model), size.sum() / (2 * size)
    for epoch in range(EPOCHS):
        ends = gists.total(_learn(values, balance, RATE * (1 - epoch / EPOCHS)))
        values[ends["place"].to_numpy(np.int64)] = ends["n"].to_numpy(np.float64) * WEIGHT_STEP / size.sum()
    outputs = gists.total(_count_outputs(values))
    model = _unpack(values)
    model.embeddings, trained = np.zeros((BUCKETS, DIMENSIONS), np.float32), model.embeddings
    model.embeddings[weighted] = trained[1:]
    # The score is moved so that 0.5 separates the labels best; languages then get their own thresholds.
    cut = _best_cut(outputs)
    model.offset -= cut
    for lang, mine in outputs[outputs["lang"] != ""].groupby("lang"):
        if mine["n"].sum() >= LANGUAGE_DOCUMENTS and mine["place"].mod(2).nunique() == 2:
            model.thresholds[lang] = float(_sigmoid(_best_cut(mine) - cut))
    return model


def train(texts: list[str], labels: np.ndarray, langs: list[str | None], seed: int = 7) -> ToxicityModel:
    """Train on labelled texts in memory, as ``fit`` does on tables."""
    return _train(_Local(pd.DataFrame({"text": texts, "toxic": np.asarray(labels, np.int64), "lang": langs})), seed)


def _best_cut(outputs: pd.DataFrame) -> float:
    """The output from which most documents are toxic: the widest gap among the cuts with the fewest errors."""
    step, toxic = outputs["place"] // 2, outputs["place"] % 2
    counts = outputs.assign(clean=outputs["n"] * (1 - toxic), toxic=outputs["n"] * toxic).groupby(step)[["clean", "toxic"]].sum()
    x = np.append(counts.index, counts.index[-1] + 2 / OUTPUT_STEP) * OUTPUT_STEP
    right = (counts["clean"].cumsum() + counts["toxic"].sum() - counts["toxic"].cumsum()).to_numpy()  # with the cut after each output
    best = np.flatnonzero(right == right.max())
    at = best[np.diff(x)[best].argmax()]
    return float((x[at] + x[at + 1]) / 2)


def fit(docs: DataFrame, labels: DataFrame, seed: int = 7) -> ToxicityModel:
    """Train on all of ``docs`` (doc_id, text, lang) that ``labels`` (doc_id, toxic) marks 0 or 1.

    Rows with a null label or text are not used. Of equal texts the one with the smallest doc_id counts.
    """
    marked = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("toxic IN (0, 1)")
    rows = sift(docs.select("doc_id", "text", "lang").filter(F.col("text").isNotNull()), "doc_id", marked.select("doc_id"))
    rows = rows.join(marked.hint("merge"), "doc_id")  # the labels grow with the texts
    texts = (rows.groupBy(F.sha2("text", 256).alias("digest")).agg(F.min(F.struct("doc_id", "toxic", "lang", "text")).alias("row"))
             .sortWithinPartitions("digest").select("row.text", "row.toxic", "row.lang"))
    return _train(_Spread(stage(texts, "toxicity-texts")), seed)


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from the labels of four fifths of the labelled ones."""
    docs, labels = table(spark, source_dir, "documents"), table(spark, source_dir, "labels")
    model = fit(docs, labels.filter(~held_out(F.col("doc_id"), 5, 0)))
    return (docs.withColumn("held_out", held_out(F.col("doc_id"), 5, 0)).withColumn("score", model.scorer()("text"))
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                    model.is_toxic(F.col("score"), F.col("lang")).alias("toxic_for_language")))


def keep_clean(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that do not reach the toxicity threshold of their language."""
    model = fit(docs, labels)
    rows = docs.select(F.struct(*docs.columns).alias("row"), model.scorer()("text").alias("score"))
    return rows.filter(~model.is_toxic(F.col("score"), F.col("row.lang"))).select("row.*")
