"""Language identification: whole words first, shorter and shorter letter runs for unseen words.

The model holds, for every language, how frequent each common word is and how
frequent each common letter n-gram (with word ends marked) is. A word the model
knows is scored by its log frequencies. For an unseen word the longest n-grams
that the model knows speak instead. A text gets the language with the highest sum.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.llm.staging import stage, table

UNDETERMINED = "und"
LONGEST_GRAM = 4
#: A word or n-gram is known if it makes up this share of some language's words or n-grams of its
#: length. Shares add up to 1, so the model holds at most 1 / KNOWN_SHARE entries a language and length.
KNOWN_SHARE = 4e-6
#: Longer letter runs are read as several words.
WORD_LETTERS = 40
#: What Python counts as part of a word, although it is neither a letter nor a digit: fractions, raised digits and the like.
SIGNS = frozenset(c for c in map(chr, range(sys.maxunicode + 1)) if c.isalnum() and not c.isalpha() and not c.isdecimal())
WORD = re.compile(rf"[^\W\d_]{{1,{WORD_LETTERS}}}")
SMOOTHING = 0.5
REMEMBERED_WORDS = 400_000


def words_of(text: str | None) -> list[str]:
    """The lower-case words of a text in their order."""
    if not text:
        return []
    text = text.lower()
    words = WORD.findall(text)
    # Signs are rare, and a pattern that leaves them out of words takes ten times as long.
    if words and not "".join(words).isalpha():
        words = WORD.findall(text.translate(dict.fromkeys(map(ord, SIGNS.intersection(text)), " ")))
    return words


def _padded(word: Column) -> Column:
    return F.concat(F.lit("_"), word, F.lit("_"))


def count_grams(docs: DataFrame) -> DataFrame:
    """How often each word (n = 0) and letter n-gram occurs in each language: n, gram, lang, times."""
    found = F.regexp_extract_all(F.lower("text"), F.lit(rf"(\p{{L}}{{1,{WORD_LETTERS}}})"), F.lit(1))
    words = stage(docs.select("lang", F.explode(found).alias("gram"))
                  .groupBy("lang", "gram").agg(F.count("*").alias("times")), "language-words")

    def of_length(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.length("gram") + 3 - n)
        return F.transform(starts, lambda i: F.struct(F.lit(n).alias("n"), _padded(F.col("gram")).substr(i, F.lit(n))
                                                      .alias("gram")))

    usable = [F.when(F.length("gram") + 2 >= n, of_length(n)).otherwise(F.array().cast("array<struct<n:int,gram:string>>"))
              for n in range(1, LONGEST_GRAM + 1)]
    grams = (words.select("lang", "times", F.explode(F.concat(*usable)).alias("g"))
             .groupBy("g.n", "g.gram", "lang").agg(F.sum("times").alias("times")))
    return words.select(F.lit(0).alias("n"), "gram", "lang", "times").unionByName(grams)


@dataclass
class LanguageModel:
    """``known[n]`` maps a word (n = 0) or n-gram to its log frequency in each of ``languages``."""

    languages: list[str]
    known: list[dict[str, np.ndarray]] = field(repr=False)

    def word_scores(self, word: str) -> np.ndarray:
        exact = self.known[0].get(word)
        if exact is not None:
            return exact
        marked = f"_{word}_"
        for n in range(LONGEST_GRAM, 0, -1):
            grams = self.known[n]
            found = [grams[g] for i in range(len(marked) - n + 1) if (g := marked[i:i + n]) in grams]
            if found:
                return np.mean(found, axis=0)
        return np.zeros(len(self.languages), np.float32)

    def predictor(self):
        """A column function: text to struct<lang_pred, score>.

        Texts that are null or hold no letter give ``und`` and 0. Otherwise the score
        is the probability of the language under equal priors. Ties go to the language
        that sorts first.
        """
        shared = SparkSession.getActiveSession().sparkContext.broadcast(self)

        @F.pandas_udf("lang_pred string, score double")
        def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            scorer = _Scorer(shared.value)
            for texts in batches:
                yield pd.DataFrame([scorer.predict(t) for t in texts], columns=["lang_pred", "score"])
        # Spark would otherwise predict once to filter and again to select.
        return predict.asNondeterministic()


class _Scorer(dict):
    """Row numbers of words in a growing table of their scores."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.scores = np.zeros((1024, len(model.languages)), np.float32)

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        if row == len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        self.scores[row] = self.model.word_scores(word)
        return row

    def predict(self, text: str | None) -> tuple[str, float]:
        words = words_of(text)
        if not words or not self.model.languages:
            return UNDETERMINED, 0.0
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        total = self.scores[rows].sum(axis=0, dtype=np.float64)
        best = int(total.argmax())
        return self.model.languages[best], float(1 / np.exp(total - total[best]).sum())


def fit(docs: DataFrame, known_share: float = KNOWN_SHARE) -> LanguageModel:
    """Learn from all rows of ``docs`` (text, lang) where neither is null; other columns are ignored.

    With no such rows the model knows no language and calls every text ``und``.
    """
    counts = stage(count_grams(docs.select("text", "lang").dropna()), "language-grams")
    totals = counts.groupBy("n", "lang").agg(F.sum("times").alias("total"), F.count("*").alias("kinds"))
    common = (counts.join(F.broadcast(totals), ["n", "lang"]).groupBy("n", "gram")
              .agg(F.collect_list(F.struct("lang", "times")).alias("by_lang"),
                   F.max(F.col("times") / F.col("total")).alias("share"))
              .filter(F.col("share") >= known_share).select("n", "gram", "by_lang"))
    sums = {(r["n"], r["lang"]): (r["total"], r["kinds"]) for r in totals.collect()}  # a few rows a language
    languages = sorted({lang for _, lang in sums})
    place = {lang: i for i, lang in enumerate(languages)}
    known: list[dict[str, np.ndarray]] = [{} for _ in range(LONGEST_GRAM + 1)]
    mass = np.ones((LONGEST_GRAM + 1, len(languages)))
    for (n, lang), (total, kinds) in sums.items():
        mass[n, place[lang]] = total + SMOOTHING * kinds
    for row in common.toLocalIterator():
        times = np.full(len(languages), SMOOTHING)
        for lang, n_times in row["by_lang"]:
            times[place[lang]] += n_times
        known[row["n"]][row["gram"]] = np.log(times / mass[row["n"]]).astype(np.float32)
    return LanguageModel(languages, known)


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold kept for testing, by the checksum of its id."""
    return F.crc32(doc_id.cast("string")) % folds == fold


def identify_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled three quarters of them."""
    docs = table(spark, source_dir, "documents").withColumn("held_out", held_out(F.col("doc_id"), 4, 2))
    predict = fit(docs.filter(~F.col("held_out"))).predictor()
    return (docs.withColumn("found", predict("text"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))


def keep_identified(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose language is found with at least this score, with ``lang`` set to it.

    The model is learnt from the rows' own languages. Texts without a letter go.
    """
    predict = fit(docs).predictor()
    rows = docs.select(F.struct(*docs.columns).alias("row"), predict("text").alias("found"))
    kept = rows.filter((F.col("found.lang_pred") != UNDETERMINED) & (F.col("found.score") >= least_score))
    return kept.select(*[F.col("found.lang_pred").alias(c) if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns])
