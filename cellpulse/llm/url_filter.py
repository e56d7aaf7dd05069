"""Judging URLs by rules and, where no rule fits, by two character language models.

One model is learnt from the URLs that rules allow, the other from those they
block. Both predict each character from up to four before it; longer contexts
are smoothed by shorter ones. A URL is allowed if the difference of its log
likelihoods, divided by its length, reaches a threshold calibrated on URLs whose
rule verdict is known and that were kept out of the counts.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.llm.staging import stage, table

ALLOW, BLOCK = "allow", "block"
RULES = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}
GRAM = 5
#: Weight of the shorter context, in characters seen.
SMOOTHING = 2.0
ALPHABET = 128
#: Counts of characters in a row up to this length are few; those of longer ones are too many to broadcast.
BROADCAST_GRAM = 3
#: One labelled URL in so many is kept out of the counts, for the threshold.
CALIBRATION_SHARE = 5
_START = "\n"
#: After the first "://": the host, then the path.
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host(url: Column) -> Column:
    """The host in lower case (A to Z only); empty without "://"."""
    found = F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit(""))
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """The path up to a query or fragment; empty without "://"."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(host_: Column, path_: Column, rules) -> Column:
    """The longest rule that fits: its host or a subdomain of it, and a path that starts with the rule's."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host_ == name) | host_.endswith("." + name)) & path_.startswith(slash + rest)
        out = F.when(fits, rule).otherwise(out)
    return out


def _windows(text: Column) -> Column:
    """Each character of the text with the GRAM - 1 characters before it."""
    padded = F.concat(F.lit(_START * (GRAM - 1)), text)
    return F.when(F.length(text) > 0, F.transform(F.sequence(F.lit(1), F.length(text)),
                                                  lambda i: padded.substr(i, F.lit(GRAM))))


def _log_ratios(urls: DataFrame) -> DataFrame:
    """For each window of the URLs: the log probability of its last character if allowed, less that if blocked."""
    windows = stage(urls.select(F.explode(_windows(F.col("address"))).alias("window"), "allowed", "blocked")
                    .groupBy("window").agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked")),
                    "url-windows")
    out, chance = windows.select("window"), {ALLOW: F.lit(1 / ALPHABET), BLOCK: F.lit(1 / ALPHABET)}
    for n in range(1, GRAM + 1):
        gram, context = F.right("window", F.lit(n)), F.substring(F.right("window", F.lit(n)), 1, n - 1)
        for name, key in (("gram", gram), ("context", context)):
            counts = windows.groupBy(key.alias("key")).agg(F.sum("allowed").alias(f"{name}_{ALLOW}"),
                                                           F.sum("blocked").alias(f"{name}_{BLOCK}"))
            if n > BROADCAST_GRAM:
                counts = counts.hint("merge")
            out = out.withColumn("key", key).join(counts, "key").drop("key")
        chance = {v: (F.col(f"gram_{v}") + SMOOTHING * chance[v]) / (F.col(f"context_{v}") + SMOOTHING)
                  for v in chance}
        out = out.select("window", *[c.alias(f"chance_{v}") for v, c in chance.items()])
        chance = {v: F.col(f"chance_{v}") for v in chance}
    return out.select("window", (F.log(chance[ALLOW]) - F.log(chance[BLOCK])).alias("ratio"))


def _threshold(scored: DataFrame) -> float:
    """The score that best tells known allowed URLs from blocked ones; 0 if either kind is missing."""
    # Scores in steps of 0.01 between -5 and 5, so at most 1001 rows reach the driver.
    step = F.round(F.greatest(F.lit(-5.0), F.least(F.lit(5.0), F.col("score"))), 2)
    rows = (scored.groupBy(step.alias("score")).agg(F.sum("allowed_rows").alias("allowed"),
                                                    F.sum("blocked_rows").alias("blocked"))
            .orderBy("score").collect())
    allowed, blocked = sum(r["allowed"] for r in rows), sum(r["blocked"] for r in rows)
    if not allowed or not blocked:
        return 0.0
    best, cut, kept, stopped = -1.0, 0.0, allowed, 0
    for r in rows:  # allow from this score on
        if (quality := kept / allowed + stopped / blocked) > best:
            best, cut = quality, r["score"]
        kept, stopped = kept - r["allowed"], stopped + r["blocked"]
    return cut


def judge(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``pages`` (page_id, url) with host, path, rule, verdict and score.

    ``rules`` maps host/path rules to ``allow`` or ``block``. URLs that are null or
    lack "://" have an empty host and path, fit no rule and score 0. Every row is
    judged, also when page_id is null or repeats; other columns are ignored.
    """
    parsed = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    verdict = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else None
    ruled = parsed.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    known = F.when(F.col("rule").isNotNull(), verdict[F.col("rule")]) if rules else F.lit(None).cast("string")
    ruled = ruled.withColumn("known", known).withColumn("address", F.concat("host", "path"))
    # Equal addresses are scored once and counted as often as they occur.
    distinct = ruled.groupBy("address").agg(F.count_if(F.col("known") == ALLOW).alias("allowed_rows"),
                                            F.count_if(F.col("known") == BLOCK).alias("blocked_rows"))
    counted = F.pmod(F.xxhash64("address"), F.lit(CALIBRATION_SHARE)) != 0
    urls = stage(distinct.withColumn("allowed", F.when(counted, F.col("allowed_rows")).otherwise(0))
                 .withColumn("blocked", F.when(counted, F.col("blocked_rows")).otherwise(0)), "urls")
    # Merged: Spark judges the windows by the size of the URLs' file and would broadcast them all.
    scores = stage(urls.withColumn("window", F.explode(_windows(F.col("address"))))
                   .join(_log_ratios(urls).hint("merge"), "window").groupBy("address", "allowed_rows", "blocked_rows")
                   .agg((F.round(F.sum("ratio"), 6) / F.count("*")).alias("score")), "url-scores")
    calibration = scores.filter(F.pmod(F.xxhash64("address"), F.lit(CALIBRATION_SHARE)) == 0)
    threshold = _threshold(calibration)
    score = F.coalesce("score", F.lit(0.0))
    return (ruled.join(scores.select("address", "score").hint("merge"), "address", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("known", F.when(score >= threshold, ALLOW).otherwise(BLOCK)).alias("verdict"),
                    score.alias("score")))


def judge_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page's URL judged by the standing rules or by the two models."""
    return judge(table(spark, source_dir, "pages"))
