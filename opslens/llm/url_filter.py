"""URL verdicts: hand-written rules first, a small learned model for the rest.

The model is a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled URLs.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = 1 << 16
GRAMS = (3, 4, 5)
MAX_LABELLED = 4000


def host(url: Column | str) -> Column:
    """What stands between the first :// and the next slash, question mark or hash, with a-z for A-Z."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path(url: Column | str) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(rules: list[tuple[str, str]]) -> Column:
    """The longest rule (verdict, host/path) that fits the columns host and path, as a struct; null if none does.

    A rule holds for its host and all subdomains where the path starts with the rule's.
    """
    found = []
    for verdict, pattern in rules:
        domain, _, start = pattern.partition("/")
        fits = ((F.col("host") == domain) | F.endswith("host", F.lit(f".{domain}"))) & F.startswith("path", F.lit(f"/{start}"))
        found.append(F.when(fits, F.struct(F.lit(len(pattern)).alias("length"), F.lit(pattern).alias("rule"),
                                           F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*found)) if found else F.lit(None).cast(
        "struct<length: int, rule: string, verdict: string>")


def features(url_host: str, url_path: str) -> np.ndarray:
    """Hashed n-grams of a host and a path; the first feature is always on."""
    marked = [f"^{url_host}$".encode(), f"{url_path}$".encode()]
    grams = {zlib.crc32(text[at:at + size], place) % (FEATURES - 1) + 1
             for place, text in enumerate(marked) for size in GRAMS for at in range(len(text) - size + 1)}
    return np.array([0, *sorted(grams)])


def train(rows: list[tuple[str, str, bool]], rounds: int = 300, rate: float = 2.0, decay: float = 1e-4) -> np.ndarray:
    """Weights of a logistic regression on (host, path, blocked) rows, both labels weighing the same."""
    weights = np.zeros(FEATURES)
    blocked = np.array([row[2] for row in rows], float)
    if len(set(blocked)) < 2:  # nothing to tell apart: always that label, or allow
        weights[0] = 9.0 if len(blocked) and blocked[0] else -9.0
        return weights
    own = [features(*row[:2]) for row in rows]
    index, row = np.concatenate(own), np.repeat(np.arange(len(own)), [len(x) for x in own])
    value = 1 / np.sqrt([len(x) for x in own])[row]
    share = np.where(blocked == 1, 0.5 / blocked.sum(), 0.5 / (1 - blocked).sum())
    for _ in range(rounds):
        scores = np.bincount(row, weights[index] * value)
        error = (1 / (1 + np.exp(-scores)) - blocked) * share
        weights -= rate * 10 * np.bincount(index, error[row] * value, FEATURES) + rate * decay * weights
    return weights


def blocked_score(weights: np.ndarray):
    """A column function of host and path: how likely the URL should be blocked, 0 to 1."""
    @F.arrow_udf("double")
    def score(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        sums = [weights[own].sum() / np.sqrt(len(own)) for own in map(features, hosts.to_pylist(), paths.to_pylist())]
        return pa.array(1 / (1 + np.exp(-np.array(sums, float))))
    return score


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Add host, path, rule and verdict (allow or block) to rows with a url.

    ``labelled`` holds url and blocked; at most MAX_LABELLED rows of each label
    are learned from, taken in the order of their hash.  Rows with a null url
    or without :// have an empty host and path and get the model's verdict.
    Other columns stay; those with the four names are replaced.
    """
    parts = {"host": host("url"), "path": path("url")}
    known = labelled.where("blocked is not null").select(*[c.alias(n) for n, c in parts.items()], "blocked").distinct()
    sample = [tuple(row) for value in (True, False) for row in known.where(F.col("blocked") == value)
              .orderBy(F.xxhash64("host", "path"), "host", "path").limit(MAX_LABELLED).collect()]
    score = blocked_score(train(sample))
    found = pages.withColumns(parts).withColumn("rule", fitting_rule(rules))
    return found.withColumn("verdict", F.coalesce(
        F.col("rule.verdict"), F.when(score("host", "path") >= 0.5, "block").otherwise("allow"))
    ).withColumn("rule", F.col("rule.rule"))
