"""Accept or reject URLs: explicit rules first, a character model for the rest.

URLs that a rule decides train two variable-order Markov models over
characters, one of accepted and one of rejected URLs. Any other URL is judged
by the difference of its log-likelihoods divided by its length, against a
threshold calibrated on decided URLs that the models have not seen.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from fleetlens.llm.common import lower_ascii, stored


class Rule(NamedTuple):
    """Applies to `host` and its subdomains where the path starts with `path`."""

    verdict: str
    host: str
    path: str


#: Longest context in characters, and the count that each order's estimate
#: gives to that of the next shorter context.
ORDER, PRIOR = 4, 2.0
#: Counts lie in so many hashed slots; this bounds the model whatever the corpus.
SLOTS = 1 << 18
#: One in so many of the decided URLs calibrates the threshold.
HELD_OUT = 5


def host_of(url: Column) -> Column:
    """After the first '://' up to '/', '?', '#' or the end, A-Z lower-cased."""
    return lower_ascii(F.regexp_extract(_rest(url), r"^[^/?#]*", 0))


def path_of(url: Column) -> Column:
    """After the host up to '?', '#' or the end."""
    return F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1)


def _rest(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def decided_by(rules: list[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as (rule, verdict), else null. Of equally long ones the first wins."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(reversed(rules), key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def _characters(host: Column, path: Column) -> Column:
    """What the models read: any number counts as one digit, ends are marked."""
    return F.concat(F.lit("^" * (ORDER + 1)), F.regexp_replace(F.concat(host, path), r"\d+", "0"), F.lit("$"))


def _positions(urls: DataFrame) -> DataFrame:
    """One row for each character of each URL."""
    return urls.withColumn("at", F.explode(F.sequence(F.lit(ORDER + 2), F.length("characters"))))


def _slot(end: Column, length: int, slots: int) -> Column:
    """Where the string of so many characters up to `end` is counted."""
    return F.pmod(F.xxhash64(F.substring(F.col("characters"), end - length + 1, F.lit(length)), F.lit(length)), F.lit(slots))


def _count(decided: DataFrame, slots: int) -> DataFrame:
    """(slot, accepted, rejected) for all strings of up to ORDER + 1 characters.

    A string's count is also that of the context it is for the next character.
    The table has `slots` rows at most.
    """
    at = F.col("at")
    lengths = F.explode(F.array(*[_slot(at, n, slots) for n in range(ORDER + 2)]))
    return (_positions(decided).select("verdict", lengths.alias("slot")).groupBy("slot").agg(
        F.count_if(F.col("verdict") == "allow").alias("accepted"), F.count_if(F.col("verdict") == "block").alias("rejected")))


def _score(urls: DataFrame, counts: DataFrame, slots: int, *keep: str) -> DataFrame:
    """Log-likelihood of the accepting model less that of the rejecting one, by character."""
    rows, at = _positions(urls), F.col("at")
    accepted = rejected = F.lit(1 / 128)
    seen = lambda name: F.coalesce(F.col(name), F.lit(0))
    for n in range(ORDER + 1):
        for name, slot in ((f"context{n}", _slot(at - 1, n, slots)), (f"string{n}", _slot(at, n + 1, slots))):
            table = counts.select(F.col("slot").alias(name), F.col("accepted").alias(f"{name}_a"), F.col("rejected").alias(f"{name}_r"))
            rows = rows.withColumn(name, slot).join(F.broadcast(table), name, "left").drop(name)
        accepted = (seen(f"string{n}_a") + PRIOR * accepted) / (seen(f"context{n}_a") + PRIOR)
        rejected = (seen(f"string{n}_r") + PRIOR * rejected) / (seen(f"context{n}_r") + PRIOR)
    return rows.groupBy("id", *keep).agg(F.avg(F.ln(accepted) - F.ln(rejected)).alias("score"))


def _threshold(scored: DataFrame) -> float:
    """Where the shares of wrongly accepted and wrongly rejected URLs add up to least; 0 if a class is missing.

    Scores are counted in steps of 0.01 between -10 and 10, which bounds the rows read.
    """
    step = F.round(F.greatest(F.lit(-10.0), F.least(F.lit(10.0), "score")) * 100).cast("int")
    rows = sorted(scored.groupBy(step.alias("step")).agg(
        F.count_if(F.col("verdict") == "allow"), F.count_if(F.col("verdict") == "block")).collect())
    if not rows or not sum(r[1] for r in rows) or not sum(r[2] for r in rows):
        return 0.0
    steps, good, bad = np.array(rows, dtype=float).T
    wrong = np.concatenate([[0], np.cumsum(good) / good.sum()]) + 1 - np.concatenate([[0], np.cumsum(bad) / bad.sum()])
    edges = np.concatenate([[steps[0] - 1], (steps[1:] + steps[:-1]) / 2, [steps[-1] + 1]])
    return float(np.median(edges[wrong == wrong.min()]) / 100)


def judge_urls(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url",
               slots: int = SLOTS) -> DataFrame:
    """A verdict for every URL.

    Returns page_id, host, path, rule (the one that decides, as host and path,
    else null), verdict (allow or block) and score, the difference by character
    less the threshold; URLs without a rule are allowed from 0 on. A URL that is
    null or lacks '://' has an empty host and path and is judged like others.
    If the rules accept none or reject none, all others are allowed.
    """
    parsed = pages.select(F.col(id_col).alias("page_id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"))
    parsed = parsed.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    parsed = parsed.select("*", decided_by(rules, F.col("host"), F.col("path")).alias("decided"),
                           _characters(F.col("host"), F.col("path")).alias("characters"))
    known = parsed.filter("decided is not null").select(F.xxhash64("characters").alias("id"), "characters", "decided.verdict")
    held_out = F.pmod("id", F.lit(HELD_OUT)) == 0
    counts = stored(_count(known.filter(~held_out), slots), "url-strings")
    threshold = _threshold(_score(known.filter(held_out), counts, slots, "verdict"))
    # Equal strings have equal scores, so each is scored once.
    different = parsed.select(F.xxhash64("characters").alias("id"), "characters").distinct()
    scores = _score(different, counts, slots)
    both = len({r.verdict for r in rules}) == 2
    return parsed.withColumn("id", F.xxhash64("characters")).join(scores, "id").withColumn("score", F.col("score") - threshold).select(
        "page_id", "host", "path", "decided.rule",
        F.coalesce("decided.verdict", F.when((F.col("score") >= 0) | F.lit(not both), "allow").otherwise("block")).alias("verdict"),
        "score")
