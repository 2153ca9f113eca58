"""Allow or block pages by their URL: explicit rules first, a character model for the rest.

The URLs that a rule decides are the model's labelled samples.  It learns what
allowed and blocked URLs look like and judges those that no rule fits.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsentry.llm.charmodel import best_cut, score, train
from chainsentry.llm.store import Workspace


class Rule(NamedTuple):
    """A rule for a host, all its subdomains, and the paths that begin with ``path``."""

    host: str
    path: str
    allow: bool


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z lower-cased."""
    return _lower(F.regexp_extract(_rest(url), r"(?s)^[^/?#]*", 0))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_rest(url), r"(?s)^[^/?#]*([^?#]*)", 1)


def _rest(url: Column) -> Column:
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_verdicts(spark: SparkSession, pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url).

    The longest fitting rule decides.  Without one, the mean log-likelihood
    ratio of the URL's host and path is compared with a cut that is calibrated on
    URLs kept back from training.  Returns page_id, host, path, rule (null if none
    fits), verdict (allow or block) and score.  A null URL or one without ``://``
    has an empty host and path and a score of 0.  The rules are a short list, as
    one expression tests them all.
    """
    work = Workspace(spark, "url-verdicts")
    rule, allow = F.lit(None).cast("string"), F.lit(None).cast("boolean")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        host = F.lower(F.lit(r.host))
        fits = ((F.col("host") == host) | F.endswith("host", F.concat(F.lit("."), host))) & F.startswith("path", F.lit(r.path))
        rule = F.when(fits, F.lit(r.host + r.path)).otherwise(rule)
        allow = F.when(fits, F.lit(r.allow)).otherwise(allow)
    judged = work.save(pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
                       .withColumns({"rule": rule, "allow": allow}), "rules")
    text = F.concat("host", "path")
    labelled = judged.filter("allow is not null").select(
        text.alias("text"), F.col("allow").alias("likely"), (F.pmod(F.xxhash64("host", "path"), F.lit(4)) == 0).alias("held"))
    model = train(labelled.filter("not held"), work)
    cut = best_cut(labelled.filter("held").select("likely", score(F.col("text"), model).alias("score")))
    scored = judged.withColumn("score", score(text, model))
    verdict = F.when(F.coalesce("allow", F.col("score") >= cut), "allow").otherwise("block")
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")
