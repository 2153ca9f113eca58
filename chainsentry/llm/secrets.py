"""Find passwords, keys and tokens in texts: known forms, and strings that look random.

The known forms are found by pattern.  They are also the labelled samples of
random strings; other long runs of the same characters are samples of ordinary
identifiers.  Character models of both then judge every such run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsentry.llm.charmodel import best_cut, score, train
from chainsentry.llm.store import Workspace

MIN_VALUE = 6
_NAME, _VALUE = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]"
#: Patterns of known secrets, in the order in which spans are listed.
ASSIGN = f"{_NAME}({_VALUE}+)"
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "random")
#: Whole runs of these characters, if they are as long, are judged by the character models.
_RUN, MIN_RUN = r"[A-Za-z0-9+/_=-]", 12
_KNOWN = f"{ASSIGN}|{ACCESS}|{HEX}"
_KNOWN_BEGINS = f"{_NAME}{_VALUE}{{{MIN_VALUE}}}|AKIA[A-Z0-9]{{16}}|[0-9a-f]{{24}}"
#: A known form, or else a run in which none begins.
RUNS = f"{_KNOWN}|(?<!{_RUN})(?:(?!{_KNOWN_BEGINS}){_RUN}){{{MIN_RUN},}}+(?!{_RUN})"

#: Places are added up for this many matches at a time, as each step copies those before it.
_TOGETHER = 256


def _located(pattern: str) -> Column:
    """Matches of a pattern in ``text`` with their places, in characters from 0.

    The text between the matches says how far they lie apart, so the time grows with
    the text's length only.
    """
    gaps = F.split("text", pattern, -1)
    steps = F.zip_with(F.expr(f"regexp_extract_all(text, '{_quoted(pattern)}', 0)"), gaps, lambda value, gap: F.struct(
        F.length(gap).alias("start"), F.length(value).alias("stop"), value.alias("value")))
    last = lambda spans: F.element_at(spans, -1)["stop"]

    def follow(spans: Column, step: Column) -> Column:
        start = last(spans) + step["start"]
        return F.array_append(spans, F.struct(start.alias("start"), (start + step["stop"]).alias("stop"), step["value"].alias("value")))

    def place(steps: Column) -> Column:
        parts = F.transform(F.sequence(F.lit(1), F.size(steps), F.lit(_TOGETHER)), lambda at: F.slice(steps, at, _TOGETHER))
        # Each part begins with the last span of the part before it.
        return F.aggregate(parts, F.expr(f"array(array({_NOWHERE}))"), lambda done, part: F.array_append(
            done, F.aggregate(part, F.slice(F.element_at(done, -1), -1, 1), follow)))
    found = F.transform(F.array(steps), place)[0]  # so that the steps are worked out once
    spans = F.flatten(F.transform(found, lambda part: F.slice(part, 2, F.size(part))))
    return F.filter(spans, lambda span: span["value"].isNotNull())


def _quoted(pattern: str) -> str:
    return pattern.replace("\\", "\\\\").replace("'", "\\'")


_NOWHERE = "named_struct('start', 0, 'stop', 0, 'value', cast(null as string))"


def _listed(*kinds: str) -> Column:
    """Spans of several kinds as kind:start:end, ordered by start and then by kind."""
    def said(kind: str) -> Callable[[Column], Column]:
        return lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                                  F.concat_ws(":", F.lit(kind), s["start"], s["stop"]).alias("said"))
    parts = [F.transform(kind, said(kind)) for kind in kinds]
    return F.concat_ws(",", F.transform(F.array_sort(F.concat(*parts)), lambda s: s["said"]))


def find_secrets(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """List the secrets in every text of ``docs`` (doc_id, text).

    Returns doc_id, n_assign, n_access, n_hex (matches of the known forms),
    base_sha256 (digest of their list), spans (the list with the strings the
    models add) and n_random.  A list has kind:start:end for each match, in
    characters, the end not included.  An added string never overlaps a known
    one.  A null text is an empty one, and repeated rows give repeated results.  A
    table without any known secret adds nothing, as there is nothing to learn from.
    """
    work = Workspace(spark, "secrets")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    found = texts.select("doc_id", _located(ASSIGN).alias("assign"), _located(ACCESS).alias("access"),
                         _located(HEX).alias("hex"), _located(RUNS).alias("runs"))
    value = lambda s: F.regexp_extract(s["value"], ASSIGN, 1)
    found = found.withColumn("assign", F.filter("assign", lambda s: F.length(value(s)) >= MIN_VALUE))
    free = lambda s: ~s["value"].rlike(_KNOWN)
    found = work.save(found.withColumn("runs", F.filter("runs", free)), "spans")

    secret = F.concat(F.transform("assign", value), F.transform(F.concat("access", "hex"), lambda s: s["value"]))
    samples = (found.select(F.explode(secret).alias("text"), F.lit(True).alias("likely"))
               .union(found.select(F.explode(F.transform("runs", lambda s: s["value"])), F.lit(False)))
               .withColumn("held", F.pmod(F.xxhash64("text"), F.lit(4)) == 0))
    model = train(samples.filter("not held"), work)
    # A mean over n characters varies with the root of n, so that one cut serves all lengths.
    odds = lambda value: score(value, model) * F.sqrt(F.length(value))
    held = samples.filter("held").select("likely", odds(F.col("text")).alias("score"))
    # The runs hold some secrets themselves, so the cut is never below even odds.
    cut = max(0.0, best_cut(held)) if not samples.filter("likely").isEmpty() else float("inf")
    judged = found.withColumn("random", F.filter("runs", lambda s: odds(s["value"]) > cut))
    base = KINDS[:3]
    return judged.select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(_listed(*base), 256).alias("base_sha256"), _listed(*KINDS).alias("spans"),
        F.size("random").cast("long").alias("n_random"))
