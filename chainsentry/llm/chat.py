"""Conversations as training text, with the parts that a model should learn marked.

A template states how a turn is written and which roles carry loss.  A state
machine over the roles checks the order of turns.  Control strings inside a
text are escaped so that they can't end a turn, and can be restored exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How conversations are written.

    A turn is ``open``, the role, ``after_role``, the text and ``close``.
    ``control`` is a pattern of what may not appear in a text: its first group is
    the first character, its second the rest.
    """

    open: str = "<s>"
    after_role: str = "\n"
    close: str = "</s>"
    control: str = r"([<\[])(/?s>|/?INST\]|</?SYS>>)"
    loss_roles: tuple[str, ...] = ("assistant",)
    #: The roles that may follow each role; None stands for the start.
    follows: dict[str | None, tuple[str, ...]] = field(default_factory=lambda: {
        None: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    ends: tuple[str, ...] = ("assistant",)


def escape(text: Column, template: Template) -> Column:
    """Put a backslash behind the first character of each control string.

    Where some stand there already, one is added, so nothing is ambiguous.
    """
    first, rest = template.control[:template.control.index(")") + 1], template.control[template.control.index(")") + 1:]
    return F.regexp_replace(text, rf"{first}(\\*)(?={rest})", r"$1$2\\")


def unescape(text: Column, template: Template) -> Column:
    """Undo :func:`escape`."""
    first, rest = template.control[:template.control.index(")") + 1], template.control[template.control.index(")") + 1:]
    return F.regexp_replace(text, rf"{first}(\\*)\\(?={rest})", "$1$2")


def _in_order(roles: Column, template: Template) -> Column:
    """Whether the state machine accepts a sequence of roles."""
    def step(state: Column, role: Column) -> Column:
        allowed = F.lit(False)
        for before, after in template.follows.items():
            allowed = allowed | ((state == (before or "")) & role.isin(*after))
        return F.when(allowed, role).otherwise("rejected")
    return F.aggregate(roles, F.lit(""), step).isin(*template.ends)


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, segments (pieces of text with a loss flag, in order),
    formatted (all of them together) and in_order (whether the roles follow the
    template's state machine).  Every turn is written, also where the order is
    wrong.  Turns are ordered by number, then role and text; repeated rows are
    repeated turns.  A null role or text is an empty one; a line break in a role
    becomes a space.  A conversation must fit into one row.
    """
    role = F.translate(F.coalesce("role", F.lit("")), "\r\n", "  ")
    text = F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", F.struct(
        F.col("turn"), role.alias("role"), text.alias("raw"), escape(role, template).alias("name"),
        escape(text, template).alias("text")).alias("turn"))
    said = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        piece(F.concat(F.lit(template.open), t["name"], F.lit(template.after_role)), F.lit(False)),
        piece(t["text"], t["role"].isin(*template.loss_roles)),
        piece(F.lit(template.close), F.lit(False)))))
    return said.select("conv_id", segments.alias("segments"),
                       _in_order(F.transform("turns", lambda t: t["role"]), template).alias("in_order")) \
        .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The (role, text) pairs written in a formatted conversation, restored."""
    parts = F.split(formatted, rf"\Q{template.close}\E")
    written = F.slice(parts, 1, F.size(parts) - 1)

    def turn(part: Column) -> Column:
        at = F.instr(part, template.after_role)
        return F.struct(
            unescape(F.substr(part, F.lit(len(template.open) + 1), at - len(template.open) - 1), template).alias("role"),
            unescape(F.substr(part, at + len(template.after_role)), template).alias("text"))
    return F.transform(written, turn)


def conversation_digests(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Format conversations and describe what can be read back from the result.

    Returns conv_id, n_turns, turns_sha256 (of role, line break, text, line break
    for each turn), loss_chars and loss_sha256 (of all text that carries loss,
    unescaped), formatted_chars and in_order.
    """
    done = format_conversations(turns, template).withColumn("read", read_turns(F.col("formatted"), template))
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"], template)), "")
    lines = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.withColumn("learnt", loss).select(
        "conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "in_order")
