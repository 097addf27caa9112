"""Preference pairs for training: one shared prompt, two completions with loss masks.

A pair is a chosen and a rejected conversation.  The longest run of leading turns
that both share is rendered once as the prompt; what follows in each becomes its
completion.  The mask lists the parts of a completion that a model should learn:
the text and closing mark of every assistant turn.

Defined results: turns are ordered by number, and exactly repeated rows count once.
Turns with the same number stay, ordered by role and text.  A null role or text is
rendered as empty.  Two equal conversations give empty completions; a conversation
without its counterpart is paired with an empty one.  Rows without a key belong to
no conversation.  Extra columns are ignored.  A conversation is rendered as one
string, so it must fit in a row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.text import let


@dataclass(frozen=True)
class Template:
    """Marks around a turn, and the role whose words are learned."""

    before_role: str = "<|"
    after_role: str = "|>\n"
    end: str = "<|end|>\n"
    learned: str = "assistant"

    def header(self, turn: Column) -> Column:
        return F.concat(F.lit(self.before_role), turn["role"], F.lit(self.after_role))

    def render(self, turns: Column) -> Column:
        """The turns as one string."""
        return F.array_join(F.transform(turns, lambda t: F.concat(self.header(t), t["text"], F.lit(self.end))), "")

    def mask(self, turns: Column) -> Column:
        """Code-point spans (start, end) of the learned parts of ``render(turns)``."""
        span = "array<struct<start:int,end:int>>"
        begin = F.struct(F.lit(0).alias("at"), F.array().cast(span).alias("spans"))

        def step(acc: Column, turn: Column) -> Column:
            start = acc["at"] + F.char_length(self.header(turn))
            end = start + F.char_length(turn["text"]) + len(self.end)
            own = F.when(turn["role"] == self.learned, F.array(F.struct(start.alias("start"), end.alias("end")))) \
                .otherwise(F.array().cast(span))
            return F.struct(end.alias("at"), F.concat(acc["spans"], own).alias("spans"))

        return F.aggregate(turns, begin, step)["spans"]


def _common(a: Column, b: Column) -> Column:
    """Number of leading turns that two conversations share."""
    n = F.least(F.size(a), F.size(b))
    same = F.transform(F.slice(a, 1, n), lambda t, i: (t["role"] == F.get(b, i)["role"]) & (t["text"] == F.get(b, i)["text"]))
    return let(F.array_position(same, False), lambda p: F.when(p > 0, p.cast("int") - 1).otherwise(n))


def format_preferences(chosen: DataFrame, rejected: DataFrame, key: str = "conv_id",
                       template: Template = Template()) -> DataFrame:
    """One row per pair: prompt, both completions and their masks.

    Both inputs hold turns as (key, turn, role, text) rows and are gathered in one shuffle.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        return df.filter(F.col(key).isNotNull()).select(key, F.lit(name).alias("side"), turn.alias("said"))

    def gathered(name: str) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("side") == name, F.col("said")))).alias(name)

    pairs = side(chosen, "chosen").unionByName(side(rejected, "rejected")).groupBy(key) \
        .agg(gathered("chosen"), gathered("rejected"))
    pairs = pairs.withColumn("prompt_turns", _common(F.col("chosen"), F.col("rejected")))

    def rest(name: str) -> Column:
        return F.slice(name, F.col("prompt_turns") + 1, F.size(name))

    return pairs.select(
        key, "prompt_turns", template.render(F.slice("chosen", F.lit(1), F.col("prompt_turns"))).alias("prompt"),
        *[c for name in ("chosen", "rejected") for c in (
            template.render(rest(name)).alias(name), template.mask(rest(name)).alias(f"{name}_mask"))])
