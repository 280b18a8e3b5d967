"""Conversations as training examples, by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are context,
and only its text is trained on.  Turns after the last reply make one more example
with nothing to train on, so no turn is lost.  Everything is DataFrame expressions.

A turn is written as ``<|role|>``, a line feed, its text and ``<|end|>`` with a line
feed.  Control strings inside roles and texts get a backslash after their first
character, and backslashes are doubled, so texts read back as they were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "<|end|>\n"
#: Strings with a meaning in this template or in other common ones.
_CONTROL = r"(<(?=\||/?s>)|\[(?=/?INST\])|\|(?=>))"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.replace(F.regexp_replace(text, r"([<\[|])\\(?!\\)", "$1"), F.lit("\\\\"), F.lit("\\"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Examples from ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``example`` (from 1, in order), ``formatted`` and the part to
    train on as ``loss_start`` (a code point, from 1) and ``loss_chars``.  Turns are
    taken in the order of ``turn``, then role and text; repeated rows stay.  Null roles
    and texts are empty.  Other columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit("<|"), escape(role), F.lit("|>\n"))
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    pieces = (turns.select("conv_id", "turn", "role", "text", head.alias("head"), escape(text).alias("body"))
              .withColumn("end", F.sum(F.length("head") + F.length("body") + len(END)).over(ordered))
              .withColumn("reply", F.coalesce(F.col("role") == "assistant", F.lit(False)))
              .withColumn("piece", F.concat("head", "body", F.lit(END))))
    whole = pieces.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("end", "reply", F.length("body").alias("chars"), "piece"))).alias("turns"))
    stops = F.filter("turns", lambda t: t["reply"] | (t["end"] == F.element_at("turns", -1)["end"]))
    return (whole.select("conv_id", F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("all"),
                         F.transform(stops, lambda t: F.struct(t["end"].alias("end"), t["reply"].alias("reply"), t["chars"].alias("chars"))).alias("stops"))
            .select("conv_id", "all", F.posexplode("stops").alias("at", "stop"))
            .select("conv_id", (F.col("at") + 1).alias("example"),
                    F.substring("all", F.lit(1), F.col("stop.end").cast("int")).alias("formatted"),
                    F.when(F.col("stop.reply"), F.col("stop.end") - len(END) - F.col("stop.chars") + 1).alias("loss_start"),
                    F.when(F.col("stop.reply"), F.col("stop.chars")).otherwise(0).alias("loss_chars")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of ``role`` and ``text``."""
    pieces = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda p: p != "")
    return F.transform(pieces, lambda p: F.struct(
        unescape(F.regexp_extract(p, r"^(?s)<\|(.*?)\|>\n", 1)).alias("role"),
        unescape(F.regexp_replace(p, r"^(?s)<\|.*?\|>\n", "")).alias("text")))


def digest_examples(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their formatted text.

    ``turns_sha256`` covers role and text of every turn, each followed by a line feed;
    ``loss_sha256`` all text to train on, in order.
    """
    trained = unescape(F.substring("formatted", F.coalesce("loss_start", F.lit(1)).cast("int"), F.col("loss_chars")))
    found = (examples.select("conv_id", "example", "formatted", trained.alias("trained"))
             .groupBy("conv_id").agg(
                 read_turns(F.max_by("formatted", "example")).alias("turns"),
                 F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("example", "trained"))), lambda e: e["trained"]), "").alias("trained"),
                 F.sum(F.length("formatted")).alias("formatted_chars")))
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(written, 256).alias("turns_sha256"),
                        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                        "formatted_chars")
