"""SQL scripts as lists of statements, to review a release before loading it.

A script is split, never executed.  The splitter follows single-quoted literals,
comments and ``DELIMITER`` lines, so it sees routine bodies as one statement each.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetkeep.sources.dumps import SEED_PREFIX

_WHITE = " \t\r\n"
_SPACE = re.compile(r"[ \t\r\n]*")
_DELIMITER = re.compile(r"(?i)delimiter[ \t]+([^ \t\r\n]+)[^\n]*")

_STATEMENTS = "array<struct<line_no: bigint, statement: string, complete: boolean>>"
_STATEMENTS_ARROW = pa.list_(pa.struct([
    ("line_no", pa.int64()), ("statement", pa.string()), ("complete", pa.bool_())]))


def _special(terminator: str) -> re.Pattern:
    """What interrupts plain text: a literal, a comment (``/*!`` blocks are code) or the terminator."""
    return re.compile(r"(?s)(?P<literal>'(?:[^'\\]|\\.?)*+'?)|(?P<comment>--[^\n]*|/\*(?!!).*?(?:\*/|\Z))"
                      rf"|(?P<end>{re.escape(terminator)})")


def split_statements(text: str) -> Iterator[tuple[int, str, bool]]:
    """Start, text and completeness of every statement; only the text's end leaves one incomplete."""
    special, parts, start, at = _special(";"), [], 0, 0
    while at < len(text):
        if not parts:
            start = at = _SPACE.match(text, at).end()
            switch = _DELIMITER.match(text, at)
            if switch and not text[text.rfind("\n", 0, at) + 1:at].strip(_WHITE):
                special, at = _special(switch[1]), switch.end()
                continue
        found = special.search(text, at)
        plain = text[at:found.start() if found else len(text)]
        if plain:
            parts.append(plain)
        if not found:
            break
        at = found.end()
        if found["literal"]:
            parts.append(found[0])
        elif found["end"] and parts:
            yield start, "".join(parts).strip(_WHITE), True
            parts = []
    if parts:
        yield start, "".join(parts).strip(_WHITE), False


def _numbered(lines: list[dict]) -> list[dict]:
    starts = list(accumulate((len(x["line"] or "") + 1 for x in lines), initial=0))
    text = "\n".join(x["line"] or "" for x in lines)
    return [{"line_no": lines[bisect_right(starts, start) - 1]["line_no"], "statement": statement, "complete": complete}
            for start, statement, complete in split_statements(text)]


def _statements(scripts: pa.Array) -> pa.Array:
    return pa.array([_numbered(lines.as_py()) for lines in scripts], _STATEMENTS_ARROW)


def seed_script_statements(lines: DataFrame) -> DataFrame:
    """One row per statement of every seed script, with its position, first line and kind.

    Each script is gathered whole, as its literals and comments may span lines; scripts
    are spread over tasks.  ``kind`` is the statement's first word, NULL if it has none.
    """
    scripts = (lines.where(F.col("file_name").startswith(SEED_PREFIX)).groupBy("dump_id", "file_name")
               .agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("lines")))
    found = scripts.select("dump_id", "file_name", F.posexplode(F.arrow_udf(_statements, _STATEMENTS)("lines")).alias("at", "found"))
    word = F.regexp_extract("found.statement", "[A-Za-z]+", 0)
    return found.select("dump_id", "file_name", (F.col("at") + 1).alias("position"),
                        F.col("found.line_no").cast("int").alias("line_no"), F.upper(F.nullif(word, F.lit(""))).alias("kind"),
                        "found.statement", "found.complete")
