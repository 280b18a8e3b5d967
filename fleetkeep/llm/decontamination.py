"""Benchmark passages in documents, found by one Aho-Corasick scan of the text.

Texts are normalised to lower-cased words of letters and digits with one space
between them.  Every run of ``n`` words of a benchmark item is a pattern; an automaton
over all patterns reads each document once, and the words it hits are mapped back to
their place in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetkeep.sources.tables import read_table

WINDOW_WORDS = 10
#: Characters of benchmark text in one automaton; more text makes more automata, each scanned for.
AUTOMATON_CHARS = 16_000_000

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

HITS = "struct<n_words: bigint, spans: array<struct<first: int, last: int, start: int, end: int>>, items: array<bigint>>"
_HITS = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([(k, pa.int32()) for k in ("first", "last", "start", "end")]))),
    ("items", pa.list_(pa.int64())),
])


def normalised_words(text: str) -> list[str]:
    return text.encode("utf-8", "replace").translate(_FOLD).decode("utf-8").split(" ")


def _joined(text: str) -> tuple[str, int]:
    words = [w for w in normalised_words(text) if w]
    return f" {' '.join(words)} ", len(words)


def build_automaton(items: list[tuple[int, str]], n: int) -> ahocorasick.Automaton | None:
    """An automaton over all ``n``-word windows; an item of fewer words is one window."""
    owners: dict[str, tuple[int, set[int]]] = {}
    for item, text in items:
        words = [w for w in normalised_words(text or "") if w]
        size = min(n, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            owners.setdefault(f" {' '.join(words[i:i + size])} ", (size, set()))[1].add(item)
    if not owners:
        return None
    automaton = ahocorasick.Automaton()
    for window, owner in owners.items():
        automaton.add_word(window, owner)
    automaton.make_automaton()
    return automaton


def scan_text(automaton: ahocorasick.Automaton | None, text: str) -> dict:
    """Word count, merged spans of hit words (with code point offsets) and the items found."""
    joined, n_words = _joined(text)
    spans: list[list[int]] = []
    items: set[int] = set()
    word = at = 0
    for end, (size, owners) in automaton.iter(joined) if automaton else ():
        word += joined.count(" ", at, end)  # words that end before this place
        at = end
        items |= owners
        first, last = word - size, word - 1
        while spans and first <= spans[-1][1] + 1:
            first, last = min(first, spans[-1][0]), max(last, spans[-1][1])
            spans.pop()
        spans.append([first, last])
    places = [m.span() for m in _WORD.finditer(text)] if spans else []
    return {"n_words": n_words, "items": sorted(items, key=lambda item: (item is None, item)),
            "spans": [{"first": a, "last": b, "start": places[a][0], "end": places[b][1]} for a, b in spans]}


def find_passages(text: Column, items: list[tuple[int, str]], n: int = WINDOW_WORDS) -> Column:
    """Scan a text column for the windows of ``items``, which one automaton holds."""
    shared = SparkSession.active().sparkContext.broadcast(items)

    @F.arrow_udf(HITS)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = build_automaton(shared.value, n)
        for batch in batches:
            yield pa.array([scan_text(automaton, value.as_py() or "") for value in batch], _HITS)

    return scan(text)


def _slices(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    part, size = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        part.append((row[0], row[1]))
        size += len(row[1] or "")
        if size >= AUTOMATON_CHARS:
            yield part
            part, size = [], 0
    yield part


def with_passages(docs: DataFrame, benchmark: DataFrame, text: Column, name: str, n: int = WINDOW_WORDS) -> DataFrame:
    """Add a column with what ``find_passages`` finds of a whole benchmark.

    A benchmark that fills several automata is scanned for by each in turn; spans found
    by different ones may overlap.  Null texts and an empty benchmark give no hits.  Items
    without an id count as one, listed last.
    """
    found = None
    for items in _slices(benchmark):
        more = find_passages(text, items, n)
        found = more if found is None else F.struct(
            more["n_words"].alias("n_words"), F.concat(found["spans"], more["spans"]).alias("spans"),
            F.array_union(found["items"], more["items"]).alias("items"))
    return docs.withColumn(name, found)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, with their own columns only."""
    marked = with_passages(docs, benchmark, docs["text"], "_passages")
    return marked.where(F.size("_passages.spans") == 0).drop("_passages")


def find_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark overlap of every document of a folder of tables."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    marked = with_passages(docs, read_table(spark, root, "benchmark"), F.col("text"), "found").select("doc_id", "found.*")
    covered = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["first"], s["last"]))))
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return marked.select("doc_id", "n_words", F.size(covered).cast("long").alias("n_hit"),
                         F.size("items").cast("long").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"),
                         (F.size("spans") > 0).alias("contaminated"))
