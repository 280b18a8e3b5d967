"""Strings of many bytes that stand in several documents, and their removal from all but the first.

Every string of ``n`` bytes is filed under the lowest hash among its short grams, so equal
strings are filed alike wherever they stand.  Neighbouring strings filed alike make one
piece of text.  Only pieces whose gram occurs in several texts are compared: tasks take
the pieces of one gram together, a bounded amount at a time, and find the maximal repeats
among them with a suffix array.  Pieces are made distinct before they meet, and a gram of
very many texts is split into single strings, so no gram is too much for one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetkeep.llm.suffix_repeats import maximal_repeats
from fleetkeep.sources.tables import read_table

STRING_BYTES = 50
GRAM_BYTES = 16
#: Grams found in more texts than this are split into strings of exactly ``n`` bytes.
CROWDED_TEXTS = 5_000
#: One in so many texts tells which grams are common, and so many grams are taken for common at most.
SAMPLE_SHARE = 64
MAX_COMMON = 100_000
#: Bytes of pieces whose repeats are searched at a time; the pieces of one gram stay together.
SEARCH_BYTES = 1 << 18
CHUNK_BYTES = 1 << 19
#: Distinct pieces a task remembers, to send each of them on once.
REMEMBERED = 200_000
#: A piece goes on for long only where a text repeats itself; it is split after this many strings.
PIECE_STRINGS = 256
#: Grams keep 48 of 64 bits, to shuffle less; two that fall together are only compared in vain.
SPARE_BITS = np.uint64(16)
#: A large odd number and half the bits of a hash, to scramble hashes with.
FACTOR, HALF = np.uint64(0x9E3779B97F4A7C15), np.uint64(32)
LAST = (1 << 63) - 1


def _texts(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Chunks of whole texts as bytes with the edges between them; a null text is empty."""
    offsets = np.frombuffer(column.buffers()[1], np.int64 if pa.types.is_large_string(column.type) else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = min(max(int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1, first + 1), len(column))
        yield data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def _grams(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` bytes, from overlapping groups of 8."""
    groups = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), strides=(1,))
    count = len(data) - size + 1
    codes = np.zeros(count, np.uint64)
    for at in (*range(0, size - 8, 8), size - 8):
        codes ^= groups[at:at + count]
        codes *= FACTOR
        codes ^= codes >> HALF
    return codes


def find_pieces(data: np.ndarray, edges: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The pieces of consecutive texts: gram, text, and first and last place where a string of ``n`` bytes starts."""
    none = np.zeros(0, np.int64)
    if len(data) < n:
        return none.astype(np.uint64), none, none, none
    lowest, done, width = _grams(data, GRAM_BYTES), 1, n - GRAM_BYTES + 1
    while done < width:
        step = min(done, width - done)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        done += step
    whole = np.zeros(len(lowest) + 1, np.int8)
    long = np.flatnonzero(np.diff(edges) >= n)
    whole[edges[long]] += 1
    whole[edges[long + 1] - n + 1] -= 1
    whole = np.cumsum(whole[:-1], dtype=np.int8) > 0
    change = np.flatnonzero((lowest[1:] != lowest[:-1]) | (whole[1:] != whole[:-1])) + 1
    start, stop = np.concatenate(([0], change)), np.concatenate((change, [len(lowest)]))
    start, stop = start[whole[start]], stop[whole[start]]
    parts = -(-(stop - start) // PIECE_STRINGS)
    skipped = (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)) * PIECE_STRINGS
    start, stop = np.repeat(start, parts) + skipped, np.repeat(stop, parts)
    stop = np.minimum(stop, start + PIECE_STRINGS)
    return lowest[start] >> SPARE_BITS, np.searchsorted(edges, start, side="right") - 1, start, stop - 1


def _text_grams(text: Column, n: int) -> Column:
    @F.arrow_udf("array<bigint>")
    def grams(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            codes, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
            for data, edges in _texts(batch):
                code, text, _, _ = find_pieces(data, edges, n)
                order = np.lexsort((code, text))
                code, text = code[order], text[order]
                new = np.concatenate((np.ones(min(len(code), 1), bool), (code[1:] != code[:-1]) | (text[1:] != text[:-1])))
                codes.append(code[new])
                counts.append(np.bincount(text[new], minlength=len(edges) - 1))
            yield pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), pa.array(np.concatenate(codes).astype(np.int64)))

    return grams(text)


def _wanted(data: np.ndarray, edges: np.ndarray, grams: list, crowded: list, n: int) -> list[list[tuple[int, int, int]]]:
    """For each text of a chunk, gram, start and length of the pieces filed under one of its ``grams``.

    Those under ``crowded`` ones are split into strings of ``n`` bytes with a hash of their own.
    """
    out = [[] for _ in grams]
    code, text, first, last = find_pieces(data, edges, n)
    code = code.astype(np.int64)
    bounds = np.searchsorted(text, np.arange(len(grams) + 1))
    for t, (own, split) in enumerate(zip(grams, crowded)):
        if not own:
            continue
        a, b = bounds[t], bounds[t + 1]
        at = a + np.flatnonzero(np.isin(code[a:b], own))
        many = np.isin(code[at], split or [])
        for key, start, stop, single in zip(code[at].tolist(), first[at].tolist(), last[at].tolist(), many.tolist()):
            if single:
                hashes = (_grams(data[start:stop + n], n) >> SPARE_BITS).tolist()
                out[t] += [(h, start + i - int(edges[t]), n) for i, h in enumerate(hashes)]
            else:
                out[t].append((key, start - int(edges[t]), stop - start + n))
    return out


def _chunked(texts: pa.Array, *columns: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, list]]:
    """Chunks of texts with the values of other columns for the same rows."""
    first = 0
    for data, edges in _texts(texts):
        yield data, edges, [column.slice(first, len(edges) - 1).to_pylist() for column in columns]
        first += len(edges) - 1


PIECES = "gram bigint, piece binary, place bigint, at int"


def _pieces(n: int):
    """The suspicious pieces of texts, from their ``place``, ``text``, ``grams`` and ``crowded`` grams.

    A piece that a task has sent on is sent again only for an earlier place, so a passage
    of very many texts costs little to shuffle.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: dict[bytes, int] = {}
        for batch in batches:
            places, texts, grams, crowded = batch.columns
            for data, edges, (place, own, split) in _chunked(texts, places, grams, crowded):
                raw, out = data.tobytes(), []
                for edge, doc, rows in zip(edges.tolist(), place, _wanted(data, edges, own, split, n)):
                    for gram, at, size in rows:
                        piece = raw[edge + at:edge + at + size]
                        if doc < sent.get(piece, LAST + 1):
                            sent[piece] = doc
                            out.append((gram, piece, doc, at))
                if len(sent) > REMEMBERED:
                    sent.clear()
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*out), (pa.int64(), pa.binary(), pa.int64(), pa.int32()))],
                                                     ["gram", "piece", "place", "at"])

    return pieces


def _repeats_in(pieces: list[bytes], places: np.ndarray, n: int) -> list[list[tuple[int, int]]]:
    """For each piece, the spans that stand in another piece whose first place is earlier."""
    edges = np.cumsum([0, *(len(piece) + 1 for piece in pieces)])
    # The longest string from each place that an earlier piece holds.  Text that repeats
    # itself has very many repeats at the same places, so they are not kept one by one.
    longest = np.zeros(edges[-1] + 1, np.int64)
    for length, piece, offset in maximal_repeats(pieces, n):
        own = places[piece]
        later = own > own.min()
        at = edges[piece[later]] + offset[later]
        longest[at] = np.maximum(longest[at], length)
    starts = np.flatnonzero(longest)
    depth = np.bincount(starts, minlength=edges[-1] + 1) - np.bincount(starts + longest[starts], minlength=edges[-1] + 1)
    covered = np.concatenate(([False], np.cumsum(depth[:-1]) > 0, [False]))
    starts, stops = np.flatnonzero(~covered[:-1] & covered[1:]), np.flatnonzero(covered[:-1] & ~covered[1:])
    out = [[] for _ in pieces]
    for row, start, stop in zip((np.searchsorted(edges, starts, side="right") - 1).tolist(), starts.tolist(), stops.tolist()):
        out[row].append((start - int(edges[row]), stop - int(edges[row])))
    return out


def _with_repeats(pieces: list[bytes], n: int) -> np.ndarray:
    """Which pieces hold a string of ``n`` bytes, judged by its hash, that stands in any of them again.

    Many pieces share no more than their gram; they need no suffix array.
    """
    if not pieces:
        return np.zeros(0, np.int64)
    sizes = np.array([len(piece) for piece in pieces])
    counts = sizes - n + 1
    owner = np.repeat(np.arange(len(pieces)), counts)
    place = np.arange(len(owner)) + np.repeat(np.cumsum(sizes) - sizes - np.cumsum(counts) + counts, counts)
    codes = _grams(np.frombuffer(b"".join(pieces), np.uint8), n)[place]
    order = np.argsort(codes)
    same = np.flatnonzero(codes[order[1:]] == codes[order[:-1]])
    return np.unique(owner[order[np.concatenate((same, same + 1))]])


def _search(grams: list[int], pieces: list[bytes], places: list[int], n: int) -> list[list[tuple[int, int]]]:
    """``_repeats_in`` for pieces sorted by gram."""
    spans = [[] for _ in pieces]
    first = np.flatnonzero(np.concatenate(([True], np.diff(np.array(grams)) != 0)))
    counts = np.diff(np.append(first, len(grams)))
    longest = np.repeat(np.maximum.reduceat([len(piece) for piece in pieces], first), counts)
    # A piece alone under its gram repeats as a whole or not at all.
    several = np.repeat(counts > 1, counts)
    # A suffix array takes more passes for longer pieces, which are few.
    for chosen in (several & (longest <= 128), several & (longest > 128)):
        at = np.flatnonzero(chosen)
        at = at[_with_repeats([pieces[i] for i in at.tolist()], n)]
        for row, found in zip(at.tolist(), _repeats_in([pieces[i] for i in at.tolist()], np.array(places)[at], n)):
            spans[row] = found
    return spans


OWNED = "place bigint, at int, size int, spans array<struct<first: int, after: int>>"
OWNED_ARROW = pa.schema([
    ("place", pa.int64()), ("at", pa.int32()), ("size", pa.int32()), ("spans", pa.list_(pa.struct([("first", pa.int32()), ("after", pa.int32())])))])


def _owned(n: int):
    """Compare pieces sorted by gram, and tell the first document of each one what to cut of it."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result() -> pa.RecordBatch:
            places, at = zip(*firsts)
            spans = [[{"first": first, "after": after} for first, after in found] for found in _search(grams, pieces, places, n)]
            return pa.RecordBatch.from_pydict({"place": places, "at": at, "size": [len(piece) for piece in pieces], "spans": spans}, OWNED_ARROW)

        grams, pieces, firsts, size, known = [], [], [], 0, {}
        for batch in batches:
            for gram, piece, place, at in zip(*(column.to_pylist() for column in batch.columns)):
                if grams and gram != grams[-1]:
                    known = {}
                    if size > SEARCH_BYTES:
                        yield result()
                        grams, pieces, firsts, size = [], [], [], 0
                row = known.setdefault(piece, len(pieces))
                if row < len(pieces):
                    firsts[row] = min(firsts[row], (place, at))
                    continue
                grams.append(gram)
                pieces.append(piece)
                firsts.append((place, at))
                size += len(piece)
        if pieces:
            yield result()

    return compare


def _removed(text: Column, grams: Column, crowded: Column, kept: Column, cut: Column, n: int) -> Column:
    """Byte spans to remove from a text: its pieces, but for those ``kept`` whole and those ``cut`` in part."""
    @F.arrow_udf("array<struct<first: int, after: int>>")
    def removed(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            out = []
            for data, edges, (own, split, kept, cut) in _chunked(*batch):
                raw = data.tobytes()
                for t, rows in enumerate(_wanted(data, edges, own, split, n)):
                    edge, spans = int(edges[t]), []
                    # Where a piece starts and its size share one long.  A piece may stand in its first document more than once.
                    mine = {raw[edge + (p >> 32):edge + (p >> 32) + (p & 0xFFFFFFFF)]: () for p in kept[t] or ()}
                    mine |= {raw[edge + p["at"]:edge + p["at"] + p["size"]]: p["spans"] for p in cut[t] or ()}
                    for _, at, size in rows:
                        parts = mine.get(raw[edge + at:edge + at + size])
                        spans += [(at, at + size)] if parts is None else [(at + p["first"], at + p["after"]) for p in parts]
                    out.append([{"first": first, "after": after} for first, after in _joined(spans)])
            yield pa.array(out, OWNED_ARROW.field("spans").type)

    return removed(text, grams, crowded, kept, cut)


def _joined(spans: list[tuple[int, int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for first, after in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], after)
        else:
            out.append([first, after])
    return out


def _common_grams(docs: DataFrame, n: int) -> DataFrame:
    """Grams that a sample of texts finds in very many of them, to spread their rows; at most ``MAX_COMMON``.

    Whether a gram is among them changes how its pieces are compared, not what is found.
    """
    sample = docs.where(F.pmod(F.xxhash64("place"), F.lit(SAMPLE_SHARE)) == 0)
    return (sample.select(F.explode(_text_grams(F.col("text"), n)).alias("gram")).groupBy("gram").agg(F.count(F.lit(1)).alias("texts"))
            .where(F.col("texts") > CROWDED_TEXTS // SAMPLE_SHARE).orderBy(F.desc("texts"), "gram").limit(MAX_COMMON)
            .select("gram", F.lit(True).alias("common")))


def mark_repeated(docs: DataFrame, n: int = STRING_BYTES) -> DataFrame:
    """Every row's ``doc_id`` and ``text`` with the byte ``spans`` that an earlier document holds too.

    A span is covered by strings of ``n`` bytes that also start in a document with a smaller
    ``doc_id``; overlaps count, and strings are judged on the texts as given.  Spans have a
    ``first`` byte and the one ``after`` them.  Rows with the same id leave each other
    alone.  A row without an id (or with the greatest long as one) comes after all others,
    and such rows leave each other alone too.  A null text is empty.
    """
    place = F.coalesce("doc_id", F.lit(LAST))
    # Every branch of the plan needs these two columns alone, so all share one shuffle of the texts.
    docs = docs.select(place.alias("place"), F.coalesce("text", F.lit("")).alias("text"))
    common = _common_grams(docs, n)
    # Of equal texts only the first is searched; the others go as a whole.
    firsts = (docs.groupBy(F.unhex(F.md5("text")).alias("digest")).agg(F.min("place").alias("place"))
              .groupBy("place").agg(F.collect_list("digest").alias("digests")))
    docs = docs.join(firsts, "place", "left").select(
        "place", "text", F.coalesce(F.array_contains("digests", F.unhex(F.md5("text"))), F.lit(False)).alias("is_first"))
    texts = docs.where("is_first").select("place", "text")
    grams = texts.select("place", F.explode(_text_grams(F.col("text"), n)).alias("gram")).join(F.broadcast(common), "gram", "left")
    # Common grams need no counting, so they are dealt over all tasks.
    dealt = F.when(F.col("common"), F.col("place") % SAMPLE_SHARE ** 2).otherwise(0)
    counted = grams.withColumn("texts", F.count(F.lit(1)).over(Window.partitionBy("gram", dealt))).where("common OR texts > 1")
    crowded = F.col("common") | (F.col("texts") > CROWDED_TEXTS)
    suspects = counted.groupBy("place").agg(F.collect_set("gram").alias("grams"), F.collect_set(F.when(crowded, F.col("gram"))).alias("crowded"))
    pieces = texts.join(suspects, "place").select("place", "text", "grams", "crowded").mapInArrow(_pieces(n), PIECES)
    whole = F.shiftleft(F.col("at").cast("long"), 32) + F.col("size")
    owned = (pieces.repartition("gram").sortWithinPartitions("gram").mapInArrow(_owned(n), OWNED)
             .groupBy("place").agg(F.collect_list(F.when(F.size("spans") == 0, whole)).alias("kept"),
                                   F.collect_list(F.when(F.size("spans") > 0, F.struct("at", "size", "spans"))).alias("cut")))
    spans = F.when(F.col("is_first"), F.when(F.col("grams").isNotNull(), _removed(F.col("text"), F.col("grams"), F.col("crowded"), F.col("kept"), F.col("cut"), n)))
    whole = F.when(~F.col("is_first") & (F.octet_length("text") >= n), F.array(F.struct(F.lit(0).alias("first"), F.octet_length("text").alias("after"))))
    return docs.join(suspects, "place", "left").join(owned, "place", "left").select(
        F.when(F.col("place") < LAST, F.col("place")).alias("doc_id"), "text", F.coalesce(spans, whole, F.array()).alias("spans"))


def cut_digest(text: Column, spans: Column) -> Column:
    """Byte counts of a text and the SHA-256 of what is left of it without ``spans``."""
    kind = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())])

    @F.arrow_udf("struct<n_bytes: bigint, n_removed: bigint, n_spans: bigint, kept_sha256: string>")
    def digest(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, cuts in batches:
            out = []
            for data, edges, (spans,) in _chunked(texts, cuts):
                for start, stop, own in zip(edges[:-1].tolist(), edges[1:].tolist(), spans):
                    left, at = hashlib.sha256(), start
                    for span in own:
                        left.update(data[at:start + span["first"]])
                        at = start + span["after"]
                    left.update(data[at:stop])
                    out.append({"n_bytes": stop - start, "n_removed": sum(s["after"] - s["first"] for s in own), "n_spans": len(own), "kept_sha256": left.hexdigest()})
            yield pa.array(out, kind)

    return digest(text, spans)


def find_shared_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document of a folder of tables without strings that an earlier one holds."""
    marked = mark_repeated(read_table(spark, root, "documents").select("doc_id", "text"))
    return marked.select("doc_id", cut_digest(F.col("text"), F.col("spans")).alias("kept")).select("doc_id", "kept.*")
