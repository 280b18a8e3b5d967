"""Reading dump files that may be compressed, into numbered lines.

The codec is chosen by suffix: ``.sql`` plain, ``.gz`` gzip, ``.bz2`` bzip2, and
``.zip`` for every top-level ``.sql`` member of the archive.  Any other suffix
is refused before anything is read, and a corrupt file fails the job.

Tasks read whole files as streams, so many small dumps cost no planning each.
Large plain and bzip2 files go through Spark's text source instead, which splits
them over many tasks.  Their line numbers are then rebuilt without moving any
line: each split counts its lines, a running sum over the splits of a file gives
each split's first line number, and that small table is joined back to the lines.
"""

from __future__ import annotations

import bz2
import codecs
import gzip
import io
import re
import zipfile
from collections.abc import Iterator
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetkeep.sources import storage
from fleetkeep.sources.filetree import arrow_location

TEXT_SUFFIXES = (".sql", ".gz", ".bz2")
ARCHIVE_SUFFIXES = (".zip",)
_BATCH_LINES = 8192
_URI = "/:@"
#: Plain and bzip2 files above this size are split over tasks.
SPLIT_BYTES = 64 << 20


def check_suffixes(paths) -> None:
    for p in paths:
        if not p.endswith(TEXT_SUFFIXES + ARCHIVE_SUFFIXES):
            raise ValueError(f"unsupported dump file suffix: {p}")


def _numbered_text_lines(spark: SparkSession, paths) -> DataFrame:
    raw = (spark.read.option("lineSep", "\n").text(list(paths))
           .select(F.col("_metadata.file_path").alias("file"),
                   F.col("_metadata.file_block_start").alias("block"),
                   F.monotonically_increasing_id().alias("mid"), F.col("value").alias("line")))
    splits = raw.groupBy("file", "block").agg(F.min("mid").alias("first_mid"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("file").orderBy("block")
                             .rowsBetween(Window.unboundedPreceding, -1))
    splits = splits.select("file", "block", "first_mid", F.coalesce(before, F.lit(0)).alias("offset"))
    return (raw.join(splits, ["file", "block"])
            .select("file", (F.col("offset") + F.col("mid") - F.col("first_mid") + 1).cast("int").alias("line_no"),
                    "line"))


def _is_split(fs, path: str, split_bytes: int) -> bool:
    return path.endswith((".sql", ".bz2")) and fs.get_file_info(path).size > split_bytes


def _split_or_unknown(split_bytes: int):
    """Paths of files that are split over tasks or have no known suffix."""
    def run(batches):
        for batch in batches:
            uris = batch.column(0).to_pylist()
            found = [u for u in uris if not u.endswith(TEXT_SUFFIXES + ARCHIVE_SUFFIXES) or _is_split(*arrow_location(quote(u, safe=_URI)), split_bytes)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], names=["uri"])
    return run


def _texts(fs, path: str, uri: str) -> Iterator[tuple[str, io.BufferedIOBase]]:
    """(name, plain stream) of each dump in a file."""
    if path.endswith(ARCHIVE_SUFFIXES):
        with fs.open_input_file(path) as stream, zipfile.ZipFile(stream) as archive:
            bad = archive.testzip()
            if bad is not None:
                raise ValueError(f"corrupt member {bad} in {uri}")
            for member in sorted(archive.namelist()):
                if "/" not in member and member.endswith(".sql"):
                    with archive.open(member) as text:
                        yield f"{uri}!{member}", text
        return
    # Named as Spark's text source names files.
    name = re.sub(r'[\x00-\x20"#%<>?\[\\\]^`{|}]', lambda m: f"%{ord(m[0]):02X}", uri)
    with fs.open_input_stream(path, compression=None) as stream:
        if path.endswith(".gz"):
            yield name, gzip.GzipFile(fileobj=stream)
        else:
            yield name, bz2.BZ2File(stream) if path.endswith(".bz2") else io.BufferedReader(stream)


def _read_lines(split_bytes: int):
    def lines(batches):
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                fs, path = arrow_location(quote(uri, safe=_URI))
                if _is_split(fs, path, split_bytes):
                    continue
                for name, text in _texts(fs, path, uri):
                    for number, line in enumerate(text, start=1):
                        if number == 1 and path.endswith(TEXT_SUFFIXES):
                            line = line.removeprefix(codecs.BOM_UTF8)
                        yield name, number, line.removesuffix(b"\n")

    def run(batches):
        rows = lines(batches)
        while some := list(islice(rows, _BATCH_LINES)):
            names, numbers, texts = zip(*some)
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(numbers, pa.int32()), pa.array(texts, pa.binary())], names=["file", "line_no", "line"])
    return run


def read_compressed_dumps(spark: SparkSession, paths, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """(file, line_no, line) for every line of every readable dump file in ``paths``.

    ``paths`` are given one by one or, if there are many, as rows of ``file_uris``.
    """
    if not isinstance(paths, DataFrame):
        paths = list(paths)
        check_suffixes(paths)
        paths = spark.createDataFrame([(storage.qualify(spark, p),) for p in paths], "uri string").repartition(
            max(1, min(len(paths), spark.sparkContext.defaultParallelism * 4)), "uri")
    large = [row.uri for row in paths.mapInArrow(_split_or_unknown(split_bytes), "uri string").collect()]
    check_suffixes(large)
    lines = paths.mapInArrow(_read_lines(split_bytes), "file string, line_no int, line binary").withColumn("line", F.col("line").cast("string"))
    return lines.unionByName(_numbered_text_lines(spark, large)) if large else lines
