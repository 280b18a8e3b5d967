"""Removal of strings that earlier documents hold, against a search of all strings."""

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from fleetkeep.llm import repeated_strings


def plain(rows, n):
    """(id, bytes, removed, spans, digest) of every row, by looking up each string of n bytes."""
    texts = [(2 ** 63 if i is None else i, i, (text or "").encode()) for i, text in rows]
    first = {}
    for place, _, text in texts:
        for at in range(len(text) - n + 1):
            s = text[at:at + n]
            first[s] = min(first.get(s, place), place)
    out = []
    for place, doc_id, text in texts:
        gone = [False] * len(text)
        for at in range(len(text) - n + 1):
            if first[text[at:at + n]] < place:
                gone[at:at + n] = [True] * n
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out.append((doc_id, len(text), sum(gone), sum(k for k, _ in groupby(gone)), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize(("crowded", "search"), [(5000, 1 << 20), (2, 200)])
def test_removal_equals_looking_up_every_string(spark, docs, monkeypatch, crowded, search):
    monkeypatch.setattr(repeated_strings, "CROWDED_TEXTS", crowded)
    monkeypatch.setattr(repeated_strings, "SEARCH_BYTES", search)
    rng = random.Random(6)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    # Made-up odd rows: repeated and missing ids, one byte repeated, passages that follow different text, 49 and 50 bytes.
    passage = "".join(rng.choice("abcdé ") for _ in range(120))
    rows += [(9000 + i, "".join(rng.choice("xyz") for _ in range(i)) + passage[i:i + 60 + i] + str(i) * 30) for i in range(40)]
    rows += [(2, passage), (2, passage), (2, passage + "!"), (None, passage), (None, "?" + passage), (8000, "-" * 3000), (8001, "=" + "-" * 70), (8002, "-" * 49),
             (8003, "-" * 50), (8004, "\x00" * 60), (8005, "a" + "\x00" * 55), (8006, None), (8007, ""), (8008, "-=" * 9000), (8009, "=-" * 7000 + "?")]
    rng.shuffle(rows)
    table = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, place int").repartition(6)
    marked = repeated_strings.mark_repeated(table)
    found = marked.select("doc_id", repeated_strings.cut_digest(F.col("text"), F.col("spans")).alias("k")).select("doc_id", "k.*").collect()
    assert sorted(map(tuple, found), key=str) == plain(rows, 50)


def test_no_documents_have_no_strings(no_docs):
    assert repeated_strings.mark_repeated(no_docs).count() == 0
