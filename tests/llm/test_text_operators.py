"""Operators on texts against plain Python versions over made-up rows."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fleetkeep.llm import decontamination, fingerprints, linking, mixing, near_duplicates, repeated_passages

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sets_of(docs, n):
    out = {}
    for row in docs.collect():
        w = SPACED.findall(lower(row.text))
        out[row.doc_id] = {tuple(w[i:i + n]) for i in range(max(len(w) - n + 1, 1))} if w else set()
    return out


def components_of(sets, percent):
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("block", [512, 7])
@pytest.mark.parametrize(("n", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_are_linked_as_by_comparing_all_pairs(docs, monkeypatch, block, n, percent):
    monkeypatch.setattr(linking, "BLOCK_DOCUMENTS", block)
    sets = sets_of(docs, n)
    found = near_duplicates.link_near_duplicates(docs, n, percent).collect()
    assert {r.doc_id: r.component_id for r in found} == components_of(sets, percent)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_one_document_of_each_group_stays_with_its_columns(docs, no_docs):
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(components_of(sets_of(docs, 5), 80).values())
    assert near_duplicates.drop_near_duplicates(no_docs).count() == 0


def test_queries_are_linked_through_a_document_with_a_larger_id():
    import numpy as np
    sets = [np.arange(20, dtype=np.uint64)] * 3
    a, b = linking.link_block(np.array([3, 4, 5]), np.array([True, True, False]), sets, 80)
    assert sorted(zip(a.tolist(), b.tolist())) == [(4, 3), (5, 3)]


def test_a_repeated_row_keeps_its_text_once(spark):
    text = " ".join(f"a{i}" for i in range(50))  # made-up words
    docs = spark.createDataFrame([(1, text), (1, text), (2, "ka lo"), (2, "mi"), (3, None), (3, None)], "doc_id long, text string")
    once = near_duplicates.drop_near_duplicates(docs).localCheckpoint()
    expected = sorted(map(str, [(1, text), (2, "ka lo"), (2, "mi"), (3, None)]))
    assert sorted(map(str, map(tuple, once.collect()))) == expected
    assert sorted(map(str, map(tuple, repeated_passages.remove_repeated(once).collect()))) == expected


def test_rows_without_an_id_are_compared_and_only_copies_go(spark):
    text = " ".join(f"a{i}" for i in range(50))  # made-up words
    rows = [(None, text), (7, f"{text} b"), (None, "ka lo"), (None, "ka lo"), (None, "mi"), (None, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = near_duplicates.drop_near_duplicates(docs).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(7, f"{text} b"), (None, "ka lo"), (None, "mi"), (None, None), (None, None)]))


def test_fingerprint_bands_link_the_same_groups(docs):
    found = fingerprints.link_fingerprints(docs).collect()
    assert {r.doc_id: r.component_id for r in found} == components_of(sets_of(docs, 5), 80)


def test_fingerprints_estimate_common_shingles(docs):
    sets = sets_of(docs, 5)
    marked = docs.select("doc_id", "text", fingerprints.fingerprint(F.col("text")).alias("mark"))
    pairs = marked.crossJoin(marked.limit(12).toDF("other", "_", "theirs")).select(
        "doc_id", "other", "mark", "theirs", fingerprints.likeness(F.col("mark"), F.col("theirs")).alias("near")).collect()
    for r in pairs:
        a, b = sets[r.doc_id], sets[r.other]
        real = len(a & b) / len(a | b) if a | b else 1
        assert abs(r.near - real) < 0.25
        assert a != b or r.mark == r.theirs


def repeated(docs, n):
    words = {r.doc_id: SPACED.findall(r.text or "") for r in docs.collect()}
    times = Counter(tuple(w[i:i + n]) for w in words.values() for i in range(len(w) - n + 1))
    out = {}
    for doc, w in words.items():
        keep = [True] * len(w)
        for i in range(len(w) - n + 1):
            if times[tuple(w[i:i + n])] > 1:
                keep[i:i + n] = [False] * n
        out[doc] = (w, [x for x, k in zip(w, keep) if k])
    return out


@pytest.mark.parametrize("n", [35, 8, 5])
def test_repeated_passages_are_cut_exactly(docs, n):
    expected = repeated(docs, n)
    marked = docs.join(repeated_passages.repeated_spans(docs, n), "doc_id", "left")
    found = marked.select("doc_id", repeated_passages.kept_digest(F.col("text"), F.col("spans")).alias("k")).select("doc_id", "k.*").collect()
    assert {tuple(r) for r in found} == {(i, len(w), len(w) - len(k), hashlib.sha256(" ".join(k).encode()).hexdigest()) for i, (w, k) in expected.items()}


def test_cut_texts_keep_other_words_and_columns(docs, no_docs):
    expected = repeated(docs, 35)
    before = {r.doc_id: r for r in docs.collect()}
    cut = repeated_passages.remove_repeated(docs)
    assert cut.columns == docs.columns
    for r in cut.collect():
        assert SPACED.findall(r.text or "") == expected[r.doc_id][1]
        if len(expected[r.doc_id][0]) == len(expected[r.doc_id][1]):
            assert r == before[r.doc_id]
        else:
            assert r.n_chars == len(r.text)
    assert repeated_passages.remove_repeated(no_docs).count() == 0


def test_rows_without_an_id_or_with_a_repeated_one_are_searched_too(spark, tmp_path):
    shared, other = (" ".join(f"{mark}{i}" for i in range(40)) for mark in "ab")  # made-up words
    rows = [(None, f"one {shared}"), (1, f"{shared} two"), (None, "three"), (None, None), (2, f"{other} four"), (2, "five"), (3, other), (None, "three")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    cut = [(None, "one "), (1, "two"), (None, "three"), (None, None), (2, "four"), (2, "five"), (3, ""), (None, "three")]
    assert sorted(map(str, map(tuple, repeated_passages.remove_repeated(docs).collect()))) == sorted(map(str, cut))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = repeated_passages.find_repeated(spark, str(tmp_path)).collect()
    digest = lambda text: hashlib.sha256((text or "").strip().encode()).hexdigest()
    assert sorted((str(r.doc_id), r.kept_sha256) for r in found) == sorted((str(i), digest(text)) for i, text in cut)


def test_benchmark_passages_are_found_with_their_places(spark, docs, monkeypatch):
    token = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    texts = {r.doc_id: r.text for r in docs.collect()}
    source = sorted((t for t in texts.values() if t and 300 < len(t) < 2000))
    items = [(1, source[0][20:200]), (2, source[1].replace(" ", ", ").upper()), (3, None), (4, "..."), (10, "ka lo"), (11, source[0][20:200]), (None, source[0][20:200]), (5, "zz " * 12)]
    expected = {}
    windows = defaultdict(set)
    for item, text in items:
        w = token.findall(lower(text))
        size = min(10, len(w))
        for i in range(len(w) - size + 1 if size else 0):
            windows[tuple(w[i:i + size])].add(item)
    for doc, text in texts.items():
        w, hit, owners = token.findall(lower(text)), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if tuple(w[i:i + size]) in windows:
                    hit |= {*range(i, i + size)}
                    owners |= windows[tuple(w[i:i + size])]
        expected[doc] = (len(w), hit, owners)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for size in (decontamination.AUTOMATON_CHARS, 1):
        monkeypatch.setattr(decontamination, "AUTOMATON_CHARS", size)
        for r in decontamination.with_passages(docs, benchmark, F.col("text"), "found").collect():
            hit = {i for s in r.found.spans for i in range(s.first, s.last + 1)}
            assert (r.found.n_words, hit, set(r.found.items)) == expected[r.doc_id]
            for s in r.found.spans:
                assert token.findall(lower(r.text[s.start:s.end])) == token.findall(lower(r.text))[s.first:s.last + 1]
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert {r.doc_id for r in clean.collect()} == {i for i, (_, hit, _) in expected.items() if not hit}
    assert clean.columns == docs.columns
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def targets(sizes, weights, most):
    """Share out all words by weight, again and again, until no source is above its cap."""
    order = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, total = set(), sum(sizes.values())
    while True:
        left = total - sum(most * sizes[s] for s in full)
        share = {s: left * weight[s] / sum(weight[o] for o in order if o not in full) for s in order if s not in full}
        over = {s for s, t in share.items() if t > most * sizes[s]}
        if not over:
            return share | {s: most * sizes[s] for s in full}
        full |= over


def test_a_mix_takes_sources_to_their_targets(docs, no_docs, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_DOCUMENTS", 4)
    monkeypatch.setattr(mixing, "SHARD_BLOCKS", 5)
    mix, sizes = mixing.mix_sources(docs)
    size = {r.doc_id: (r.size, r.source, r.target) for r in sizes.collect()}
    total = defaultdict(int)
    for r in docs.collect():
        assert size[r.doc_id][:2] == (len(SPACED.findall(r.text or "")), r.source)
        total[r.source] += size[r.doc_id][0]
    expected = targets(total, mixing.WEIGHTS, mixing.MOST_REPEATS)
    rows = mix.collect()
    taken, times = defaultdict(int), Counter()
    for r in rows:
        taken[r.source] += size[r.doc_id][0]
        times[r.doc_id] += 1
    for source, target in expected.items():
        assert all(abs(t - target) < 1e-6 * target for _, s, t in size.values() if s == source)
        assert abs(taken[source] - target) <= max(s for s, o, _ in size.values() if o == source)
    assert max(times.values()) <= 3
    assert len({r.shard for r in rows}) > 3
    assert len({(r.doc_id, r.copy) for r in rows}) == len(rows)
    again, _ = mixing.mix_sources(docs.repartition(3))
    assert sorted(map(str, again.collect())) == sorted(map(str, rows))
    assert mixing.mix_shards(no_docs).count() == 0
    # A mix can be mixed again, also with columns named like those used inside.
    second = mixing.mix_shards(docs.select("*", *(F.lit(7).alias(name) for name in ("copy", "shard", "upto", "_no", "_block", "no"))))
    assert second.columns == [*docs.columns, "upto", "_no", "_block", "no", "copy", "shard", "position"]
    assert sorted((r.doc_id, r.copy, r.shard, r.upto) for r in second.collect()) == sorted((r.doc_id, r.copy, r.shard, 7) for r in rows)


def test_shards_split_all_blocks():
    import numpy as np
    quotas = np.array([40, 3, 0, 17])
    parts = [mixing.shard_quotas(quotas, shard, 7, 5) for shard in range(7)]
    for s, quota in enumerate(quotas):
        assert sorted(i for first, n in parts for i in range(first[s], first[s] + n[s])) == [*range(quota)]
    assert max(n.sum() for _, n in parts) - min(n.sum() for _, n in parts) <= 3
