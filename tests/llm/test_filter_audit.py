"""The filter audit against applying the filters one after another."""

import re
from itertools import permutations

import pytest

from fleetkeep.llm import filter_audit

COLUMNS = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failed_by(rows):
    """For every row, the filters that it fails, told from the plain conditions."""
    out = []
    for doc_id, _, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        out.append({
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any(other is not None and doc_id is not None and other < doc_id and (t or "") == text for other, _, t in rows)})
    return out


def replay(rows, good, toxic):
    fails, out = failed_by(rows), []
    for part in {lang or "" for _, lang, _ in rows}:
        mine = [(row[0], f) for row, f in zip(rows, fails) if (row[1] or "") == part]
        removed_in_all = dict.fromkeys("ABCDE", 0)
        steps = []
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if f[name]]
                left = [(i, f) for i, f in left if not f[name]]
                removed_in_all[name] += len(gone)
                steps.append([part, "".join(order), step, len(left), len(gone), sum(f[name] for _, f in mine) - len(gone),
                              sum(f[name] and sum(f.values()) == 1 for _, f in mine),
                              sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone), name])
        out += [tuple(s[:-1]) + (removed_in_all[s[-1]],) for s in steps]
    return sorted(out)


def as_rows(df):
    return sorted(tuple(r[c] for c in COLUMNS) for r in df.select(COLUMNS).collect())


def test_all_orders_equal_filtering_step_by_step(spark, docs):
    rows = [(r.doc_id, r.lang, r.text) for r in docs.collect()]
    # Made-up odd rows: missing ids, a repeated row, copies across languages, capitals, symbols.
    shared = " ".join(f"w{i}" for i in range(120))
    rows += [(None, "en", shared), (None, "en", shared), (5000, "fr", shared), (5000, "fr", shared), (5001, None, shared), (5002, "en", shared),
             (5003, "fr", "ABC def"), (5004, "fr", "a|b " * 150), (5005, "", None), (5006, "fr", "É" * 95 + "ABCDE"), (5007, "fr", "É" * 40 + "ABCDE")]
    table = spark.createDataFrame([(i, lang, text, "x") for i, lang, text in rows], "doc_id long, lang string, text string, part string").repartition(4)
    ids = [r[0] for r in rows if r[0] is not None]
    good, toxic = set(ids[::3]), set(ids[::5])
    labels = spark.createDataFrame([(i, int(i in good), int(i in toxic)) for i in set(ids) if i % 7] +
                                   [(i, None, None) for i in ids[:4]] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    good, toxic = ({i for i in s if i % 7} for s in (good, toxic))
    assert as_rows(filter_audit.audit_orders(filter_audit.failure_counts(table, labels))) == replay(rows, good, toxic)


def test_no_documents_give_no_parts(spark, no_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_orders(filter_audit.failure_counts(no_docs, labels)).count() == 0


@pytest.mark.parametrize("players", [1, 2, 5])
def test_potentials_share_out_the_worth_of_all_filters(players):
    worth = [0] + [(7 * s * s) % 101 for s in range(1, 1 << players)]
    orders = list(permutations(range(players)))
    by_orders = [0] * players
    for order in orders:
        before = 0
        for i in order:
            by_orders[i] += worth[before | 1 << i] - worth[before]
            before |= 1 << i
    assert filter_audit.shapley(worth, players) == by_orders
