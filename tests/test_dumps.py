import datetime as dt
import decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from fleetkeep import jobs
from tests import brute
from tests.helpers import rows_of_spark


def _dump_lines(root):
    con = duckdb.connect()
    return con.execute(f"SELECT dump_id, file_name, line_no, line FROM '{root}/dump_lines.parquet'").fetchall()


def _expected(root, tables=("llx_item",)):
    rows, rejects, counts = [], [], {}
    for dump_id, file_name, line_no, line in _dump_lines(root):
        if not file_name.startswith("mysqldump_"):
            continue
        parsed = brute.parse_line(line)
        if parsed is None:
            continue
        table, complete, tuples = parsed
        c = counts.setdefault((dump_id, table), [0, 0, 0])
        c[0] += 1
        if not complete:
            c[2] += 1
            if table in tables:
                rejects.append((dump_id, line_no, table, "truncated"))
            continue
        for ok, row in tuples:
            if ok:
                c[1] += 1
                if table == "llx_item":
                    rows.append((dump_id, *row))
            else:
                c[2] += 1
                if table in tables:
                    rejects.append((dump_id, line_no, table, "bad_value"))
    return rows, rejects, counts


def _norm(rows):
    out = []
    for r in rows:
        out.append(tuple(x.normalize() if isinstance(x, decimal.Decimal) else x for x in r))
    return sorted(out, key=repr)


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_load_dump_tables_matches_reference_parser(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    rows, _, _ = _expected(root)
    assert _norm(rows_of_spark(jobs.load_dump_tables(spark, root))) == _norm(rows)


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_dump_rejects_match_reference_parser(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    _, rejects, _ = _expected(root, ("llx_item", "llx_const", "llx_note"))
    assert sorted(rows_of_spark(jobs.dump_rejects(spark, root))) == sorted(rejects)


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_dump_table_row_counts_match_reference_parser(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    _, _, counts = _expected(root)
    expected = sorted((d, t, *c) for (d, t), c in counts.items())
    assert sorted(rows_of_spark(jobs.dump_table_row_counts(spark, root))) == expected


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_strip_dump_comments_matches_reference(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    expected = sorted((d, n, brute.strip_comment(line)) for d, _, n, line in _dump_lines(root))
    assert sorted(rows_of_spark(jobs.strip_dump_comments(spark, root))) == expected


# A small dump written by hand with the awkward cases of literals.
HAND_DUMP = [
    "CREATE TABLE `item` (",
    "  `id` int NOT NULL,",
    "  `label` varchar(64) DEFAULT NULL,",
    "  `price` decimal(10,2) DEFAULT NULL,",
    "  `seen` datetime DEFAULT NULL,",
    "  PRIMARY KEY (`id`)",
    ");",
    "INSERT INTO `item` VALUES (1,'a),(b',1.50,'2024-01-02 03:04:05'),(2,'it\\'s',-2.00,NULL);",
    "INSERT INTO `item` VALUES (3,'NULL',NULL,'0000-00-00 00:00:00'),(4,NULL,0.00,NULL),(5,'x\\\\ny\\nz',0.10,NULL);",
    "INSERT INTO `item_other` VALUES (9);",
    "INSERT INTO `item` VALUES (6,'bad',abc,NULL),(7,'ok',1.00,NULL);",
    "INSERT INTO `item` VALUES (8,'cut",
]
