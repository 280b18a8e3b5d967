"""Table definitions out of dumps, and fleet-wide tables by these definitions."""

import datetime as dt
from decimal import Decimal

from fleetkeep.plans.refresh import refresh_fleet_tables
from fleetkeep.sources.definitions import schema_drift, table_definitions
from tests.helpers import assert_same_rows, rows_of_spark

LINES = "dump_id long, file_name string, line_no int, line string"

# Made-up dumps of two databases of different versions; the older dump of the first one is not loaded.
OLD = ["CREATE TABLE `t` (", "  `id` int", ");", "INSERT INTO `t` VALUES (1);"]
FIRST = ["CREATE TABLE `t` (", "  `id` tinyint NOT NULL, -- a comment, with a comma", "  `kind` enum('a,b','it''s (c)') COMMENT 'x, y',",
         "  `price` decimal(6,2) DEFAULT 0.00,", "  PRIMARY KEY (`id`,`kind`),", "  KEY `k` (`price`)", ") ENGINE=InnoDB;",
         "INSERT INTO `t` VALUES (1,'a,b',2.50),(200,'a',1.00),(2,'a');", "INSERT INTO `t` (`price`, `id`) VALUES (7,3);",
         "INSERT INTO `t` (id, nothing) VALUES (7,3);", "INSERT INTO `t` VALUES (5,'a", "INSERT INTO `gone` VALUES (1);"]
SECOND = ["create table if not exists t", "(", "  id bigint unsigned,", "  KIND varchar(3),", "  seen datetime,", "  db char(2)", ");",
          "INSERT INTO t VALUES (18446744073709551615,'NULL','0000-00-00 00:00:00',NULL);", "INSERT INTO `t` VALUES (4,NULL,'2024-02-30 00:00:00','x');"]


def _lines(spark, **dumps):
    files = {"old": "mysqldump_one_9.0.0_2024-01-01.sql", "first": "mysqldump_one_9.0.0_2024-01-02.sql", "second": "mysqldump_two_10.0.0_2023-01-01.sql"}
    rows = [(i, files[name], number, line) for i, (name, text) in enumerate(dumps.items(), 1) for number, line in enumerate(text, 1)]
    return spark.createDataFrame(rows[::-1], LINES).repartition(3)


def test_definitions_give_columns_in_order_with_types(spark):
    found = {(r.dump_id, r.table_name): [(c.name, c.definition, c.type) for c in r.columns]
             for r in table_definitions(_lines(spark, first=FIRST, second=SECOND)).collect()}
    assert found == {
        (1, "t"): [("id", "tinyint NOT NULL", "tinyint"), ("kind", "enum('a,b','it''s (c)') COMMENT 'x, y'", "string"),
                   ("price", "decimal(6,2) DEFAULT 0.00", "decimal(6,2)")],
        (2, "t"): [("id", "bigint unsigned", "decimal(20,0)"), ("KIND", "varchar(3)", "string"), ("seen", "datetime", "timestamp_ntz"), ("db", "char(2)", "string")]}


def test_databases_of_different_versions_load_into_one_table(spark, tmp_path):
    loaded = refresh_fleet_tables(_lines(spark, old=OLD, first=FIRST, second=SECOND), f"{tmp_path}/out")
    assert_same_rows(rows_of_spark(loaded), [
        ("one", 2, "t", ("1", "a,b", "2.50")), ("one", 2, "t", ("3", None, "7")), ("two", 3, "t", ("18446744073709551615", "NULL", None, None))])
    table = spark.read.parquet(f"{tmp_path}/out/tables/t")
    assert dict(table.dtypes) == {"db": "string", "id": "string", "kind": "string", "price": "decimal(6,2)", "seen": "timestamp_ntz", "db_": "string"}
    assert {(r.db, r.id, r.price) for r in table.collect()} == {("one", "1", Decimal("2.50")), ("one", "3", Decimal("7.00")), ("two", "18446744073709551615", None)}
    rejects = {tuple(r) for r in spark.read.parquet(f"{tmp_path}/out/quarantine").collect()}
    assert rejects == {(2, 8, 2, "t", "bad_value"), (2, 8, 3, "t", "bad_value"), (2, 10, 1, "t", "bad_value"), (2, 11, None, "t", "truncated"),
                       (2, 12, 1, "gone", "no_table"), (3, 9, 1, "t", "bad_value")}


def test_no_dumps_give_no_tables(spark, tmp_path):
    assert refresh_fleet_tables(spark.createDataFrame([], LINES), f"{tmp_path}/out").collect() == []


def test_drift_names_columns_that_differ_from_most_databases(spark):
    def dump(i, db, version, *columns):
        body = ["CREATE TABLE `t` ("] + [f"  `{name}` {definition}," for name, definition in columns] + ["  PRIMARY KEY (`id`)", ");"]
        return [(i, f"mysqldump_{db}_{version}_2024-01-01.sql", number, line) for number, line in enumerate(body, 1)]

    usual = (("id", "int"), ("label", "varchar(255)"))
    rows = [*dump(1, "a", "9.1", *usual), *dump(2, "b", "9.2", *usual), *dump(3, "c", "9.2", ("id", "int")), *dump(4, "d", "9.3", ("id", "bigint"), usual[1], ("extra", "int")),
            *dump(5, "e", "10.0", ("id", "int"), ("new", "date")), *dump(6, "f", "10.1", ("id", "int"))]
    found = {tuple(r) for r in schema_drift(spark.createDataFrame(rows, LINES)).collect()}
    assert found == {("c", "t", "label", "9", None, "varchar(255)", 4, 3), ("d", "t", "id", "9", "bigint", "int", 4, 3), ("d", "t", "extra", "9", "int", None, 4, 3),
                     ("f", "t", "new", "10", None, "date", 2, 1)}
