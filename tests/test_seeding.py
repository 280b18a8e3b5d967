"""Default settings of new deployments, and the statements of seed scripts."""
from fleetkeep.operators.settings import installed_versions
from fleetkeep.plans.upgrades import plan_upgrades
from fleetkeep.sources.scripts import seed_script_statements, split_statements

SETTINGS = "rowid long, instance_id long, name string, value string, type string, visible int, note string, entity int, tms timestamp"
DEPLOYMENTS = ("instance_id long, app_version string, auto_install string, cron_worker string, locked boolean, "
               "db_type string, restore_flag string")


def test_statements_follow_literals_comments_and_delimiters():
    script = ("-- head; er\n/*!40101 SET x=1 */;\n/* a;\nb */ INSERT INTO `t` VALUES ('a;\\';-- b');;\n"
              "delimiter //\nCREATE x BEGIN a; b; END//\nDELIMITER ;\nSELECT 1 -- last")
    assert [(s, done) for _, s, done in split_statements(script)] == [
        ("/*!40101 SET x=1 */", True), ("INSERT INTO `t` VALUES ('a;\\';-- b')", True),
        ("CREATE x BEGIN a; b; END", True), ("SELECT 1", False)]
    for odd in ("", " \n", ";;", "-- only", "/* open", "DELIMITER $$"):
        assert list(split_statements(odd)) == []
    assert list(split_statements("'open \\")) == [(0, "'open \\", False)]


def test_statements_carry_their_stored_line_numbers(spark):
    lines = spark.createDataFrame([
        (1, "seed/1/data/a.sql", 30, "  2;"), (1, "seed/1/data/a.sql", 10, "SELECT 1; UPDATE"), (1, "seed/1/data/a.sql", 20, "-- x"),
        (1, "seed/1/data/a.sql", 40, "42"), (2, "mysqldump_a_1_2026-01-01.sql", 1, "SELECT 3;")],
        "dump_id long, file_name string, line_no int, line string")
    assert [tuple(r)[2:] for r in seed_script_statements(lines).orderBy("position").collect()] == [
        (1, 10, "SELECT", "SELECT 1", True), (2, 10, "UPDATE", "UPDATE\n\n  2", True), (3, 40, None, "42", False)]
