"""Module packages against trying every rule on every path."""

import hashlib
import re
import zipfile

import pytest

from fleetkeep import jobs
from fleetkeep.plans.packages import JUNK_NAMES, JUNK_PATHS, build_module_packages
from fleetkeep.sources.tables import read_table

SOURCES = "tree_id long, path string, content binary"


def _pattern(glob):
    return "[^/]*".join(map(re.escape, glob.split("*")))


def _plain(trees, junk_paths=JUNK_PATHS, junk_names=JUNK_NAMES):
    """(packed files, modules without a version) of {tree: {path: content}}."""
    packed, unversioned = set(), set()
    junk = re.compile("|".join([rf"(?s)\A(?:{'|'.join(map(_pattern, junk_paths))})(?:/|\Z)"] + [rf"(?:\A|/)(?:{'|'.join(map(_pattern, junk_names))})(?:/|\Z)"] * bool(junk_names)))
    for tree, files in trees.items():
        for conf, rules in files.items():
            if not (match := re.fullmatch(r"dev/build/makepack-([^/]+)\.conf", conf)):
                continue
            name = match[1]
            descriptor = f"{name.lower()}/core/modules/mod{name[0].upper()}{name[1:]}.class.php"
            text = next((files[top + descriptor] for top in ("htdocs/", "htdocs/custom/") if top + descriptor in files), b"").decode()
            if not (version := re.search(r"\$this->version\s*=\s*'([0-9.]+)'", text)):
                unversioned.add((tree, name))
                continue
            for path, content in files.items():
                chosen = False
                for rule in rules.decode().split("\n"):
                    if not rule or rule[0] == "#" or "version-" in rule:
                        continue
                    glob = rule[0] == "!"
                    if re.match((_pattern(rule[1:]) if glob else re.escape(rule)) + r"(?:/|\Z)", path):
                        chosen = not glob
                if chosen and not junk.search(path):
                    packed.add((tree, name, f"module_{name.lower()}-{version[1]}.zip", path, hashlib.sha256(content).hexdigest()))
    return packed, unversioned


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_packages_hold_what_their_rules_say(spark, request, tmp_path, root_name):
    root = request.getfixturevalue(root_name)
    trees = {}
    for r in read_table(spark, root, "module_sources").collect():
        trees.setdefault(r.tree_id, {})[r.path] = bytes(r.content)
    packed, unversioned = _plain(trees)
    found = [tuple(r) for r in jobs.build_module_packages(spark, root, f"{tmp_path}/out").collect()]
    assert packed and set(found) == packed and len(found) == len(packed)
    assert {tuple(r) for r in spark.read.parquet(f"{tmp_path}/out/without_version").collect()} == unversioned
    stored = set()
    for path in (tmp_path / "out" / "packages").glob("*/*/*.zip"):
        with zipfile.ZipFile(path) as package:
            stored |= {(int(path.parts[-3]), path.parts[-2], path.name, name, hashlib.sha256(package.read(name)).hexdigest()) for name in package.namelist()}
    assert stored == packed


def test_junk_is_a_parameter_and_odd_trees_are_accepted(spark, tmp_path):
    version = b"$this->version = '1.2';"
    tree = {"dev/build/makepack-a+b.conf": b"htdocs\n!htdocs/*/x*\nhtdocs/a+b/xy\n", "htdocs/a+b/core/modules/modA+b.class.php": version, "htdocs/a+b/xy/z": b"", "htdocs/a+b/xz": b"1",
            "htdocs/custom/a+b/core/modules/modA+b.class.php": b"'9'", "htdocs/q.tmp": b"", "htdocs/a+b/CVSROOT/e": b"e", "dev/build/makepack-None.conf": b""}
    rows = [(tree_id, path, bytearray(content)) for tree_id in (1, 2) for path, content in tree.items() if tree_id == 1 or path.startswith("htdocs/")]
    found = build_module_packages(spark.createDataFrame(rows, SOURCES), f"{tmp_path}/out", ("htdocs/*.tmp",), ())
    assert {tuple(r) for r in found.collect()} == _plain({1: tree}, ("htdocs/*.tmp",), ())[0]
    assert {r.member for r in found.collect()} >= {"htdocs/a+b/xy/z", "htdocs/a+b/CVSROOT/e"}
    assert build_module_packages(spark.createDataFrame([], SOURCES), f"{tmp_path}/none").count() == 0
