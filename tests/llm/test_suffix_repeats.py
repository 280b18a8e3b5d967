"""Maximal repeats against a search of all substrings."""

import random
from collections import defaultdict

import pytest

from fleetkeep.llm.suffix_repeats import maximal_repeats


def all_repeats(strings, shortest):
    places = defaultdict(list)
    for s, text in enumerate(strings):
        for a in range(len(text)):
            for b in range(a + shortest, len(text) + 1):
                places[text[a:b]].append((s, a))
    out = set()
    for text, found in places.items():
        before = {strings[s][a - 1] if a else (s, "start") for s, a in found}
        after = {strings[s][a + len(text)] if a + len(text) < len(strings[s]) else (s, "end") for s, a in found}
        if len(found) > 1 and len(before) > 1 and len(after) > 1:
            out.add((len(text), tuple(sorted(found))))
    return out


@pytest.mark.parametrize("letters", [b"ab", b"a", b"\x00\x01\xf4", bytes(range(20))])
def test_repeats_equal_those_among_all_substrings(letters):
    rng = random.Random(len(letters))
    for shortest in (1, 3, 9):
        for _ in range(25):
            strings = [bytes(rng.choice(letters) for _ in range(rng.randint(0, 24))) for _ in range(6)]
            strings += [strings[0], strings[1][2:] + b"a"]
            found = [(n, tuple(sorted(zip(s.tolist(), at.tolist())))) for n, s, at in maximal_repeats(strings, shortest)]
            assert len(found) == len(set(found))
            assert set(found) == all_repeats(strings, shortest)


def test_nothing_repeats_in_no_or_short_strings():
    assert list(maximal_repeats([], 5)) == []
    assert list(maximal_repeats([b"", b"abc", b"abc"], 5)) == []
