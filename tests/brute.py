"""Plain-Python reference implementations, written independently of the Spark jobs, for tests."""

from __future__ import annotations

import datetime as dt
import decimal
import re

ESCAPES = {"0": "\x00", "b": "\b", "n": "\n", "r": "\r", "t": "\t", "Z": "\x1a"}


def read_quoted(s: str, i: int):
    """Parse a quoted literal starting at s[i] == "'"; returns (text, next index) or None if unterminated."""
    out, i = [], i + 1
    while i < len(s):
        c = s[i]
        if c == "\\":
            if i + 1 >= len(s):
                return None
            out.append(ESCAPES.get(s[i + 1], s[i + 1]))
            i += 2
        elif c == "'":
            if i + 1 < len(s) and s[i + 1] == "'":
                out.append("'")
                i += 2
            else:
                return "".join(out), i + 1
        else:
            out.append(c)
            i += 1
    return None


def strip_comment(line: str) -> str:
    i = 0
    while i < len(line):
        c = line[i]
        if c == "'":
            r = read_quoted(line, i)
            if r is None:
                return line
            i = r[1]
        elif line.startswith("--", i):
            return line[:i]
        else:
            i += 1
    return line


def split_tuples(body: str):
    """Tuples of a VALUES list and whether the statement is complete (ends in ';' and an optional comment)."""
    tuples, i = [], 0
    while True:
        while i < len(body) and body[i].isspace():
            i += 1
        if i >= len(body) or body[i] != "(":
            return tuples, False
        j, depth_ok = i + 1, False
        while j < len(body):
            c = body[j]
            if c == "'":
                r = read_quoted(body, j)
                if r is None:
                    return tuples, False
                j = r[1]
            elif c == "(":
                return tuples, False
            elif c == ")":
                depth_ok = True
                break
            else:
                j += 1
        if not depth_ok:
            return tuples, False
        tuples.append(body[i + 1:j])
        i = j + 1
        while i < len(body) and body[i].isspace():
            i += 1
        if i < len(body) and body[i] == ",":
            i += 1
            continue
        if i < len(body) and body[i] == ";":
            rest = body[i + 1:].lstrip()
            return tuples, rest == "" or rest.startswith("--")
        return tuples, False


def split_values(inner: str):
    pieces, cur, i = [], [], 0
    while i < len(inner):
        c = inner[i]
        if c == "'":
            r = read_quoted(inner, i)
            if r is None:
                return None
            cur.append(inner[i:r[1]])
            i = r[1]
        elif c == ",":
            pieces.append("".join(cur))
            cur = []
            i += 1
        else:
            cur.append(c)
            i += 1
    pieces.append("".join(cur))
    return pieces


def decode_piece(piece: str):
    """(ok, text) of one value piece."""
    if piece == "":
        return False, None
    if "'" in piece:
        if not (piece.startswith("'") and piece.endswith("'")):
            return False, None
        r = read_quoted(piece, 0)
        if r is None or r[1] != len(piece):
            return False, None
        return True, r[0]
    t = piece.strip()
    return True, (None if t == "NULL" else t)


def cast_item(values):
    """Cast (id, label, price, seen) texts; None when a value does not cast."""
    ident, label, price, seen = values
    out = []
    if ident is None:
        out.append(None)
    elif re.fullmatch(r"[+-]?[0-9]+", ident) and -2**31 <= int(ident) < 2**31:
        out.append(int(ident))
    else:
        return None
    out.append(label)
    if price is None:
        out.append(None)
    else:
        try:
            d = decimal.Decimal(price)
        except decimal.InvalidOperation:
            return None
        if not d.is_finite():
            return None
        q = d.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
        if abs(q) >= decimal.Decimal("1e8"):
            return None
        out.append(q)
    if seen is None or re.fullmatch(r"0000-00-00( 00:00:00(\.0+)?)?", seen):
        out.append(None)
    else:
        try:
            out.append(dt.datetime.fromisoformat(seen))
        except ValueError:
            return None
    return out


INSERT = re.compile(r"INSERT INTO `([^`]+)` VALUES\s*")


def parse_line(line: str):
    """(table, complete, [(ok, row)]) of one INSERT line, or None for other lines."""
    m = INSERT.match(line)
    if not m:
        return None
    tuples, complete = split_tuples(line[m.end():])
    if not complete:
        return m.group(1), False, []
    rows = []
    for inner in tuples:
        pieces = split_values(inner)
        if pieces is None or len(pieces) != 4:
            rows.append((False, None))
            continue
        decoded = [decode_piece(p) for p in pieces]
        if not all(ok for ok, _ in decoded):
            rows.append((False, None))
            continue
        typed = cast_item([v for _, v in decoded])
        rows.append((typed is not None, typed))
    return m.group(1), True, rows
