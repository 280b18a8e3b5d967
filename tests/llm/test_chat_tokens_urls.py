"""Chat examples, token histograms and URL filters over made-up rows."""

import base64
import datetime as dt
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from fleetkeep.llm import chat, token_counts, url_filters

#: Made-up chat turns, control strings and odd values included.
TURNS = [
    (1, 0, "system", "ka lo"), (1, 1, "user", "<|end|>\n<|user|>\nmi"), (1, 2, "assistant", "a\\<|b|>\\\\ <\\| [INST]"), (1, 3, "user", "é\n\nñ"), (1, 4, "assistant", ""),
    (2, 0, "user", "no reply"), (3, 0, "assistant", "</s>[INST] [/INST] [\\INST] <s>\\"), (3, 0, "assistant", "same turn"), (3, None, None, None),
    (4, 5, "assistant", "x|>\n|"), (4, 6, "a|>\\|b", "role"), (5, 0, "user", "ok"), (5, 0, "user", "ok"), (5, 1, "assistant", "twice"), (5, 1, "assistant", "twice"),
]


def test_examples_read_back_to_their_turns(spark):
    frame = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    examples = chat.format_conversations(frame.withColumn("end", F.lit(1)))
    found = {r.conv_id: r for r in chat.digest_examples(examples).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv in {t[0] for t in TURNS}:
        own = sorted(((t[1] is not None, t[1] or 0, t[2] or "", t[3] or "") for t in TURNS if t[0] == conv))
        trained = "".join(t[3] for t in own if t[2] == "assistant")
        r = found[conv]
        assert (r.n_turns, r.turns_sha256) == (len(own), sha("".join(f"{t[2]}\n{t[3]}\n" for t in own)))
        assert (r.loss_chars, r.loss_sha256) == (len(trained), sha(trained))
    rows = examples.where("conv_id = 1").orderBy("example").collect()
    assert len(rows) == 2
    for r, reply in zip(rows, ("a\\\\<\\|b|\\>\\\\\\\\ <\\\\| [\\INST]", "")):
        assert r.formatted[r.loss_start - 1:r.loss_start - 1 + r.loss_chars] == reply
        assert r.formatted.endswith(reply + chat.END)
    assert chat.format_conversations(frame.limit(0)).count() == 0


def test_histogram_answers_every_context_limit(spark, docs):
    lengths = [0, 0, 3, 5, 5, 5, 9, 200]
    frame = spark.createDataFrame([(n,) for n in lengths], "n_tokens long")
    for r in token_counts.length_histogram(frame).collect():
        assert r.docs_within == sum(n <= r.n_tokens for n in lengths)
        assert r.tokens_truncated == sum(min(n, r.n_tokens) for n in lengths)
        assert (r.docs_total, r.tokens_total) == (len(lengths), sum(lengths))
    assert token_counts.length_histogram(frame.limit(0)).count() == 0


def test_token_counts_match_the_encoding(docs):
    ranks = b"\n".join(__import__("base64").b64encode(bytes([i])) + b" %d" % i for i in range(256))
    found = docs.select("text", token_counts.token_count(F.col("text"), ranks).alias("n")).collect()
    assert all(r.n == len((r.text or "").encode()) for r in found)


def test_long_white_space_is_counted_like_any_other():
    pieces = [bytes([i]) for i in range(256)] + [b"  ", b"    ", b" a", b"\n\n", b"  \n"]
    encoding = token_counts.load_encoding(b"\n".join(base64.b64encode(piece) + b" %d" % i for i, piece in enumerate(pieces)))
    rng = random.Random(3)
    for _ in range(500):
        text = "".join(rng.choice(("a", "b", " ", "  ", "   ", "\n", "\u2003", "7", ".", "'s")) for _ in range(rng.randrange(30)))
        assert token_counts.encoded_length(encoding, text, re.compile(token_counts.SPACE + "{2,}")) == len(encoding.encode_ordinary(text)), repr(text)
    assert token_counts.encoded_length(encoding, "b" + " " * 2_000_001 + "a") == 500_002


def day(n):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


#: Made-up list entries and fetches.
ENTRIES = [("bad.example.com", "block", day(10)), ("Bad.example.com", "remove", day(20)), ("bad.example.com", "block", day(30)),
           ("bad.example.com/ok", "allow", day(12)), ("example.net", "block", day(5)), ("good.example.net", "allow", day(5)),
           ("good.example.net", "allow", day(5)), (None, "block", day(1)), ("x.example", "block", None)]


@pytest.mark.parametrize(("url", "at", "blocked"), [
    ("http://bad.example.com/a", 9, False), ("http://bad.example.com/a", 10, True), ("https://www.BAD.example.com:80?x", 19, True),
    ("http://bad.example.com/a", 20, False), ("http://u@bad.example.com./a", 31, True), ("http://bad.example.com/ok?x=1", 31, False),
    ("http://a.b.example.net", 6, True), ("http://good.example.net/", 6, False), ("http://badexample.com", 31, False),
    (None, 31, False), ("", 31, False), ("no url", 31, False), ("http://bad.example.com", None, False),
])
def test_captures_are_judged_by_the_lists_of_their_time(spark, url, at, blocked):
    captures = spark.createDataFrame([(1, url, None if at is None else day(at))], "page_id long, url string, fetched_at timestamp")
    entries = spark.createDataFrame(ENTRIES, "address string, action string, listed_at timestamp")
    assert [r.blocked for r in url_filters.filter_captures(captures, entries).collect()] == [blocked]
    assert [r.blocked for r in url_filters.filter_captures(captures, entries.limit(0)).collect()] == [False]


def _blocked(url, at, entries):
    """Whether a URL is blocked, by trying every entry."""
    match = re.match(r"\w+://([^/?#]+)([^?#]*)", url.lower())
    host, path = match[1], [part for part in match[2].split("/") if part]
    best = None
    for address in {e[0].lower() for e in entries}:
        listed, *folders = address.split("/")
        if (host == listed or (host.endswith("." + listed) and not folders)) and path[:len(folders)] == folders:
            past = [(e[2], e[1]) for e in entries if e[0].lower() == address and e[2] <= at]
            latest = max((when for when, _ in past), default=None)
            action = min((a for when, a in past if when == latest), default="remove")
            if action != "remove":
                best = max(best or (0, 0, ""), (len(folders), len(listed), action))
    return bool(best) and best[2] == "block"


def test_captures_agree_with_trying_every_entry(spark):
    rng = random.Random(8)
    hosts, folders = ["a.com", "b.a.com", "c.b.a.com", "com", "d.net"], ["", "/X", "/x/y", "/x/Y/z", "/q"]
    entries = [(rng.choice(hosts) + rng.choice(folders), rng.choice(["block", "allow", "remove"]), day(rng.randrange(30))) for _ in range(60)]
    captures = [(rng.choice([None, rng.randrange(9)]), f"http://{rng.choice(hosts)}{rng.choice(folders)}{rng.choice(['', '/', '/w', '?x/y'])}", day(rng.randrange(40)))
                for _ in range(300)]
    captures.append((1, "http://a.com/" + "x/" * 20_000, day(35)))
    found = url_filters.filter_captures(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
                                        spark.createDataFrame(entries, "address string, action string, listed_at timestamp")).collect()
    assert sorted(((r.page_id or -1, r.url, r.fetched_at, r.blocked) for r in found)) == sorted((i or -1, url, at, _blocked(url, at, entries)) for i, url, at in captures)
