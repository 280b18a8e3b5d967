import random

import pytest

#: Made-up syllables; all texts of these tests are invented from them.
SYLLABLES = "ka lo mi ne su ta ri vo é ñu".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng, n):
    return ["".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="session")
def texts():
    """Made-up texts: copies, near copies, shared passages, and odd ones."""
    rng = random.Random(3)
    plain = [words(rng, rng.randint(30, 200)) for _ in range(60)]
    out = [" ".join(w) for w in plain]
    base = words(rng, 150)
    for edits in [0, 0, *range(1, 28)]:
        w = list(base)
        for i in rng.sample(range(len(w)), edits):
            w[i] = words(rng, 1)[0] + "x"
        out.append(" ".join(w))
    passage = words(rng, 40)
    for w in plain[:12]:
        cut = rng.randint(0, len(w))
        out.append("\n".join([" ".join(w[:cut]), "\t".join(passage), " ".join(w[cut:])]))
    long_text = " ".join(words(rng, 3000))
    odd = [None, "", "   \n", "ka", "KA", "ka lo", "ka lo mi", "ka lo mi", "ka " * 90, "A\x00b c \x1f d", long_text, long_text + " ka", "ka lo mi"]
    out += odd
    rng.shuffle(out)
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(7 * i + 3, t, "en" if i % 5 else None, f"s{i % 4}" if i % 7 else None, len(t) if t else None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
