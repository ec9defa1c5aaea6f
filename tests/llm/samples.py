"""Small invented documents for the tests: copies, odd texts and rows with nulls."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

#: Made up for the tests: texts that are easy to get wrong.
ODD_TEXTS = [None, "", " ", "\n\n", "x", "Ünï çödé text", "a  b \n c\t", "▁a▁ \x1c b", "𝔘 漢字 🙂 end.", "don't STOP 12½ it's", "word " * 3000, "<|endoftext|> a",
             "İI ΑΣ Σ", "tail ", " head", "no-break" * 40]


def words(rng, n, alphabet="etaoinshrdlu"):
    return [" " * 0 + "".join(rng.choices(alphabet, k=rng.randint(1, 8))) for _ in range(n)]


def texts(n=60, seed=1):
    """Prose of several lines; every fifth text copies an earlier one, every seventh with one word changed."""
    rng, made = random.Random(seed), []
    for i in range(n):
        if i % 5 == 4:
            made.append(made[rng.randrange(len(made))])
        elif i % 7 == 6:
            old = made[rng.randrange(len(made))].split(" ")
            old[rng.randrange(len(old))] = "changed"
            made.append(" ".join(old))
        else:
            made.append("\n".join(" ".join(words(rng, rng.randint(3, 60))) + "." for _ in range(rng.randint(1, 8))))
    return made


def documents(spark, rows=None, extra=True):
    """Rows with ids out of order, a null id and a repeated row, and columns that clash with results."""
    if rows is None:
        rows = [(7 * i % 1009, t) for i, t in enumerate(texts() + ODD_TEXTS)]
        rows += [(None, "a text without an id"), rows[3]]
    df = spark.createDataFrame([(i, t, "en", "s", None) for i, t in rows], SCHEMA)
    return df.selectExpr("*", "'x' AS score", "1 AS label", "2 AS block", "'y' AS fingerprint", "3 AS length") if extra else df


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(df):
    return [r.asDict() for r in df.collect()]
