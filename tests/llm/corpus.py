"""Small made-up texts, and plain versions of what the operators compute."""

import random

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, keys string"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


def documents(spark, texts):
    """Documents with extra columns whose names clash with those of results."""
    rows = [(i, t, "en", "s", len(t or ""), "other", "other") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC_SCHEMA)


def odd_documents(spark):
    """Nulls in every column, empty and long texts, ties and repeated rows."""
    rows = [(None,) * 7, (1, None, None, None, None, None, None), (2, "", "en", "s", 0, "", ""),
            (3, " \n\t\n", "en", "s", 4, "", ""), (4, words(1, 30_000), "en", "s", 1, "", ""),
            (5, words(2, 40), "en", "s", 1, "", ""), (5, words(2, 40), "en", "s", 1, "", ""),
            (6, words(2, 40), "de", "s", 1, "", ""), (7, "x" * 5000, "en", "s", 5000, "", ""),
            (None, words(2, 40), "en", None, 1, "", "")]
    return spark.createDataFrame(rows, DOC_SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], DOC_SCHEMA)
