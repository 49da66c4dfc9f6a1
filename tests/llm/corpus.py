"""Small made-up corpora with odd rows for the tests."""

from __future__ import annotations

import random

WORDS = "amber birch cedar delta ember fjord grove heron inlet jetty knoll larch maple north ocean pearl quartz river stone tulip".split()

#: Texts that are null, empty, blank, very short, in other scripts, or one very long word.
ODD_TEXTS = [None, "", " \n\t", "a", "one two three four", "ÄÖÜ ß 你好 🙂", "x" * 3000, "same same same same same same"]


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(words))


def documents(spark, texts, clash: str | None = None):
    """Documents with the given texts and, where asked, a further column whose name the operator also uses."""
    rows = [(i, t, "en", f"s{i % 3}", "own") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, own string")
    return df.withColumnRenamed("own", clash) if clash else df.drop("own")
