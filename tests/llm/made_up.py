"""Texts made up for the tests, and plain versions of how they are cut into words."""

import random
import re

SPACED, PLAIN = r"[^\x20\x09-\x0D]+", r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def cut(text, pattern):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def prose(seed, n, words=400):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(words)}" for _ in range(n))


def odd_texts():
    """A null, empty and blank text, one word, repeats, other scripts and a very long text."""
    return [None, "", " \n\t", "Word", "word Word WORD word word word", "é Ü|ß-x y 日本 語", "x" * 50_000, prose(1, 30_000)]


def documents(spark, texts):
    """Documents with ids from 0, and a column that operators have no use for."""
    rows = [(i, text, "noise") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string")
