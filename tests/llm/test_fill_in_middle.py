"""Texts with their middle moved to the end, against a plain version."""

import hashlib
import re

import numpy as np
import pytest

from orderlake.llm.fill_in_middle import CHARACTERS, LINES, Multibyte, filled_in_middle, restored
from tests.llm.made_up import documents, odd_texts, prose

# made up for the tests: line ends in all places, characters of one to four bytes, marks
TEXTS = odd_texts() + ["\n", "a\n", "\n\na", "é\nß\n", "日本\n語 𝄞𝄞\nx", "𝄞", "has <S> a mark\nx", "<P", "a<\nS>\n<", "\r\n\r\n", prose(8, 300).replace("w1", "\nü")]


def _plain(doc_id, text, unit, rate, suffix_first):
    text = text or ""
    parts = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == LINES else list(text)
    h = [int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rate:
        return doc_id, len(parts), "plain", None, None, text
    low, high = sorted(x % (len(parts) + 1) for x in h[:2])
    p, m, s = ("".join(x) for x in (parts[:low], parts[low:high], parts[high:]))
    out = f"<S>{s}<P>{p}<M>{m}" if h[3] % 100 < suffix_first else f"<P>{p}<S>{s}<M>{m}"
    return doc_id, len(parts), "spm" if out.startswith("<S>") else "psm", len(p), len(m), out


@pytest.mark.parametrize("unit, rate, suffix_first", [(LINES, 100, 50), (CHARACTERS, 100, 50), (CHARACTERS, 40, 0)])
def test_middles_match_a_plain_version(spark, unit, rate, suffix_first):
    texts = TEXTS * 4  # each with several draws
    found = filled_in_middle(documents(spark, texts), unit=unit, rate=rate, suffix_first=suffix_first)
    rows = found.withColumn("back", restored(found.output, found.form)).orderBy("doc_id").collect()
    assert [tuple(row)[:6] for row in rows] == [_plain(i, text, unit, rate, suffix_first) for i, text in enumerate(texts)]
    assert [row.back for row in rows] == [text or "" for text in texts]


def test_bytes_and_characters_convert_both_ways():
    text = "aé日𝄞b\nß" * 50
    begins = np.array([len(text[:i].encode()) for i in range(len(text) + 1)])
    index = Multibyte(np.frombuffer(text.encode(), np.uint8))
    assert index.characters(begins).tolist() == list(range(len(text) + 1))
    assert index.bytes(np.arange(len(text) + 1)).tolist() == begins.tolist()


def test_odd_tables(spark):
    rows = [(None, "a\nb"), (None, "a\nb"), (1, None), (1, "x")]
    found = filled_in_middle(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert len(found) == 4 and found[0] == found[1]
    assert filled_in_middle(documents(spark, [])).count() == 0
