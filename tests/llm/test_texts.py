"""Operators on whole texts against plain versions."""

import collections
import functools
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderlake.llm import suffix_tree, words
from orderlake.llm.decontamination import contaminated
from orderlake.llm.licenses import NAMES, PHRASES, rules, scanned
from orderlake.llm.similar_texts import linked_sets, similar_texts
from orderlake.llm.store import saved, saved_in_turns
from orderlake.llm.suffix_tree import BATCH_BYTES, CONTEXT_COUNT, DEPTH, in_order, scored
from tests.llm.made_up import PLAIN, SPACED, cut, documents, odd_texts, prose


@pytest.mark.parametrize("kind, pattern", [(words.SPACED, SPACED), (words.PLAIN, PLAIN)])
def test_word_hashes_tell_words_apart(kind, pattern):
    texts = odd_texts() + ["ab", "c", "AB c"]
    hashes, first = words.hashed_words(pa.array(texts), kind)
    expected = [cut(text, pattern) for text in texts]
    assert np.diff(first).tolist() == [len(w) for w in expected]
    pairs = {(w, h) for w, h in zip(sum(expected, []), hashes.tolist())}
    assert len(pairs) == len({w for w, _ in pairs}) == len({h for _, h in pairs})


def test_benchmark_passages(spark):
    items = [prose(50, 40), prose(51, 12), "only four words here", "Solo!", None, "", prose(50, 40)]
    texts = odd_texts() + [
        prose(2, 50) + " " + items[0] + " " + prose(3, 50),  # whole passage
        prose(4, 30) + " " + " ".join(items[0].split()[5:15]),  # just long enough
        prose(5, 30) + " " + " ".join(items[0].split()[5:14]),  # a word too short
        "Only FOUR, words; here. and solo",
        items[1].upper() + " " + items[1],
        "a solo " * 300,
    ]
    found = contaminated(documents(spark, texts + texts[-1:]), spark.createDataFrame([(i, t) for i, t in enumerate(items)], "item_id int, text string"))
    windows = collections.defaultdict(set)
    for item, text in enumerate(items):
        w = cut(text, PLAIN)
        for i in range(max(1, len(w) - 9)) if w else ():
            windows[tuple(w[i : i + 10])].add(str(item))
    for row in found.collect():
        w = cut((texts + texts[-1:])[row.doc_id], PLAIN)
        hit, of = set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                if own := windows.get(tuple(w[i : i + size])):
                    hit.update(range(i, i + size))
                    of |= own
        assert (row.n_words, row.n_hit, row.n_items, row["items"], row.contaminated) == (len(w), len(hit), len(of), sorted(of), bool(hit))
    assert found.count() == len(texts) + 1
    assert contaminated(documents(spark, []), spark.createDataFrame([], "item_id int, text string")).count() == 0


def _edited(text, share, seed):
    draw = random.Random(seed)
    return " ".join(f"edit{draw.random()}" if draw.random() < share else word for word in text.split())


def test_similar_texts_match_all_pairs(spark):
    base, common = [prose(i, 120) for i in range(4)], prose(99, 60)
    texts = odd_texts() + ["one two", "One  two", "one two three"]
    texts += [_edited(b, share, 7 * i + j) for i, b in enumerate(base) for j, share in enumerate([0, 0, 0.01, 0.02, 0.04, 0.06, 0.1])]
    texts += [common + " " + prose(200 + i, 200) for i in range(12)]  # share a passage, but aren't alike
    sets = []
    for text in texts:
        w = cut(text, SPACED)
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:  # spreads the smallest id along links
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in similar_texts(documents(spark, texts)).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert similar_texts(documents(spark, [])).count() == 0


def test_parts_of_a_large_block_meet(spark, monkeypatch):
    from orderlake.llm import similar_texts as module

    texts = [_edited(prose(1, 150), 0.01, i) for i in range(30)]
    whole = {tuple(row) for row in similar_texts(documents(spark, texts)).collect()}
    monkeypatch.setattr(module, "PART_SHINGLES", 1000)
    assert {tuple(row) for row in similar_texts(documents(spark, texts)).collect()} == whole


def test_linked_sets_at_the_border():
    a = np.arange(100, dtype=np.uint64)
    assert linked_sets([a, a[:75]]) and not linked_sets([a, a[:74]]) and linked_sets([a[:7], a[:8], a[50:]]) == [(1, 0)]


def _plain_tree(texts):
    """Counts of all word sequences, and the chance of a word after a context by the definition."""
    seen = collections.Counter(tuple(t[i : i + k]) for t in texts for k in range(1, DEPTH + 2) for i in range(len(t) - k + 1))
    after = collections.defaultdict(list)
    for gram, n in seen.items():
        if len(gram) > 1 and n > 1 and seen[gram[:-1]] >= CONTEXT_COUNT:
            after[gram[:-1]].append(gram[-1])
    total, distinct = sum(map(len, texts)), sum(len(gram) == 1 for gram in seen)

    @functools.cache
    def left(context):
        """What a state leaves to successors without an entry; None if the context is no state."""
        n, words = seen[context], after.get(context)
        if not words:
            return None
        share, before = [seen[*context, w] / n for w in words], [chance(context[1:], w) for w in words]
        rest, rest_before = max(1 - sum(share), 1e-12), max(1 - sum(before), 1e-12)
        gain = sum(s * math.log(s / b) for s, b in zip(share, before)) + rest * math.log(rest / rest_before)
        return 1 - sum(share) + 0.5 * len(words) / n if gain >= 0.02 and gain * n >= 20 else None

    @functools.cache
    def chance(context, word):
        if not context:
            return (seen[word,] + 0.5) / (total + 0.5 * (distinct + 1))
        shorter = chance(context[1:], word)
        if left(context) is None:
            return shorter
        entry = seen[*context, word]
        return left(context) * shorter + ((entry - 0.5) / seen[context] if entry > 1 else 0)

    return seen, after, left, chance


def test_suffix_tree_scores(spark, monkeypatch):
    # made-up language: "of" is nearly always followed by "the", which otherwise is rare, and what
    # follows "b c" depends on the word before; both openings are less than 1 in 10,000 words
    draw = np.random.default_rng(1)
    sentence = lambda: " ".join("of the" if draw.random() < 0.2 else f"n{draw.integers(60)}" for _ in range(60))
    texts = odd_texts() + [sentence() for _ in range(200)] + [prose(5, 300_000, 3000)] + ["a b c d", "x b c e"] * 30
    rows = scored(documents(spark, texts), "doc_id % 5 != 1").collect()
    tokens = [cut(text, SPACED) + ["\0"] for text in texts]
    seen, after, left, chance = _plain_tree([t for i, t in enumerate(tokens) if i % 5 != 1])
    counts = {gram[0]: n for gram, n in seen.items() if len(gram) == 1}
    total = sum(counts.values())
    for row in rows:
        own = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens, row.learnt) == (len(own), sum(w in counts for w in own), total, row.doc_id % 5 != 1)
        assert row.base_score == pytest.approx(sum(math.log10(chance((), w)) for w in own))
        assert row.score == pytest.approx(sum(math.log10(chance(tuple(own[max(0, i - DEPTH) : i]), w)) for i, w in enumerate(own)))
    unseen = [row for row in rows if not row.learnt and row.doc_id >= 8]
    assert sum(r.score for r in unseen) > 0.9 * sum(r.base_score for r in unseen)  # both are below 0
    states = [context for context in after if left(context) is not None]
    assert any(seen[context] < 1e-4 * total for context in states) and max(map(len, states)) == DEPTH
    for context in sorted(states)[::50]:
        rest = chance((), "never seen") * math.prod(left(context[i:]) or 1 for i in range(len(context)))
        assert sum(chance(context, w) for w in counts) + rest == pytest.approx(1)
    # the same when tasks hold no sequence
    monkeypatch.setattr("orderlake.llm.suffix_tree.HELD_SHARE", 2)
    joined = {row.doc_id: row for row in scored(documents(spark, texts), "doc_id % 5 != 1").collect()}
    assert all(joined[r.doc_id].n_known == r.n_known and joined[r.doc_id].score == pytest.approx(r.score) for r in rows)
    assert scored(documents(spark, texts[:3]), "false").count() == 3


def test_suffix_tree_keeps_only_what_it_needs(spark, monkeypatch):
    kept = []

    def counted(df, name):
        kept.append(saved(df, name))
        return kept[-1]

    monkeypatch.setattr("orderlake.llm.suffix_tree.saved", counted)
    # made-up words: every pair occurs twice, but after no word often enough to matter
    text = " ".join(f"n{i}" for i in range(1000))
    rows = scored(documents(spark, [text, text]), "true").collect()
    assert [(row.n_tokens, row.n_known) for row in rows] == [(1001, 1001)] * 2
    assert sum(table.count() for table in kept) == 1001


def test_suffix_tree_gets_long_texts_in_small_batches(spark, monkeypatch):
    sizes = []

    def measured(turns, name):
        # made-up texts of 16 KB each, 48 MB in one partition
        texts = spark.range(0, 3000, 1, 1).select(F.expr("repeat('made up ', 2000)").alias("text"))
        found = texts.mapInArrow(lambda batches: (pa.record_batch({"size": [batch.nbytes]}) for batch in batches), "size long")
        sizes.extend(row["size"] for row in found.collect())
        return saved_in_turns(turns, name)

    monkeypatch.setattr("orderlake.llm.suffix_tree.saved_in_turns", measured)
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    assert scored(documents(spark, ["a b", None]), "true").count() == 2
    assert sum(sizes) > 40e6 and max(sizes) < 2 * BATCH_BYTES
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before


def test_suffix_tree_goes_through_texts_few_times(spark, monkeypatch):
    passes = collections.Counter()

    def noted(name):
        plain = getattr(suffix_tree, name)

        def call(*args):
            passes[name] += 1
            return plain(*args)

        monkeypatch.setattr(suffix_tree, name, call)

    noted("_counted")
    noted("_scores")
    assert scored(documents(spark, ["a b", None]), "true").count() == 2
    assert passes["_counted"] <= DEPTH + 2 and passes["_scores"] <= 2


def test_hashes_in_order():
    draw = np.random.default_rng(3)
    far = draw.integers(0, 1 << 64, 5000, np.uint64)
    near = (far[:50].repeat(100) & ~np.uint64(15)) | draw.integers(0, 16, 5000, np.uint64)  # differ in their last bits only
    for values in (far, near, np.r_[far, near, far], far[:1], far[:0]):
        assert in_order(values).tolist() == np.argsort(values, kind="stable").tolist()


def test_license_scan(spark):
    texts = odd_texts() + [
        "Licensed under the Apache License, Version 2.0. Mit freundlichen MIT-License",
        "GNU General Public License gnu general public license",
        "SPDX-License-Identifier: MIT",
        "the gnu general public", "CC BY-NC 4.0", "mit der Lizenz",
    ]
    rows = {row.doc_id: row for row in scanned(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        w = cut(text, PLAIN)
        at = [(j, label) for phrase, label in PHRASES.items() for j in range(len(w)) if w[j : j + len(phrase.split())] == phrase.split()]
        starts = [j for j, _ in at]
        row = rows[i]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(w), len(at), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in at}))
    assert [rows[i].labels for i in range(8, 14)] == ["apache,apache-2.0,mit", "gpl", "mit", "", "cc-by,cc-by-nc-4.0", ""]
    assert len(rules()) > 200 and scanned(documents(spark, [])).count() == 0


def test_license_names_need_no_other_keyword(spark):
    expected = {
        "Released under BSD-3-Clause": "bsd-3-clause",
        "bsd 2 clause": "bsd-2-clause",
        "public-domain": "public-domain",
        "in the Public\n  Domain": "public-domain",
        "GPLv3": "gpl-3",
        "under the GNU GPLv2+ or LGPLv2.1": "gpl-2,lgpl-2.1",
        "AGPL3": "agpl-3",
        "gplv3x": "",
    }
    # every name alone, without the parts that may be missing
    for label, names in NAMES.items():
        for name in names:
            text = re.sub(r"\(\?:[^()]*\)\?| \?", "", name.replace("(?:ative)?", "ative")).replace("[cs]", "s")
            expected[text.replace(" ", "-")] = label
    rows = {row.doc_id: row.labels for row in scanned(documents(spark, list(expected))).collect()}
    for i, (text, label) in enumerate(expected.items()):
        assert set(label.split(",")) <= set(rows[i].split(",")), text
    assert [rows[i] for i in range(8)] == list(expected.values())[:8]
