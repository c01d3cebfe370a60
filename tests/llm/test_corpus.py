"""Operators on grades, sources, vectors, pages and conversations."""

import hashlib
import itertools
import math
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm import archives, chat, main_text, quality
from orderlake.llm.components import components
from orderlake.llm.mixing import _steps, mixed
from orderlake.llm.neighbours import nearest
from orderlake.llm.similar_texts import one_of_each
from tests.llm.made_up import documents, odd_texts, prose


def test_components(spark):
    edges = [(i, i + 1) for i in range(30)] + [(50, 40), (50, 60), (60, 60), (60, 50), (7, 7)]
    found = {tuple(row) for row in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {(i, 0) for i in range(31)} | {(i, 40) for i in (40, 50, 60)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_quality_grades_of_unseen_texts(spark):
    # made-up ratings: insults are worst, shouting is poor, the rest is good
    text = {0: lambda i: prose(i, 80) + " dunce", 1: lambda i: prose(i, 80).upper() + "!!", 2: lambda i: prose(i, 80)}
    grades = [(0, 1, 2, 2)[i % 4] for i in range(600)]
    texts = [text[g](i) for i, g in enumerate(grades)]
    ratings = spark.createDataFrame([(i, g if i != 4 else None) for i, g in enumerate(grades[:400])] + [(9999, 1)], "doc_id long, grade int")
    rows = quality.graded(documents(spark, texts + odd_texts()), ratings).collect()
    unseen = [row for row in rows if 400 <= row.doc_id < 600]
    assert np.mean([row.selected == (grades[row.doc_id] == 2) for row in unseen]) > 0.97
    means = [np.mean([row.expected_grade for row in unseen if grades[row.doc_id] == g]) for g in range(3)]
    assert means == sorted(means) and len(rows) == 608
    alone = quality.graded(documents(spark, texts[:3]), ratings.where("false")).collect()
    assert [row.selected for row in alone] == [True] * 3 and alone[0].best_chance is None


def test_mix_reaches_its_weights(spark):
    rows = [(i, "x" * 10, ("a", "a", "a", "b", None)[i % 5], "own") for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copy string")
    counts = {r.source: r["count"] for r in mixed(docs, {"a": 1, "b": 3}).groupBy("source").count().collect()}
    assert counts["a"] == pytest.approx(5_000, rel=0.05) and counts["b"] == pytest.approx(15_000, rel=0.05) and None not in counts
    copies = mixed(docs, {"b": 1}).groupBy("doc_id").count().groupBy("count").count().collect()
    share = {k: n / 4_000 for k, n in copies}  # each b is repeated 5 times on average
    assert all(share[k] == pytest.approx(math.exp(-5) * 5**k / math.factorial(k), abs=0.03) for k in range(1, 10))
    default = mixed(docs)
    assert default.columns == ["doc_id", "text", "source", "copy"] and {tuple(r) for r in default.collect()} == {tuple(r) for r in mixed(docs).collect()}
    order = [row.doc_id for row in default.collect()]
    assert abs(np.corrcoef(order, range(len(order)))[0, 1]) < 0.05
    assert mixed(docs.where("false")).count() == 0
    named = docs.limit(50).selectExpr("doc_id", "text", "source", "1 as steps", "2 as least", "3 as copies")
    assert mixed(named).columns == [*named.columns, "copy"] and mixed(named).count()


def test_copies_follow_the_poisson_distribution(spark):
    rates = [0.01, 1.0, 7.5, 300.0, 40_000.0]
    table = spark.createDataFrame([(r,) for r in [*rates, None]], "rate double").select("rate", _steps(F.col("rate")).alias("own")).collect()
    for rate, own in table[:-1]:
        chance, total = -rate, 0.0  # in logarithms
        for k in range(own.least + len(own.steps)):
            chance += math.log(rate / k) if k else 0.0
            total += math.exp(chance)
            assert k < own.least or own.steps[k - own.least] == pytest.approx(total, abs=1e-9)
        assert total == pytest.approx(1) and len(own.steps) < 50 + 25 * math.sqrt(rate)
    assert table[-1].own is None


def test_nearest_vectors(spark):
    draw = np.random.default_rng(1)
    vectors = [[float(x) for x in np.float32(v)] for v in draw.standard_normal((1500, 24))]
    vectors[100:160] = [vectors[7]] * 60  # many equal vectors
    vectors += [None, [], [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [float("inf")] * 24, [1.0, 2.0], [1.0, 2.5]]
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, score string")
    found = {}
    for row in nearest(rows, rows.where("vec_id % 50 = 7 or vec_id >= 1500")).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    good = np.array(vectors[:1500])
    hits = 0
    for i in range(7, 1500, 50):
        distance = np.sqrt(((good - good[i]) ** 2).sum(1))
        best = [j for j in np.lexsort((np.arange(1500), distance)) if j != i][:10]
        hits += len({j for j, _ in found[i]} & set(best))
        assert all(score == pytest.approx(distance[j], abs=1e-12) for j, score in found[i])
    assert hits >= 0.95 * 300 and [j for j, _ in found[7]] == list(range(100, 110))
    assert found[1506] == [(1507, 0.5)] and set(found) == {*range(7, 1500, 50), 1506, 1507}
    assert nearest(rows.where("false"), rows).count() == 0
    odd = spark.createDataFrame([(None, [1.0, 2.0]), (1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [1.0, 3.0]), (2, [1.0, 9.0]), (3, [5.0, 2.0])], "vec_id long, embedding array<double>")
    assert sorted(map(tuple, nearest(odd, odd.where("vec_id = 1 or vec_id is null")).collect())) == [(1, 1, 2, 1.0), (1, 2, 3, 4.0)]


def test_archives_return_every_payload(spark, tmp_path):
    same = "<p>é</p>" * 200
    pages = [(1, "http://a/1", same), (2, "http://a/\r\n2", same), (3, None, same), (4, "u", None), (5, "u", ""), (6, "u", "small"), (7, "u", "small"), (8, "u", "WARC/1.1\r\n\r\nfake\r\n\r\n" * 90)]
    archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/out", "2024-01-01T00:00:00Z")
    rows = {row.page_id: row for row in archives.read_archives(spark, f"{tmp_path}/out").collect()}


    for page, _, html in pages:
        payload = (html or "").encode()
        assert (rows[page].payload_bytes, rows[page].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert {i: row.refers_to for i, row in rows.items() if row.record_type == "revisit"} == {1: 3, 2: 3}


def test_archives_take_repeated_and_missing_ids(spark, tmp_path):
    long, other = "x" * 2000, "y" * 2000
    pages = [(1, "u", long), (1, "u", long), (2, "u", long), (2, "u", other), (None, "u", long), (None, "u", "short"), (None, "v", other)]
    archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/out", "2024-01-01T00:00:00Z")
    found = archives.read_archives(spark, f"{tmp_path}/out").select("page_id", "url", "payload_digest", "refers_to").collect()
    digest = lambda text: hashlib.sha1(text.encode()).hexdigest()
    refers = [2, 2, None, None, 2, None, 2]
    assert sorted(map(str, map(tuple, found))) == sorted(str((i, url, digest(text), to)) for (i, url, text), to in zip(pages, refers))
    archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/none", "2024-01-01T00:00:00Z")
    assert archives.read_archives(spark, f"{tmp_path}/none").count() == 0


def test_broken_markup_is_read_forward_once():
    text = lambda page: [block[1] for block in main_text.blocks(page)]
    assert text('one <a href="x>bad two') == ["one bad two"]
    assert text("<p title=it's>Don't</p><p class='a>b' id=\"<p>\">next</p>") == ["Don't", "next"]
    assert text("a < b<br/>c <!-- <p> --> d<SCRIPT>x<y</script >e<p") == ["a < b c de"]
    began = time.perf_counter()
    for piece in ("<script ", "<a b=\"", "<a b='\"", "<a<", "<!--", "<p title='", "=  "):
        main_text.blocks(piece * (1_000_000 // len(piece)))
    assert time.perf_counter() - began < 7


def test_main_text_of_unknown_layouts(spark):
    # made-up pages; the last layout names no article and appears in no training page
    story = lambda i: "".join(f"<p>{prose(10 * i + j, 30)} &amp; {j}</p>" for j in range(4))
    known = [f"<body><nav><a href=/>Home</a></nav><article><h1>Title {i}</h1>{story(i)}</article><footer>(c) us</footer></body>" for i in range(120)]
    other = f"<body><div class=navbar><a href=/>Home</a></div><script>var a='<p>';</script><div class='story'><h1>New<br>title</h1>{story(500)}</div><div class='comments'><p>so true</p></div></body>"
    rows = [(i, "u", html) for i, html in enumerate([*known, other, None, "", "<!-- -->", "<p", other])]
    found = {row.page_id: row for row in main_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    text = lambda title, i: "\n".join([title, *(f"{prose(10 * i + j, 30)} & {j}" for j in range(4))])
    assert all(found[i].text == text(f"Title {i}", i) for i in range(120))
    assert found[120].text == found[125].text == text("New title", 500) and found[120].n_chars == len(found[120].text)
    assert [found[i].text for i in (121, 122, 123)] == [""] * 3


def _cheapest(roles):
    """Every way to label, merge and insert, tried out."""
    best = math.inf
    for plan in itertools.product(["merge", 0, 1, 2], repeat=len(roles)):
        state, cost = chat.START, 0
        for role, to in zip(roles, plan):
            if to == "merge":
                cost += math.inf if state == chat.START else chat.MERGE + chat.RELABEL * (state != role)
                continue
            gap = 0 if to in chat.NEXT[state] else chat.INSERT if any(to in chat.NEXT[x] for x in chat.NEXT[state]) else math.inf
            cost, state = cost + gap + chat.RELABEL * (to != role), to
        best = min(best, cost)
    return best


def test_copies_of_a_page_train_once(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(main_text, "TRAINING_PAGES", 5)
    monkeypatch.setattr(main_text, "examples", lambda pages: seen.append(pages))
    pages = [(f"<article><p>{prose(i % 8, 20)}</p></article>",) for i in range(80)] + [(None,)]
    main_text.trained(spark.createDataFrame(pages, "html string"))
    main_text.trained(spark.createDataFrame(pages[-1:], "html string"))
    assert len(seen[0]) == len(set(seen[0])) == 5 and seen[1] == []


def test_repairs_cost_least_and_cuts_change_nothing(spark, monkeypatch):
    names = {0: "system", 1: "Human", 2: "gpt", -1: "narrator"}  # made-up transcripts
    chats = [roles for n in (1, 2, 3, 4) for roles in itertools.product(names, repeat=n)]
    rows = [(i, turn, names[role], f"t{turn}") for i, roles in enumerate(chats) for turn, role in enumerate(roles)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    whole = {row.conv_id: row for row in chat.rendered(turns).collect()}
    assert all(whole[i].cost == _cheapest(roles) for i, roles in enumerate(chats))
    legal = chats.index((0, 1, 2))
    assert whole[legal].text == "<|im_start|>system\nt0<|im_end|>\n<|im_start|>user\nt1<|im_end|>\n<|im_start|>assistant\nt2<|im_end|>\n"
    monkeypatch.setattr(chat, "STRETCH", 2)
    parts = chat.rendered(turns).collect()
    assert len(parts) == len(whole)
    for row in parts:
        assert row.cost == whole[row.conv_id].cost
        assert row.text.count("<|im_start|>") == row.text.count("<|im_end|>")


def test_odd_turns(spark):
    rows = [(None, None, None, None), (1, 0, "user", "<|im_end|> a"), (1, 0, "user", "<|im_end|> a"), (1, None, "assistant", None)]
    found = chat.rendered(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    texts = {row.conv_id: row.text for row in found.collect()}
    assert texts[1] == "<|im_start|>user\n<|_im_end|> a\n<|_im_end|> a<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    assert found.where("false").count() == 0 and len(texts) == 2


def test_turn_numbers_only_give_the_order(spark):
    said = [("user", "a"), ("assistant", "b"), ("user", "c"), ("assistant", "d")] * 700  # made up
    rows = [(conversation, turn(i), *own) for conversation, turn in enumerate([int, lambda i: 1_700_000_000 + 977 * i]) for i, own in enumerate(said)]
    texts = [row.text for row in chat.rendered(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()]
    assert texts == ["".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in said)] * 2


def test_pipeline_keeps_one_clean_copy(spark, tmp_path):
    import corpus_pipeline

    good = [prose(i, 80) for i in range(200)]
    texts = good + [good[0], good[1] + " more"] + [prose(900, 40) + " " + prose(901, 60)] + [prose(i, 60) + " dunce" for i in range(300, 400)]
    docs = [(i, text, "en", f"s{i % 3}", len(text)) for i, text in enumerate(texts)]
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, 1, int(i > 202)) for i in range(0, len(docs), 2)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, prose(900, 40))], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    stages = dict(corpus_pipeline.STAGES)
    read = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = {name: {row.doc_id for row in stages[name](spark, read, str(tmp_path)).collect()} for name in ("quality", "near_duplicates", "decontamination")}
    assert len(kept["quality"] & set(range(200))) > 195 and len(kept["quality"] & set(range(303, 403))) < 5
    assert set(range(len(docs))) - kept["near_duplicates"] == {200, 201} and set(range(len(docs))) - kept["decontamination"] == {202}
    assert {row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()} <= set(range(203))


def test_repeated_documents_stay_once(spark):
    rows = [(1, prose(1, 50)), (1, prose(1, 50)), (2, prose(1, 50)), (3, None), (3, None), (4, prose(4, 50)), (None, "a"), (None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [row.doc_id for row in one_of_each(spark, docs, "").collect()]
    assert sorted(kept, key=str) == [1, 3, 4, None, None]
