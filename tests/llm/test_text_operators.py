"""The text operators against brute force, on small made-up texts."""

import base64
import html
import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from quantrail.llm import (
    benchmark_leaks,
    byte_bpe,
    key_filter,
    main_text,
    near_duplicates,
    personal_data,
    quality_rules,
    quality_score,
    repeated_spans,
    token_count,
    url_rules,
)
from quantrail.llm.components import connected_components
from quantrail.session import materialize

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [None, "", " ", "\n\n", "a", "a" * 5000, "== " * 300, "aaaa\n\n  bb", "日本語 🎉🎉 é", "it's 12 O'Clock's", " x　 y"]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def prose(rng, n):
    return " ".join(rng.choice("alpha beta gamma delta epsilon zeta eta theta".split()) + str(rng.randrange(40)) for _ in range(n))


def texts(spark, rows, columns="doc_id long, text string"):
    return spark.createDataFrame(rows, columns)


def test_encoding_equals_the_reference_tokenizer_and_decodes(spark, ranks):
    vocabulary = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    reference = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens={})
    rng = random.Random(1)
    rows = ODD + ["".join(rng.choices("ab é1\n 中!'s", k=80)) for _ in range(50)]
    df = texts(spark, list(enumerate(rows))).withColumn("ids", byte_bpe.encode("text", ranks))
    for r in df.withColumn("back", byte_bpe.decode("ids", ranks)).collect():
        assert r.ids == reference.encode_ordinary(r.text or "")
        assert bytes(r.back) == (r.text or "").encode()


def test_token_counts_equal_greedy_matching(spark, ranks):
    pieces = {base64.b64decode(line.split()[0]) for line in ranks.splitlines()}

    def greedy(word):
        n = 0
        while word:
            word = word[next(k for k in range(min(len(word), 200), 0, -1) if word[:k] in pieces) :]
            n += 1
        return n

    df = texts(spark, list(enumerate(ODD)))
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(byte_bpe.SPLIT_PATTERN), F.lit(0))
    for r in df.select(token_count.count_tokens("text", ranks).alias("n"), words.alias("words")).collect():
        assert r.n == sum(greedy(w.encode()) for w in r.words)


def test_main_text_of_pages(spark):
    story = "This is a long enough sentence for the body of an article, with &amp; and &lt;b&gt;."
    pages = [
        (None, ""),
        ("", ""),
        ("<p>Short.</p>", "Short."),
        (f"<nav><a href=x>Home</a></nav><article><h1>Title</h1><p>{story}<p>Ok.\n Yes<br>no</article><footer>(c)</footer>",
         "Title\nThis is a long enough sentence for the body of an article, with & and <b>.\nOk. Yes no"),
        (f"<body><div class='top menu'>Menu</div><div>{story}</div><div class=ad>Buy</div><div>More.</div><div id=comments><p>Me too</p></div>",
         "This is a long enough sentence for the body of an article, with & and <b>.\nMore."),
        ("<article><p>Cut off in a ta<p cla", "Cut off in a ta"),
        ("<article><h1><a href=x>Linked title</a></h1><p>Text.<ul><li><a href=y>Linked item</a></ul></article>", "Linked title\nText.\nLinked item"),
        (f"<body><a name='top'><p>{story}</p>", html.unescape(story)),
        (f"<body><div><a href=x>Home</div><p>{story}</p>", html.unescape(story)),
        (f"<body><a href=x><div>Menu</div><div>Item</div></a><p>{story}</p>", html.unescape(story)),
        (f"<body><form action=x><div><p>{story}<p>More.</div><select><option>No</select></form>", html.unescape(story) + "\nMore."),
        (f"<article><p>Teaser.</article><div><p>{story}<p>{story}<p>{story}</div>", "\n".join(["Teaser."] + 3 * [html.unescape(story)])),
        ("<article><p>One.</p><section class=related-work><p>Two.</p></section></article>", "One.\nTwo."),
        (f"<body><h1><a href=x>Linked title</a></h1><p>{story}</p>", "Linked title\n" + html.unescape(story)),
        ("<script>var x = '<p>no</p>'</script><style>p{}</style><!-- <p>no</p> -->", ""),
    ]
    df = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(pages)], "i int, html string")
    got = df.select("i", main_text.extract("html").alias("t")).orderBy("i").collect()
    assert [r.t for r in got] == [want for _, want in pages]


def test_personal_data_spans(spark):
    # Addresses and numbers made up for the test.
    rows = [None, "", "mail a@b.c_d@e.f now", "1.2.3.4.5.6.7.8 and 999.1.1.1", "4111 1111 1111 1111 or 4111-1111-1111-1112",
            "+1 (017) 555-7713", "é🎉 joe@x.org", "1.1.1.1", "7" * 20000, "a" * 50000 + "@x"]
    want = ["", "", "email:5:10,email:10:16", "ip:0:7,ip:8:15", "card:0:19", "phone:0:17", "email:3:12", "ip:0:7", "", ""]
    df = texts(spark, list(enumerate(rows))).withColumn("c", personal_data.candidates("text"))
    strict = personal_data.strict_spans("c")
    got = df.select("doc_id", "text", personal_data.as_text(strict).alias("s"), personal_data.redact("text", strict).alias("r")).orderBy("doc_id").collect()
    assert [r.s for r in got] == want
    assert got[0].r is None and got[6].r == "é🎉 [EMAIL]" and got[4].r == "[CARD] or 4111-1111-1111-1112"
    assert personal_data.accepted_shapes(df.limit(0), "c") == []


def test_looser_emails_and_phones(spark):
    # Addresses made up for the test.
    rows = ["ask joe [at] host.com now", "ask joe(at)host.com now", "joe at host dot com", "the dot is where we meet at 10.30"]
    rows += ["please look at the dot on the wall", "order 1234 567 8901 shipped", "joe at host.com", "read more at host.com"]
    rows += [f"mail name{i}@host.org or 1.1.1.{i} not 999.1.1.{i}" for i in range(40)]
    df = texts(spark, list(enumerate(rows))).withColumn("c", personal_data.candidates("text")).cache()
    spans = personal_data.all_spans("c", personal_data.accepted_shapes(df, "c"))
    got = df.where("doc_id < 8").select("doc_id", personal_data.redact("text", spans).alias("r")).orderBy("doc_id").collect()
    assert [r.r for r in got] == ["ask [EMAIL] now", "ask [EMAIL] now", "[EMAIL]", *rows[3:6], "[EMAIL]", rows[7]]


def test_quality_measures_and_certified_cutoffs(spark):
    rng = random.Random(2)
    rows = ODD + [prose(rng, 60), "one two three one two three", "a b\na b\n\n \na b # $", "x y z " * 40]
    df = texts(spark, list(enumerate(rows))).select("text", quality_rules.measure("text").alias("m"))
    for r in df.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [x for x in (r.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", r.text or "")), len(lines) - len(set(lines)), len(again))
        assert (r.m.n_words, r.m.word_chars, r.m.n_symbols, r.m.n_dup_lines, r.m.n_repeat_words) == want
    # 1,200 good documents and 200 full of symbols; a second language has too few labels.
    docs = [(i, prose(rng, 55) + (" ###" * 90 if i >= 1200 else ""), "en" if i < 1390 else None) for i in range(1400)]
    measured = spark.createDataFrame(docs, "doc_id long, text string, lang string").withColumn("measures", quality_rules.measure("text"))
    labels = spark.createDataFrame([(i, int(i < 1200)) for i in range(1400)], "doc_id long, quality int")
    cutoffs = quality_rules.choose_cutoffs(measured, labels).cache()
    assert {r.stratum for r in cutoffs.collect()} <= {"en"}
    kept = {r.doc_id for r in quality_rules.judge(measured, cutoffs).where("kept").collect()}
    assert kept >= set(range(1200))


def test_binomial_tail(spark):
    from math import comb

    for k, n, p in ((0, 100, 0.05), (3, 200, 0.05), (20, 1000, 0.04)):
        got = spark.range(1).select(quality_rules.at_most_probability(F.lit(k), F.lit(n), F.lit(p))).first()[0]
        assert got == pytest.approx(sum(comb(n, j) * p**j * (1 - p) ** (n - j) for j in range(k + 1)), rel=1e-6)


def test_quality_score_on_held_out_texts(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, 80) if i % 2 else " ".join(w.upper() + "!!" for w in prose(rng, 80).split()), i % 2) for i in range(600)]
    docs = spark.createDataFrame(rows + [(9999, None, None)], "doc_id long, text string, quality int")
    model = quality_score.fit(docs, docs.where("doc_id < 400"))
    scored = docs.where("doc_id >= 400").select("quality", model.score("text").alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in scored)
    assert sum((r.s >= 0.5) == (r.quality == 1) for r in scored if r.quality is not None) >= 195
    assert quality_score.fit(docs, docs.limit(0)).score("text") is not None


def test_url_rules_spread_to_aliases(spark):
    rules = [url_rules.Rule("block", "bad.org", "/"), url_rules.Rule("allow", "bad.org", "/ok/"), url_rules.Rule("block", "net", "/")]
    rows = [
        (1, "http://a.org/x", '<link rel="canonical" href="https://www.bad.org/y?utm_source=q">'),
        (2, "http://WWW.bad.org/y#top", None),
        (3, "https://a.org/x?gclid=1", ""),
        (4, "http://b.org/", '<meta http-equiv="refresh" content="0; url=//bad.org/ok/1">'),
        (5, None, None), (6, "no address", None), (7, "http://x.NET", None), (8, "http://c.org/z", None),
        (9, "http://d.org/", '<meta http-equiv="refresh" content="0; url=http://bad.org/no/such/row">'),
        (10, "http://e.org/", '<link rel=canonical href="http://d.org/">'), (8, "http://c.org/z", None),
    ]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    judged = url_rules.judge(df, rules)
    assert {r.page_id for r in judged.where("verdict = 'block'").collect()} == {1, 2, 3, 9, 10}
    assert judged.count() == 11
    clashing = df.withColumnRenamed("page_id", "node").withColumn("host", F.lit("x"))
    assert url_rules.judge(clashing, rules, keep=("node", "host")).columns == ["node", "host", "path", "rule", "verdict"]
    assert url_rules.judge(clashing, rules, keep=("node", "host")).where("verdict = 'block' AND host != 'x'").count() == 5
    assert url_rules.judge(df.limit(0), rules).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert {(r.node, r.component) for r in found} == {(i, 0) for i in range(41)} | {(100 + i, 100) for i in range(30)}


def test_near_duplicates(spark):
    rng = random.Random(4)
    base = [prose(rng, 200) for _ in range(12)]
    rows, group = [], {}
    for g, text in enumerate(base):
        for copy in range(6):
            words = text.split()
            if copy > 1:
                words[rng.randrange(200)] = "changed"
            group[len(rows)] = g * 6
            rows.append((len(rows), " ".join(words)))
    rows += [(900, None), (901, ""), (902, "two words"), (903, "two words"), (904, "two other")]
    group |= {900: 900, 901: 901, 902: 902, 903: 902, 904: 904}
    docs = texts(spark, rows).withColumn("group", F.lit("a clashing name"))
    assert {r.doc_id: r.group for r in near_duplicates.group_duplicates(docs).collect()} == group
    assert near_duplicates.group_duplicates(docs.limit(0)).count() == 0


def test_texts_stay_in_place_when_few_of_them_are_compared(spark, monkeypatch, capsys):
    rng = random.Random(15)
    rows = [(i, prose(rng, 60)) for i in range(40)]
    rows += [(40 + i, rows[i][1] + " more") for i in range(5)]
    plans = {}

    def written(df, name):
        df.explain()
        plans[name] = capsys.readouterr().out
        return materialize(df, name)

    monkeypatch.setattr(near_duplicates, "materialize", written)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        groups = near_duplicates.group_duplicates(texts(spark, rows))
        assert {r.doc_id: r.group for r in groups.collect()} == {i: i % 40 for i in range(45)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" not in plans["texts"]


def test_rows_are_kept_or_dropped_by_key(spark):
    rows = spark.createDataFrame([(i % 500 if i % 7 else None, str(i)) for i in range(1000)], "id long, word string")
    keys = spark.createDataFrame([(i,) for i in [*range(0, 500, 3), 0, None]], "id long")
    every = {(r.id, r.word) for r in rows.collect()}
    named = {(i, w) for i, w in every if i is not None and i % 3 == 0}
    assert named <= {(r.id, r.word) for r in key_filter.possible(rows, "id", keys).collect()} <= every
    left = key_filter.without_keys(rows, "id", keys)
    assert left.columns == rows.columns
    assert sorted(r.word for r in left.collect()) == sorted(w for _, w in every - named)
    assert key_filter.without_keys(rows, "id", keys.limit(0)).count() == 1000


def test_copies_edited_apart_from_one_original_are_one_group(spark):
    rng = random.Random(14)
    original = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    rows = [(1000, " ".join(original))]
    for i in range(1000):
        words = list(original)
        # Six edits leave a copy 0.86 similar to the original, but 0.75 to other copies.
        for at in rng.sample(range(5, 395), 6):
            words[at] = f"x{rng.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    groups = near_duplicates.group_duplicates(texts(spark, rows))
    assert groups.where("group = 0").count() == 1001


def test_groups_of_unevenly_edited_copies_equal_brute_force(spark):
    rng = random.Random(21)
    rows = []
    for family in range(4):
        original = [f"w{family}x{rng.randrange(10**6)}" for _ in range(60)] + ["over and over again"] * 3
        for _ in range(60):
            words = list(original)
            for at in rng.sample(range(60), rng.randrange(6)):
                words[at] = rng.choice(["one", "two", "three"]) + str(rng.randrange(30))
            rows.append((len(rows), " ".join(words[rng.randrange(12) :] + ["more"] * rng.randrange(3))))

    def bag(text):
        words = text.split()
        return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))

    def similarity(x, y):
        every = [*(x | y)]
        a, b = (np.array([c[s] for s in every], float) for c in (x, y))
        both = np.flatnonzero((a > 0) & (b > 0))
        return sum(1 / np.maximum(a / a[i], b / b[i]).sum() for i in both)

    group, bags = list(range(len(rows))), [bag(text) for _, text in rows]
    for i, j in combinations(range(len(rows)), 2):
        if i // 60 == j // 60 and group[i] != group[j] and similarity(bags[i], bags[j]) > 0.8 - 1e-9:
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    assert 4 < len(set(group)) < 200
    found = {r.doc_id: r.group for r in near_duplicates.group_duplicates(texts(spark, rows)).collect()}
    assert found == dict(enumerate(group))


def test_benchmark_items_in_documents(spark):
    rng = random.Random(5)
    items = [(i, prose(rng, 20 + 30 * (i % 5))) for i in range(40)] + [(77, None), (78, "")]
    rows = [(i, prose(rng, 300) + " " + (items[i][1].upper() + ". " if i < 20 else "") + prose(rng, 100)) for i in range(40)] + [(99, None), (98, "")]
    found = benchmark_leaks.find_leaks(texts(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, x.item_id) for r in found.collect() for x in r.leaks} == {(i, i) for i in range(20)}
    empty = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_leaks.find_leaks(texts(spark, rows), empty).where("size(leaks) > 0").count() == 0


def test_repeated_spans_go_from_later_documents(spark):
    rng = random.Random(6)
    shared = [prose(rng, n).split() for n in (49, 50, 51, 120)]
    rows = [(i, " ".join(prose(rng, rng.randrange(80)).split() + shared[i % 4] + prose(rng, 30).split())) for i in range(40)]
    rows += [(50, "same " * 70), (51, "same " * 70), (52, None), (53, ""), (None, "same " * 70)]
    got = repeated_spans.remove_repeats(texts(spark, rows)).collect()
    first = {}
    for i, text in rows:
        words = (text or "").split()
        for p in range(len(words) - 49 if i is not None else 0):
            first.setdefault(tuple(words[p : p + 50]), i)
    assert len(got) == len(rows)
    for r in got:
        words, gone = (r.text or "").split(), set()
        for p in range(len(words) - 49 if r.doc_id is not None else 0):
            if first[tuple(words[p : p + 50])] < r.doc_id:
                gone.update(range(p, p + 50))
        want = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (r.deduplicated.n_words, r.deduplicated.n_removed, r.deduplicated.kept) == (len(words), len(gone), want)
