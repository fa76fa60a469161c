"""URL rules, page texts, source mixes, text scores and the corpus pipeline."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from deskhouse.llm import pseudo_likelihood, quality, source_mix
from deskhouse.llm.block_labeller import BATCH_BLOCKS, block_vectors, labelled_examples, main_text, padded, train_labeller
from deskhouse.llm.html_blocks import page_blocks
from deskhouse.llm.url_rules import judge_urls


def test_url_rules(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.net", "/en/x", "block"), ("a.b.example.net", "/", "allow"), ("example.com", "/de/", "block"), ("org", "", "block")]
    cases = {
        "http://example.net/en/1": "allow", "https://www.Example.NET/en/x?q#f": "block", "http://net/": "block", "http://network/": None, "http://x.net": None,
        "http://a.b.example.net/de": "allow", "http://c.a.b.example.net/en/": "allow", "http://b.example.net/fr": "block", "ftp://example.com/de/": "block", "http://myexample.com/de/": None,
        "http://org": "block", "no-scheme.net/": None, "": None, None: None, "http://?://net/": None, "a://b.org://c/": "block",
    }
    urls = spark.createDataFrame([(n, u, "old") for n, u in enumerate(cases)] * 2, "page_id int, url string, rule string")
    got = judge_urls(urls, spark.createDataFrame(rules, "host string, path string, verdict string"), shares=3).collect()
    assert len(got) == 2 * len(cases)

    for r in got:
        _, _, rule, verdict = max([(-1, False, None, None)] + [(len(h + p), v == "block", h + p, v) for h, p, v in rules if (r["host"] == h or r["host"].endswith("." + h)) and r["path"].startswith(p)])
        assert (r["rule"], r["verdict"]) == (rule, verdict or "allow"), r
    by_url = {r["url"]: r["verdict"] for r in got}
    assert by_url["http://example.net/en/1"] == "allow" and by_url["https://www.Example.NET/en/x?q#f"] == "block" and by_url["http://x.net"] == "allow"


def test_page_texts(spark):
    labeller = train_labeller()
    wrong = total = 0
    for vectors, labels in labelled_examples(200, seed=77):
        x, mask = padded([vectors])
        wrong, total = wrong + ((labeller.scores(x, mask)[:, 0] > 0) != (labels > 0)).sum(), total + len(labels)
    assert wrong <= 0.01 * total
    # a made-up page: unclosed elements, character references, a comment and white space
    page = (
        '<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy now</div>'
        "<article><h1>A &amp;  B</h1><p><b>One\n two<br>three<p>Four &lt;p&gt; <i>fi</i>ve<!-- no --></p></article><footer>&copy; me</footer></body></html>"
    )
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p>")], "page_id int, html string")
    got = {r["page_id"]: r["text"] for r in rows.select("page_id", main_text(F.col("html"), labeller).alias("text")).collect()}
    assert got == {1: "A & B\nOne two three\nFour <p> five", 2: "", 3: "", 4: ""}


def test_head_without_end_tag():
    # made-up pages whose head is ended by what follows it
    texts = lambda html: [text for text, _, _ in page_blocks(html)]
    head = "<html><head><meta charset=utf-8><title>t</title><noscript><img src=x></noscript><style>p{}</style>\n"
    assert texts(f"{head}<body><article><p>One</p></article></body></html>") == ["One"]
    assert texts(f"{head}<p>One<p>Two") == ["One", "Two"]
    assert texts(f"{head}<b>One</b> two") == ["One two"]
    assert texts(f"{head}One <i>two</i>") == ["One two"]
    assert texts(f"{head}</head><body>One") == ["One"]


def test_formulas_and_paths():
    # made-up page
    page = "<p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> be <b class=k>true</b><p class=k>Next"
    assert [text for text, _, _ in page_blocks(page)] == ["Let x=2 be true", "Next"]
    (_, plain, _), (_, named, _) = page_blocks(page)
    assert plain & named == plain and named.bit_count() == 2


def test_long_pages_are_read_as_a_whole():
    labeller = train_labeller(60, 1)
    pages = [page_blocks("<div class=menu><a>Go</a></div><article><p>Some words of text</article>" * n) for n in (6000, 3)]
    x, mask = padded([block_vectors(p) for p in pages])
    whole, stretches = labeller.scores(x, mask), labeller.page_scores(pages)
    assert len(whole) > BATCH_BLOCKS and np.abs(whole - stretches)[mask].max() < 1e-3


def test_mix_of_documents_without_ids(spark):
    rows = [(None, f"a b c {n}", "x") for n in range(200)] + [(7, "same text", "x")] * 300 + [(n, "w " * 50, "y") for n in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    taken = source_mix.mix_sizes(docs, source_mix.cycled_weights(docs, (1.0, 20.0)))[0].collect()
    assert len(taken) == len(rows)
    few = [r for r in taken if r["source_size"] == 1400]
    assert 0 < few[0]["target"] < 1400 and abs(sum(r["taken"] for r in few) - few[0]["target"]) <= 4


def test_source_mix(spark):
    rng = np.random.default_rng(8)
    rows = [(i, " ".join(["word"] * int(rng.integers(1, 60))), [None, "a", "b", "c", "d"][min(4, int(rng.exponential(1.3)))], 5) for i in range(4000)]
    rows += [(9000, None, "a", 5), (9001, "", "e", 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size int")
    weights = source_mix.cycled_weights(docs, (3.0, 1.0, 2.0))
    assert {r["source"]: r["weight"] for r in weights.collect()} == {"a": 3, "b": 1, "c": 2, "d": 3, "e": 1, None: 2}
    taken, cuts = source_mix.mix_sizes(docs, weights)
    taken = {r["doc_id"]: r for r in taken.collect()}
    assert len(taken) == len(rows)
    source = {r[0]: r[2] for r in rows}
    words, target = {}, {source[i]: r["target"] for i, r in taken.items()}
    for i, r in taken.items():
        words[source[i]] = words.get(source[i], 0) + r["taken"]
        assert r["taken"] in (0, r["size"], 2 * r["size"]) and r["target"] <= 2 * r["source_size"]
    assert all(abs(words[s] - target[s]) <= 60 for s in words)
    assert abs(sum(target.values()) - 1.5 * sum(r["size"] for r in taken.values())) < 1
    mixed = {r["doc_id"]: r["n"] for r in source_mix.take_mix(docs, cuts).groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert all(mixed.get(i, 0) * r["size"] == r["taken"] for i, r in taken.items() if r["size"])
    none = docs.where("false")
    assert source_mix.mix_sizes(none, weights.where("false"))[0].count() == 0


def test_pseudo_likelihood(spark):
    rng = np.random.default_rng(9)
    order = "the cat sat on a mat and it saw one dog".split()
    fluent = [" ".join(order * int(rng.integers(2, 9))) for _ in range(300)]
    shuffled = [" ".join(rng.permutation(t.split())) for t in fluent[:30]]
    rows = list(enumerate([*fluent, *shuffled, None, "", "  "]))
    got = {r["doc_id"]: r for r in pseudo_likelihood.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert len(got) == len(rows)
    assert min(got[i]["mean_log_likelihood"] for i in range(300)) > max(got[i]["mean_log_likelihood"] for i in range(300, 330))
    assert all((got[i]["n_tokens"], got[i]["log_likelihood"], got[i]["mean_log_likelihood"]) == (0, 0.0, None) for i in (330, 331, 332))
    assert pseudo_likelihood.score_texts(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_swapped_content_words_score_lower(spark):
    # made-up words of one shape: some always stand together, or any of them do
    rng = np.random.default_rng(12)
    words = ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 6)) for _ in range(1000)]
    phrases = [words[i : i + 5] for i in range(0, 1000, 5)]
    prose = [" ".join(w for k in rng.integers(0, 200, 12) for w in phrases[k]) for _ in range(400)]
    salad = [" ".join(rng.choice(words, 60)) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(prose + salad)), "doc_id bigint, text string")
    got = {r["doc_id"]: r["mean_log_likelihood"] for r in pseudo_likelihood.score_texts(docs).collect()}
    assert min(got[i] for i in range(400)) > max(got[i] for i in range(400, 440)) + 1


def test_corrected_probabilities_add_up():
    # one masked word between two others; every word of a small vocabulary in its place
    rng = np.random.default_rng(13)
    before, after = rng.integers(1, 9, (2, 6)).astype(float)
    base = rng.dirichlet(np.ones(6))
    nothing = np.empty(0, np.int64)
    total = 0.0
    for word in range(6):
        seen = np.array([before.sum(), 5.0, after.sum()])
        pairs = [np.array([before[word], after[word]]), np.empty(0)]
        total += pseudo_likelihood.corrected(np.array([0.1, base[word], 0.1]), seen, pairs, [np.array([1, 2]), nothing], 4.0)[1]
    assert abs(total - 1) < 1e-9


def test_counts_of_other_texts():
    keys, text = np.array([5, 5, 9, 5, 7, 9, 9], np.uint64), np.array([0, 0, 0, 1, 1, 2, 2])
    totals = np.array([4.0, 1.0, 3.0])  # key 5 occurs once more, in a text elsewhere
    assert pseudo_likelihood.counts_elsewhere(keys, text, totals).tolist() == [2, 2, 2, 3, 0, 1, 1]


def test_repeated_nonsense_scores_below_prose(spark):
    # made-up words; the prose shares its phrases, the last text only repeats itself
    rng = np.random.default_rng(8)
    phrases = [" ".join(f"w{k}" for k in rng.integers(0, 300, 6)) for _ in range(60)]
    rows = [(i, " ".join(phrases[k] for k in rng.integers(0, 60, 10))) for i in range(200)] + [(999, "zorblat wimfle " * 30)]
    scored = pseudo_likelihood.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert min(scored, key=lambda r: r["mean_log_likelihood"])["doc_id"] == 999


def test_quality_classifier(spark):
    # made-up documents: sentences, or the same with symbols or repeated words
    rng, rows, labels = np.random.default_rng(10), [], []
    for i in range(1200):
        words, good = [("lorem", "ipsum", "dolor", "sit", "amet")[k] for k in rng.integers(0, 5, 40)], i % 4 > 0
        text = " ".join(words) + "." if good else " ".join(w + "$$$" for w in words) if i % 8 else " ".join([words[0]] * 40)
        rows.append((i, text, "en", f"s{i % 7}", len(text), "x"))
        if i % 3 == 0:
            labels.append((i, int(good)))
    rows += [(5000, None, None, None, None, None), (5001, "", "en", "s1", 0, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, keep string")
    known = spark.createDataFrame(labels, "doc_id bigint, quality int")
    got = {r["doc_id"]: r["keep"] for r in quality.classify(docs, quality.train_quality_model(docs, known)).collect()}
    assert len(got) == len(rows)
    assert np.mean([got[i] == (i % 4 > 0) for i in range(1200) if i % 3]) > 0.98  # documents without a label
    assert quality.train_quality_model(docs.where("false"), known) is None
    assert quality.text_features(pa.array([None, ""], pa.string())).shape == (2, quality.TEXT_FEATURES)


def test_one_row_of_each_group_is_kept(spark):
    import corpus_pipeline

    # made-up texts; ids are repeated with equal and with other texts, or missing
    texts = {name: " ".join(f"{name}{i}" for i in range(60)) for name in "abcdef"}
    near = texts["e"] + " more"
    rows = [(5, texts["a"]), (5, texts["a"]), (1, texts["b"]), (2, texts["b"]), (2, texts["c"]), (None, texts["d"]), (None, texts["d"]), (None, texts["e"]), (None, near), (None, texts["f"]), (9, texts["f"]), (7, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("_row", F.lit("x"))
    kept = [tuple(r)[:2] for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    assert sum(r in kept for r in [(None, texts["e"]), (None, near)]) == 1
    others = [r for r in kept if r not in [(None, texts["e"]), (None, near)]]
    wanted = [(5, texts["a"]), (1, texts["b"]), (2, texts["c"]), (None, texts["d"]), (9, texts["f"]), (7, None), (8, "")]
    assert len(kept) == len(wanted) + 1 and sorted(others, key=str) == sorted(wanted, key=str)


def test_pipeline(spark, odd_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, odd_dir)
        assert kept.columns == docs.columns and kept.count() > 0
    encoded = corpus_pipeline.run(spark, odd_dir)
    assert encoded.count() == kept.count()
    assert encoded.where("size(ids) <> n_tokens").count() == 0
