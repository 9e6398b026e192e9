"""Operators on single texts against the public tokenizers, brute force and held-out labels."""

from __future__ import annotations

import os
import random
import re
import tracemalloc

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from strato.llm import benchmark_overlap, jobs, quality_ranking, surrogates, toxicity
from strato.llm.main_text import main_text
from strato.llm.prefix_bpe import SPLIT_PATTERN, PrefixEncoder
from strato.llm.token_counts import PieceCounter

ODD = ["", " ", "  a", "a  b ", "\n\n a", "a \n b", "▁a▁▁b", "日本語 テスト", "🙂🙂  🙂", "<s></s>", "a" * 3000, "x\t\ty\r\n", "é's 12th"]


@pytest.fixture(scope="module")
def texts():
    r = random.Random(2)
    return ODD + ["".join(r.choice(["a", "b ", " ", "\n", "é", "the ", "'s", "1", "!", "日", "\t"]) for _ in range(30)) for _ in range(500)]


def test_token_counts_equal_the_library(texts, tokenizers):
    import sentencepiece

    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    own, library = PieceCounter(jobs.tokenizer_file("piece_bpe_32k.model")), sentencepiece.SentencePieceProcessor(model_file=path)
    assert [own.count(t) for t in texts] == [len(library.encode(t)) for t in texts] and own.count(None) == 0


def test_prefix_encoding_equals_the_library_and_survives_edits(texts, tokenizers):
    own = PrefixEncoder(jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    ids = list(own.encode_all(texts))
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [library.encode_ordinary(t) for t in texts]
    assert [own.decode(i).decode() for i in ids] == texts and own.encode(None) == b""
    r, piece = random.Random(4), b"internationalisation" * 8
    table = own.extend(piece, [])
    for _ in range(100):
        a = r.randint(0, len(piece))
        new = "".join(r.choice("aethn") for _ in range(r.randint(0, 5))).encode()
        piece, table = own.edit(piece, table, a, min(len(piece), a + r.randint(0, 4)), new)
        assert table == own.extend(piece, [])


def test_benchmark_overlap(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    items = spark.createDataFrame([(7, item), (8, "Short-item!"), (9, None), (None, "x y"), (10, ""), (11, item)], "item_id long, text string")
    rows = [(1, f"so {item.upper()}, and"), (2, "one two three four five six seven eight nine"), (3, None), (4, ""), (5, "a short ITEM; short item"), (6, item[4:])]
    docs = spark.createDataFrame([(*x, 0) for x in rows], "doc_id long, text string, overlap int")
    for block in (1 << 20, 20):  # in one block, and in several
        found = {r.doc_id: r.overlap for r in benchmark_overlap.benchmark_overlap(docs, items, block_bytes=block).collect()}
        assert {i: (o.n_words, o.n_hit, o["items"]) for i, o in found.items()} == {
            1: (14, 12, ["11", "7"]), 2: (9, 0, []), 3: (0, 0, []), 4: (0, 0, []), 5: (5, 4, ["8"]), 6: (11, 11, ["11", "7"]),
        }
        assert tuple(found[6].matches[0]) == (0, 11, 1, "11")
    kept = benchmark_overlap.without_benchmark(docs, items)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 4]
    assert benchmark_overlap.without_benchmark(docs, items.limit(0)).count() == 6


def plain_matches(doc: list[str], item: list[str], window: int) -> list[tuple[int, int, int]]:
    """Every longest run of equal words, at least a window long, as (word, length, word of the item)."""
    out, least = [], min(window, len(item))
    for p in range(len(doc)):
        for a in range(len(item)):
            if doc[p] == item[a] and (p == 0 or a == 0 or doc[p - 1] != item[a - 1]):
                n = 0
                while p + n < len(doc) and a + n < len(item) and doc[p + n] == item[a + n]:
                    n += 1
                out += [(p, n, a)] * (n >= least)
    return out


@pytest.mark.parametrize("pairs", [1, 7, 1000])
def test_suffix_search_equals_comparing_all_words(monkeypatch, pairs):
    monkeypatch.setattr(benchmark_overlap, "PAIRS", pairs)
    r = random.Random(pairs)
    items = [(str(i), " ".join(r.choices("ab c d".split(), k=r.randint(0, 12)))) for i in range(12)]
    docs = [" ".join(r.choices("ab c d e".split(), weights=[4, 3, 3, 1], k=r.randint(0, 60))) for _ in range(40)]
    found = list(benchmark_overlap.SuffixSearch(items, 3).matches(iter(docs)))
    for doc, (n, matches) in zip(docs, found, strict=True):
        plain = [(*m, i) for i, t in items for m in plain_matches(doc.split(), t.split(), 3)]
        assert n == len(doc.split()) and sorted(matches) == sorted(plain)


def test_suffix_search_of_one_repeated_word_stays_small():
    search = benchmark_overlap.SuffixSearch([("1", "la " * 300)])
    tracemalloc.start()
    ((n, matches),) = search.matches(iter(["la " * 60_000]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n == 60_000 and max(m[1] for m in matches) == 300 and peak < 300e6


def test_main_text_keeps_the_article_only():
    # A page made up for the test, with tags left open.
    page = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body><header><h1>Site</h1></header>
    <nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice">We use cookies, many, many.</div><main><article><h1>Title &amp; more</h1>
    <p>First, a   long<br>line<b> with bold<p>Second &lt;one&gt;, with a <a href=x>link</a>.<![CDATA[x]]><ul><li>Point, one<li>Point two</ul>
    <form><button>Send</button></form></article><section id=comments><p>I, for one, agree, wholly.</section></main>
    <aside><p>Read, too, this</aside><footer>&copy; x</footer>"""
    assert main_text(page) == "Title & more\nFirst, a long line with bold\nSecond <one>, with a link.\nPoint, one\nPoint two"
    assert [main_text(x) for x in (None, "", "<p>", "<![if", "<script>")] == [""] * 5
    assert main_text("<div>" * 5000 + "deep") == "deep"


@pytest.mark.parametrize("name", ["content has-sidebar", "no-sidebar", "widget", "sidebar-left"])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_main_text_of_pages_whose_names_mention_surroundings(name, tag):
    text = "<p>The first part, long enough.</p><p>The second part, as long.</p>"
    page = f"""<div class="{name}"><{tag}>{text}<section class="related-work"><p>Others, too, wrote.</p></section></{tag}>
    <div class="related-posts"><p>Read this</p></div><div class="search-hits"><a href=x>One</a></div></div>"""
    assert main_text(page) == "The first part, long enough.\nThe second part, as long.\nOthers, too, wrote."


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_main_text_keeps_short_parts_beside_a_long_one(tag):
    long = "A long part, with commas, many, and more, and more, until it is by far the longest. " * 5
    page = f"""<body><ul><li><a href=/>Home</a></ul><{tag}><h1>Title</h1><div>{f"<p>{long}</p>" * 9}</div><div>Closing words.</div>
    <section><p>Short.</p></section><blockquote><p>Quoted.</p></blockquote>Bare <a href=x>words</a> at the end.</{tag}></body>"""
    lines = main_text(page).split("\n")
    assert lines == ["Title", *[long.strip()] * 9, "Closing words.", "Short.", "Quoted.", "Bare words at the end."]
    assert main_text(f"<article><header><h1>Title</h1></header><div><p>{long}</p><p>{long}</p></div></article>").startswith("Title\n")


@pytest.mark.parametrize("wrapper", ['form action="/"', 'div aria-hidden="true"', 'form class="page search-form"'])
@pytest.mark.parametrize("tag, block", [("article", "p"), ("div", "p"), ("div", "div")])
def test_main_text_inside_a_form_or_hidden_wrapper(wrapper, tag, block):
    text = f"<{block}>The first part, long enough.</{block}><{block}>The second part, as long.</{block}>"
    page = f"""<body><{wrapper}><input name=q><select><option>Ten</select><{tag}>{text}<button>Go</button></{tag}></{wrapper.split()[0]}>
    <form><p>Your name</p><input></form><div aria-hidden="true"><p>Loading</p></div></body>"""
    assert main_text(page) == "The first part, long enough.\nThe second part, as long."


@pytest.mark.parametrize("tag", ["article", "main"])
def test_main_text_beside_a_lone_article(tag):
    beside = "<div>Subscribe to our list today.</div><p>All rights, and so on, reserved.</p>Bare words"
    words = "The first part, long enough to be the longest by far. " * 5
    part = f"<{tag}><p>{words}</p></{tag}>"
    assert main_text(f"<body>{beside}{part}{beside}</body>") == words.strip()
    assert main_text(f"<body><h1>Title</h1>{part}{part}{beside}") == f"Title\n{words.strip()}\n{words.strip()}"
    assert main_text(f"<body><h1>Site</h1>{part.replace('<p>', '<h1>Title</h1><p>')}") == f"Title\n{words.strip()}"


def test_surrogates_keep_form_and_identity(spark):
    # Personal data made up for the test.
    a = 'Frau Anna Schmidt wrote a@b.org and Mr. Lee 4111111111111111, +1 (509) 555-6973, 10.0.0.7; token = "' + "0a" * 20 + '"'
    rows = [(1, a), (2, "Frau Schmidt, a@b.org, b@b.org, Госпожа Анна Иванова"), (3, None), (4, "clean 2025, 3.14 text"), (4, "clean 2025, 3.14 text"), (None, "a@b.org")]
    docs = spark.createDataFrame([(*x, "p") for x in rows], "doc_id long, text string, part string")
    out = surrogates.replace_personal_data(docs, "k")
    got = {r.doc_id: r.text for r in out.collect()}
    assert out.columns == docs.columns and out.count() == 6 and got[3] is None and got[4] == rows[3][1]
    form = r'Frau (\w+a) (\w+) wrote (\w+@\w+\.org) and Mr\. (\w+) (\d{16}), (\+1 \(\d{3}\) \d{3}-\d{4}), ((?:\d+\.){3}\d+); token = "([0-9a-f]{40})"'
    first = re.fullmatch(form, got[1]).groups()
    second = re.fullmatch(r"Frau (\w+), (\w+@\w+\.org), (\w+@\w+\.org), Госпожа ([а-яА-Я]+а) ([а-яА-Я]+)", got[2]).groups()
    assert not any(x in got[1] for x in ("Anna", "Schmidt", "a@b.org", "Lee", "4111", "6973", "10.0.0.7", "0a0a"))
    assert second[0] == first[1] and second[1] == first[2] == got[None] and second[2] != second[1]


def test_surrogates_of_other_forms_and_later_mentions(spark):
    # Personal data and secrets made up for the test.
    rows = [
        (1, "Call +44 20 7946 0958 or +49 30 1234567, or 0033 1 23 45 67 89."),
        (2, "api_key = 'sk-Ab12Cd34Ef56', password: hunter2hunter. The key: everything else; \"token\": \"Zx9.Yw8-Vu7\""),
        (3, "Mr John Smith came. Smith's dog and John left; Smithson and the smithy stayed. Frau Dr. Weber met Prof. O'Neil-Berg, and Weber left O'Neil-Berg."),
        (4, "Mr Will Stone said: Will you? I will not. Stone!"),
    ]
    got = {r.doc_id: r.text for r in surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    assert re.fullmatch(r"Call \+44 \d\d \d{4} \d{4} or \+49 \d\d \d{7}, or \d{4} \d \d\d \d\d \d\d \d\d\.", got[1])
    assert not any(x in got[1] for x in ("7946", "1234567", "23 45 67"))
    assert re.fullmatch(r"api_key = '\w\w-\w{12}', password: \w{13}\. The key: everything else; \"token\": \"\w{3}\.\w{3}-\w{3}\"", got[2])
    assert not any(x in got[2] for x in ("Ab12", "hunter", "Zx9"))
    form = r"Mr (\w+) (\w+) came\. \2's dog and \1 left; Smithson and the smithy stayed\. Frau Dr\. (\w+) met Prof\. (\w+), and \3 left \4\."
    assert re.fullmatch(form, got[3]) and not re.search(r"John|Smith\b|Weber|Neil|Berg", got[3])
    assert re.fullmatch(r"Mr \w+ (\w+) said: Will you\? I will not\. \1!", got[4]) and "Stone" not in got[4]


def test_surrogates_of_long_chains_one_person_and_identity_numbers(spark):
    # Personal data made up for the test.
    rows = [
        (1, "a@b" + ".c" * 20_000),
        (2, "Dr. " * 20_000 + "Weber"),
        (3, "Dr. Andrea Rossi, that is Signor Andrea Rossi, and Prof. Andrea Rossi"),
        (4, "Mr. Lee, SSN 123-45-6789, part 123-45-67890"),
    ]
    got = {r.doc_id: r.text for r in surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    assert len(got[1]) == len(rows[0][1]) and not got[1].startswith("a@b") and got[2].startswith("Dr. Dr. ") and "Weber" not in got[2]
    assert re.fullmatch(r"Dr\. (\w+) (\w+), that is Signor \1 \2, and Prof\. \1 \2", got[3]) and "Andrea" not in got[3]
    assert re.fullmatch(r"Mr\. \w+, SSN \d{3}-\d\d-\d{4}, part 123-45-67890", got[4]) and "6789," not in got[4]


def test_surrogates_are_found_where_a_form_is_used_up(spark):
    values = [f"n:-------{i}" for i in range(10)] + [f"{k}:{n}" for k in "fms" for n in ("Ana", "Bo", *(f"N{chr(97 + i)}" for i in range(26)))]
    drawn = surrogates.assign_surrogates(spark.createDataFrame([(v,) for v in values], "part string"), "k").collect()
    assert len(drawn) == len(values) == len({r.surrogate for r in drawn}) and not {r.surrogate for r in drawn} & {v[2:] for v in values}


def test_surrogates_never_collide(spark):
    values = [f"e:{x}@{y}.org" for x in "abcdefghijklmnopqrstuvwxyz" for y in "abcdefghijklmnopqrstuvwxyz"]
    drawn = surrogates.assign_surrogates(spark.createDataFrame([(v,) for v in values], "part string"), "k").collect()
    new = {r.surrogate for r in drawn}
    assert len(drawn) == len(new) == len(values) and not new & {v[2:] for v in values}


@pytest.mark.parametrize("job, label, least", [("quality_scores", "quality", 0.97), ("toxicity_scores", "toxic", 0.95)])
def test_classifiers_on_held_out_documents(spark, data_dir, job, label, least):
    folder = os.path.join(data_dir, "sf0.1")
    scores = getattr(jobs, job)(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label)
    right = scores.filter("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
    assert right >= least and scores.filter("score is null or score < 0 or score > 1").isEmpty()


def insulting_table(spark, rare: int = 0):
    """Documents and labels made up for the test: a tenth insult, ``rare`` of those with a word of their own."""
    r = random.Random(6)
    rows = []
    for i in range(2000):
        text = [f"w{int(r.paretovariate(0.7)) % 500}" for _ in range(r.randint(5, 60))]
        if i % 10 == 0:
            text += ["nitwit"] if i < rare * 10 else r.choices(["stupid", "loser", "clown"], k=3)
        rows.append((i, " ".join(r.sample(text, len(text))), int(i % 10 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return table.select("doc_id", "text"), table.select("doc_id", "toxic")


def test_texts_of_insults_only_are_toxic(spark):
    model = toxicity.train_toxicity(*insulting_table(spark))
    assert all(model.score(t) > 0.5 for t in ("loser", "stupid loser", "Clown! Stupid, stupid loser.", "w1 pathetic loser"))
    assert all(model.score(t) < 0.5 for t in ("", "w1", "w1 w2 w3", "unheard of"))


def test_insults_are_learnt_from_all_labelled_documents(spark):
    model = toxicity.train_toxicity(*insulting_table(spark, rare=40), per_class=30)
    assert model.score("nitwit") > 0.5 and model.score("w1 w2 nitwit") > 0.5 and model.score("w1 w2") < 0.5


def test_classifiers_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None), (None, "")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    quality, toxic = quality_ranking.train_quality(docs, labels), toxicity.train_toxicity(docs, labels)
    scored = docs.select(quality_ranking.quality_score(F.col("text"), quality).alias("q"), toxicity.toxicity_score(F.col("text"), toxic).alias("t")).collect()
    assert all(abs(r.q - quality_ranking.GOOD) < 1e-9 and r.t < 0.5 for r in scored)


def test_quality_is_learnt_from_all_pairs(spark):
    r = np.random.default_rng(2)
    k = len(quality_ranking.features(""))
    good = r.random(900) < 0.6
    x = r.normal(size=(900, k)) + good[:, None] * np.linspace(0, 0.6, k)
    rows = spark.createDataFrame([(v, int(g)) for v, g in zip(x.tolist(), good)], "x array<double>, label int")
    model = quality_ranking.fit_ranking(rows.repartition(3))
    z = (x - x.mean(0)) / x.std(0)
    d = (z[good][:, None] - z[~good]).reshape(-1, k)
    slope = -(d / (1 + np.exp(d @ model.weights))[:, None]).mean(0) + 1e-3 * model.weights
    assert np.abs(slope).max() < 1e-3
    assert (model.rank(x) < model.threshold).sum() == (~good).sum()
