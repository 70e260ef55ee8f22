"""Operators on single texts: pages, personal data, toxicity, fingerprints."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from pyspark.sql import functions as F

from thermoflow.llm import fingerprints, html_text, private_data, toxicity


def test_main_text_leaves_out_what_surrounds_it():
    page = """<head><title>T</title></head><body><header><a href="/">Home</a></header>
      <div class="cookie-notice">We use cookies</div>
      <div id="content"><h1>A &amp; B</h1><p>One   <b>two</b><br>three.<p>Short.</p>
      <div class="comments"><article><p>A very nice comment, long enough to look like text.</p></article></div></div>
      <form>Search</form><script>var p = "<p>no</p>";</script><footer>&copy; 2020"""
    assert html_text.main_text(page) == "A & B\nOne two three.\nShort."
    assert html_text.main_text("") == html_text.main_text("<nav>Menu</nav>") == ""


def test_skipped_elements_end_where_they_close():
    kept = "This text of the page is long enough to be kept as content."
    for before in ('<svg class="a>b"/>', "<svg />", "<svg><path/></svg>", "<button-group>", "<select-menu></select-menu>", "<form-field>", "<button>No</button>"):
        assert html_text.main_text(f"<article>{before}<p>{kept}</p></article>") == kept


def test_a_name_alone_does_not_lose_the_article():
    text = [f"Paragraph {i} of the article says something of some length, as the text of an article does." for i in range(8)]
    body, around = "".join(f"<p>{t}</p>" for t in text), '<div class="sidebar"><p>Read what others like.</p></div><footer>Imprint</footer>'
    for page in (
        f'<div class="has-sidebar"><article>{body}</article>{around}</div>',
        f'<div class="has-sidebar">{body}{around}</div>',
        f'<article class="post category-social-media">{body}</article>{around}',
        f'<div class="search-page"><div class="post category-social-media">{body}</div></div>{around}',
    ):
        assert html_text.main_text(page) == "\n".join(text)
    comments = '<div class="comments"><article><p>A comment that is as long as a paragraph of the article, or longer.</p></article></div>'
    assert html_text.main_text(f"<article>{body}</article>{comments}") == "\n".join(text)


PLAIN_PAGE = (
    '<div><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></div>'
    f"<div><h1>A title</h1><p>{'One sentence of the article. ' * 8}</p><p>Short.</p></div>"
    '<div><a href="/i">Imprint</a> <a href="/p">Privacy</a></div>'
)


def test_pages_without_telling_names():
    title, body, short = html_text.main_text(PLAIN_PAGE).split("\n")
    assert (title, short) == ("A title", "Short.") and body.startswith("One sentence")


def test_fitted_weights_part_pages_like_the_given_ones(spark, tables_dir):
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    odd = spark.createDataFrame([(None,), ("",), ("<p>No article here</p>",)], "html string")
    weights = html_text.fit_weights(pages.select("html").unionByName(odd))
    assert weights != html_text.WEIGHTS and len(weights) == len(html_text.FEATURES) + 1
    found = pages.select(html_text.extract_text(F.col("html")).alias("given"), html_text.extract_text(F.col("html"), weights).alias("fitted"))
    assert found.where("not given <=> fitted").count() == 0 and found.where("given != ''").count() > 0
    assert html_text.main_text(PLAIN_PAGE, weights) == html_text.main_text(PLAIN_PAGE)
    assert html_text.fit_weights(odd) == html_text.fit_weights(odd.limit(0)) == html_text.WEIGHTS


def test_short_pages_keep_their_text():
    assert html_text.main_text("<p>Hello</p>") == "Hello"
    assert html_text.main_text("<nav><a>Home</a></nav><h1>Hi</h1><footer>Imprint</footer>") == "Hi"
    assert html_text.main_text('<nav><a>Home</a></nav><p><a href="/a">The only paragraph</a></p>') == "The only paragraph"


def test_stray_closing_tags_close_nothing():
    n = 20_000  # a search through all open elements for each would take minutes
    page = "<div>" * n + "</section>" * n + "<p>Text of the page.</p>" + "</div>" * 2 * n
    assert html_text.main_text(page) == "Text of the page."


def test_cut_is_a_minimum():
    rng = random.Random(3)
    for _ in range(200):
        n = rng.randrange(1, 8)
        scores = [float(rng.randint(-5, 5)) for _ in range(n)]
        edges = {(a, b): float(rng.randint(0, 3)) for a, b in itertools.combinations(range(n), 2)}

        def cost(kept):
            apart = sum(c for (a, b), c in edges.items() if kept[a] != kept[b])
            return apart + sum(abs(s) for s, k in zip(scores, kept) if (s > 0) != k and s)

        best = min(map(cost, itertools.product((False, True), repeat=n)))
        assert cost(html_text.content_side(scores, edges)) == best


def test_spans_equal_a_search_for_each_kind():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }
    rng, alphabet = random.Random(4), [*"0123456789..--  ++@@ab(%_", "4111111111111111", "é", "٣"]
    for _ in range(20_000):
        text = "".join(rng.choices(alphabet, k=rng.randrange(40)))
        expected = []
        for kind, pattern in patterns.items():
            for m in re.finditer(pattern, text):
                digits = [int(c) for c in m[0] if c in "0123456789"]
                doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1])]
                valid = {
                    "email": True,
                    "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0,
                    "phone": 8 <= len(digits) <= 15,
                }[kind]
                expected += [(kind, *m.span())] * valid
        assert [s for s in private_data.find_spans(text) if s[0] in patterns] == expected


def test_masking():
    # All of this personal data is made up for the test.
    text = 'Ask a.b@example.com or +1 (555) 555-0100, token = "0123456789abcdef"; IBAN DE89 3704 0044 0532 0130 00.'
    assert private_data.mask(text) == 'Ask <EMAIL> or <PHONE>, token = "<SECRET>"; IBAN <IBAN>.'


def test_account_numbers_end_where_their_country_says():
    # These account numbers are made up for the test, or examples from the standard.
    known, unknown = "DE89 3704 0044 0532 0130 00", "ZZ27 3704 0044 0532 0130 00"
    plain = unknown[5:].replace(" ", "") + "3535"
    unknown = f"ZZ{98 - int(plain + '00') % 97:02d}{unknown[4:]}"
    for number in (known, known.replace(" ", ""), unknown):
        for after in ("", " BIC COBADEFFXXX", " 2024", " EUR 100", ", BIC", " IBAN"):
            assert private_data.mask(f"IBAN {number}{after}") == f"IBAN <IBAN>{after}"
    assert private_data.mask(f"IBAN DE00 3704 0044 0532 0130 00 IBAN {known} BIC") == "IBAN DE00 3704 0044 0532 0130 00 IBAN <IBAN> BIC"


def test_best_passages_equal_all_maximal_runs():
    rng = random.Random(5)

    def brute(scores, low, high):
        runs = [(sum(scores[a : b + 1]), a - b, -a) for a in range(low, high) for b in range(a, high)]
        top = max(runs, default=(0, 0, 0))
        if top[0] <= 0:
            return []
        a = -top[2]
        b = a - top[1]
        return [*brute(scores, low, a), (a, b, top[0]), *brute(scores, b + 1, high)]

    for _ in range(500):
        scores = [rng.choice((-7, -3, -1, 2, 5, 11)) + rng.random() for _ in range(rng.randrange(12))]
        found = [(a, b, round(s, 6)) for a, b, s in toxicity.best_passages(scores)]
        assert found == [(a, b, round(s, 6)) for a, b, s in brute(scores, 0, len(scores))]


def test_toxicity_learns_from_labels(spark):
    # Made-up texts: "grob" stands for an insult.
    rng = random.Random(6)
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(rng.choices(words, k=60) + ["grob", "grobian"] * (i % 5 == 0)), int(i % 5 == 0)) for i in range(300)]
    scores = toxicity.fit_word_scores(spark.createDataFrame([*rows, (999, None, 1)], "doc_id long, text string, toxic int"))
    docs = spark.createDataFrame([("you grob and grobian",), ("w1 w2 w3",), ("",), (None,)], "text string")
    found = [r[0] for r in docs.select(toxicity.toxicity(F.col("text"), scores)["score"]).collect()]
    assert found[0] > 0.5 and found[1:] == [0.0, 0.0, 0.0]
    assert toxicity.fit_word_scores(spark.createDataFrame([], "doc_id long, text string, toxic int")) == {}


def test_different_texts_with_one_opening_all_count(spark):
    # Made-up texts: "grob" stands for an insult. All begin with the same header.
    header, rng = "This forum is moderated by volunteers. Please be kind. ", random.Random(9)
    words = [f"w{i}" for i in range(300)]
    rows = [(i, header + " ".join(rng.choices(words, k=60) + ["grob"] * (i % 5 == 0)), int(i % 5 == 0)) for i in range(300)]
    schema = "doc_id long, text string, toxic int"
    scores = toxicity.fit_word_scores(spark.createDataFrame(rows, schema))
    assert scores["grob"] > toxicity.LEAST_SCORE
    copies = [(1000 + i, text, toxic) for i, text, toxic in rows[:6] * 20]
    assert toxicity.fit_word_scores(spark.createDataFrame(rows + copies, schema)) == scores


def test_fingerprints_follow_edits(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choices("abcdefgh ", k=n)) for n in (3000, 900, 40, 1)] + ["", None]
    docs = spark.createDataFrame([(i * 10, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r for r in fingerprints.compare_with_next(docs).collect()}
    assert len(found) == len(texts) and found[50].n_chars == 0 and found[50].fingerprint == ""
    assert found[0].near_edited > 0.2 > found[0].near_next
    assert fingerprints.likeness(found[0].fingerprint, fingerprints.fingerprint(texts[0])) == 1.0
    assert fingerprints.compare_with_next(docs.limit(0)).count() == 0


def test_texts_on_both_sides_of_a_length_limit_are_compared():
    rng = random.Random(10)
    for limit, least in ((64, 0.8), (16, 0.6)):
        text = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=limit + 1))
        prints = fingerprints.fingerprint(text), fingerprints.fingerprint(text[:-2])
        assert fingerprints.likeness(*prints) > least
        assert fingerprints.likeness(*prints[::-1]) > least
    assert fingerprints.likeness("", prints[0]) == 0


def test_next_documents_equal_a_plain_loop(spark):
    rng = random.Random(8)
    ids = rng.sample(range(-500, 5_000), 300)
    docs = sorted((i, rng.choice([None, "", "é" * rng.randrange(5), "".join(rng.choices("ab c\n", k=rng.randrange(200)))])) for i in ids)
    expected = {}
    for (i, text), (_, following) in zip(docs, docs[1:] + docs[:1]):
        text, following = text or "", following or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        expected[i] = (len(text), hashlib.sha256(edited.encode()).hexdigest(), *map(fingerprints.fingerprint, (text, edited)))
    rng.shuffle(docs)
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, range string")
    for rows in (1, 7, 20_000):
        found = fingerprints.compare_with_next(frame, rows_per_range=rows).collect()
        assert len(found) == len(docs)
        assert {r.doc_id: (r.n_chars, r.edited_sha256, r.fingerprint, r.edited_fingerprint) for r in found} == expected
