"""Secrets, personal data, subwords, quality and page text on small invented texts."""

import os
import re
import subprocess
import sys

import pytest
from corpus import DOCUMENTS, odd_rows, prose, row
from pyspark import cloudpickle
from pyspark.sql import functions as F

from epiclime.llm import document_quality, main_text, private_data, secret_scan, subwords


def test_secrets(spark):
    payload = b"a1B2c3D4e5" * 3
    good = "ghp_" + (payload + secret_scan.checksum(payload)).decode()
    text = f"é Token = 'abc123XY' secret: no {good} {good[:-1]}_ AKIA{'Q' * 16} {'0f' * 12}"
    docs = spark.createDataFrame([*odd_rows(), row(20, text)], DOCUMENTS)
    got = {r.doc_id: [(s.kind, text[s.start:s.end]) for s in r.secrets] for r in secret_scan.secret_spans(docs).collect()}
    assert got[20] == [("assign", "Token = 'abc123XY"), ("checked", good), ("access", "AKIA" + "Q" * 16), ("hex", "0f" * 12)]
    assert all(not spans for doc_id, spans in got.items() if doc_id != 20)


# Invented addresses and numbers; the first card number passes the Luhn check, the second doesn't.
PRIVATE = ("é a.b@mail.example.org_c@d.example 1.2.3.4 1.2.3.400 4111 1111 1111 1111 4111 1111 1111 1112 "
           "+1 (017) 555-7713 + 12")


def test_strict_personal_data_and_redaction(spark):
    docs = spark.createDataFrame([*odd_rows(), row(20, PRIVATE), row(21, "7" * 50_000)], DOCUMENTS)
    got = {r.doc_id: r.strict for r in private_data.personal_spans(docs, trees={}).collect()}
    assert [(s.kind, PRIVATE[s.start:s.end]) for s in got[20]] == [
        ("email", "a.b@mail.example.org"), ("email", "_c@d.example"), ("ip", "1.2.3.4"), ("phone", "+1 (017) 555-7713")]
    assert all(not spans for doc_id, spans in got.items() if doc_id != 20)
    clean = private_data.without_personal_data(docs)
    assert clean.columns == docs.columns
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert texts[20].startswith("é [EMAIL][EMAIL] [IP] 1.2.3.400 4111") and texts[1] is None
    assert texts[6] == prose(6, 80)


def test_found_spans_are_those_of_one_search(spark):
    texts = [None, "", "no digits", "12", "é 12 ab 345", "12 ab", "ab  12\n7 "]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    spans = private_data.found_spans(F.coalesce("text", F.lit("")), "[0-9]+")
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in docs.select("doc_id", spans.alias("spans")).collect()}
    assert got == {i: [(*m.span(), m[0]) for m in re.finditer("[0-9]+", t or "")] for i, t in enumerate(texts)}
    # All matches of a kind are taken from a text once.
    plan = private_data.with_strict(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all(") == len(private_data.KINDS)


def test_trees_take_phones_that_only_lack_the_plus(spark):
    rows = [row(i, f"{prose(i, 9)} call +1 (0{i % 90 + 10}) 555-{1000 + i} {prose(i, 5)} {i}{i}.{i} 12-{i}-{i * 7}-{i * 3}")
            for i in range(100, 700)]
    rows.append(row(1, f"{prose(1, 9)} call 1 (044) 555-1234 {prose(2, 5)}"))
    got = {r.doc_id: r for r in private_data.personal_spans(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert not got[1].strict
    assert all(len(got[i].strict) <= len(got[i].spans) for i in got)
    assert [(s.kind, s.start) for s in got[1].spans] == [("phone", len(prose(1, 9)) + 6)]


def test_looser_forms_are_found_however_common_they_are(spark):
    # All addresses and numbers are made up.
    loose = [("email", "name{} (at) host (dot) example"), ("phone", "06 12 34 5{} 78"), ("phone", "1 (044) 555-123{}"),
             ("ip", "10[.]1[.]2[.]{}")]
    plain = "{} ab{}@mail.example.org {} +1 (0{}) 555-{} {} 10.2.3.{} {}"
    rows = [row(i, plain.format(prose(i, 5), i, prose(i, 4), i % 90 + 10, 1000 + i, prose(i, 3), i % 250, prose(i, 4)))
            for i in range(100, 300)]
    texts = {1000 + i: (kind, form.format(i % 10)) for i in range(1200) for kind, form in [loose[i % 4]]}
    rows += [row(i, f"{prose(i, 6)} {found} {prose(i, 5)}") for i, (_, found) in texts.items()]
    rows += [row(1, f"{prose(1, 5)} 2024-05-17 {prose(2, 5)} 12 345 678 {prose(3, 5)} 1998 2004 2011 {prose(4, 3)}")]
    got = {r.doc_id: [(s.kind, r.text[s.start:s.end]) for s in r.spans]
           for r in private_data.personal_spans(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    missed = {i: got[i] for i, t in texts.items() if got[i] != [t]}
    assert not missed, list(missed.items())[:5]
    assert got[1] == []


def test_subwords_restore_every_text(spark):
    docs = spark.createDataFrame([*odd_rows(), row(20, "  two  spaces\n\r\n ")], DOCUMENTS)
    got = subwords.encoded(docs, subwords.vocabulary()).collect()
    assert all(r.restored and r.n_pieces == len(r.pieces) for r in got)


def test_viterbi_finds_the_best_segmentation():
    words = subwords.Subwords(os.path.join(os.environ["TOKENIZER_DIR"], subwords.MODEL))
    weight = {p: w for p, (_, w, i) in words.automaton.items() if i >= 0}

    def best(text):
        if not text:
            return 0.0
        return max(weight[text[:n]] + best(text[n:]) for n in range(1, len(text) + 1) if text[:n] in weight)

    names = {i: p for p, i in words.pieces.items()}
    for text in ("▁retraining", "▁unbelievab", "xyzzy"):
        assert sum(weight[names[i]] for i in words.viterbi(text)) == pytest.approx(best(text))


def test_quality_on_held_out_documents(spark):
    bad = lambda i: " | ".join(re.findall(r"\w+", prose(i, 60)))
    rows = [row(i, bad(i) if i % 4 == 0 else prose(i, 60) + ".", source="ab"[i % 2]) for i in range(400)]
    docs = spark.createDataFrame(rows + [row(-r[0], *r[1:4]) for r in odd_rows()], DOCUMENTS)
    labels = docs.where("doc_id BETWEEN 0 AND 199").select(
        "doc_id", F.when(F.col("doc_id") % 4 == 0, 0).otherwise(1).alias("quality"))
    kept = document_quality.good_documents(docs, labels)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.where("doc_id >= 200").collect()}
    right = sum((i in ids) == (i % 4 != 0) for i in range(200, 400))
    assert right >= 195
    assert document_quality.good_documents(docs, labels.where("false")).count() == docs.count()


def test_paths_count_for_what_they_differ_from_their_host(spark):
    schema = "good double, n long, around_good double, around_n long"
    alike = [(90.0, 100, 900.0, 1000)] * 10 + [(10.0, 100, 100.0, 1000)] * 10  # only the hosts differ
    apart = [(90.0, 100, 500.0, 1000), (10.0, 100, 500.0, 1000)] * 5
    assert document_quality.prior_strength(spark.createDataFrame(alike, schema)) > 1000
    assert document_quality.prior_strength(spark.createDataFrame(apart, schema)) < 2


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="no-menu">
<header>Site</header><nav><ul><li>Menu</ul></nav><form action="/"><div class="cookie-notice">OK?</div>
<main><article><h1>Head &amp; line</h1><p>One <b>bo</b>ld<br>word<p>Two&nbsp;&lt;3 <span class="ad">Buy</span>
<script>var t="</p>";</script></p><section id="comments"><p>Nice</p></section></article></main></form>
<aside>Side</aside><footer>&copy;</footer></body></html>"""


def test_main_text(spark):
    plain = "<body><div>Shop of things</div><div><p>Text {0} of page</p><p>and more {0}</p></div></body>"
    rows = [(1, "http://a.example/1", PAGE), (2, None, None), (3, "", ""), (4, "x", "<p>a < b <!-- open")]
    rows += [(10 + i, f"https://B.example:80/{i}", plain.format(i)) for i in range(6)]
    got = {r.page_id: r.text for r in main_text.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == "Head & line One bold word Two <3"
    assert (got[2], got[3], got[4]) == ("", "", "a < b")
    assert got[12] == "Text 2 of page and more 2"


@pytest.mark.parametrize("frame", [
    '<div class="content no-sidebar"><article>{}</article></div>',
    '<div class="layout has-header"><p>{}</p></div>',
    '<article class="post comments-open">{}</article>',
    '<div class="sidebar"><article>{}<div class="comments"><article>Nice</article></div></article></div>',
    '<main>{}</main><div id="comments"><article class="comment">A comment that is longer than the text</article></div>',
    '<p>{}</p><div class="related-posts"><article>More</article></div>'])
def test_names_do_not_hide_the_article(frame):
    page = f"<body><nav>Menu</nav>{frame.format('Text of the page')}</body>"
    assert [b.text for b in main_text.chosen(main_text.blocks(page))] == ["Text of the page"]


def test_copies_of_a_page_are_not_its_template(spark):
    page = "<body><div>Shop of things</div><div><p>Text {0} of page</p><p>and more {0}</p></div></body>"
    rows = [(i, f"http://a.example/{i}", page.format(max(i, 7))) for i in range(14)]
    rows += [(20 + i, f"no host {i}", page.format(0)) for i in range(6)]
    got = {r.page_id: r.text for r in main_text.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {got[i] for i in range(8)} == {"Text 7 of page and more 7"}
    assert got[13] == "Text 13 of page and more 13"
    assert got[20] == got[25] == "Shop of things Text 0 of page and more 0"


def test_template_is_left_out_of_articles(spark):
    page = ("<body><nav>Menu</nav><article><h1>Title {0}</h1><p>Text {0} of page</p><div class='box-x'>Offer</div>"
            "<p>and more {0}</p><p>All rights are ours.</p></article></body>")
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(8)]
    rows.append((9, "http://b.example/", page.format(9)))
    got = {r.page_id: r.text for r in main_text.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Title 3 Text 3 of page and more 3"
    assert got[9] == "Title 9 Text 9 of page Offer and more 9 All rights are ours."


def test_headings_that_articles_share_stay_before_their_text(spark):
    page = ("<body><article><h1>Title {0}</h1><h2><b>Key points</b></h2><p>Text {0} of page</p><h2>How we tested</h2><h3>Setup</h3>"
            "<p>and more {0}</p><h2>Offers of the day</h2><p>Buy two lamps now.</p><h4>See also</h4></article></body>")
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(8)]
    got = {r.page_id: r.text for r in main_text.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Title 3 Key points Text 3 of page How we tested Setup and more 3"


def test_workers_need_no_package():
    pickled = cloudpickle.dumps(main_text.blocks)
    code = ("import sys, pickle; blocks = pickle.loads(sys.stdin.buffer.read());"
            "print(blocks('<div class=menu>a</div><p>b')[1].text, 'epiclime' in sys.modules)")
    out = subprocess.run([sys.executable, "-I", "-c", code], input=pickled, capture_output=True, cwd="/", timeout=60)
    assert out.stdout.split() == [b"b", b"False"], out.stderr


def test_classes_need_one_order_and_must_nest():
    class_of, sizes = {1: 10, 2: 10, 3: 20, 4: 20}, {10: 2, 20: 2}
    shapes = lambda *tokens: main_text.class_shapes(list(tokens), class_of, sizes)
    assert shapes(1, 3, 4, 2) == shapes(1, 7, 3, 4, 8, 2) and None not in shapes(1, 3, 4, 2).values()
    assert shapes(1, 2, 3, 4)[10] != shapes(2, 1, 3, 4)[10]
    assert shapes(1, 2, 2, 1)[10] is None
    assert shapes(1, 3, 2, 4)[20] is None
    assert shapes(1, 3, 4, 2)[20] != shapes(1, 2, 3, 4)[20]
