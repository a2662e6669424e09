"""Held-out accuracy on generated layouts, Viterbi against all labellings, and odd pages."""

from itertools import product

import pytest

from hirescope.llm import main_text as m
from hirescope.llm.labelled_pages import labelled_pages

# A made-up page.
PAGE = """<html><head><title>Site</title><style>p {}</style></head><body>
<nav><ul><li><a href=/>Home</a></li><li><a href=/news>News</a></li></ul></nav>
<article><h1>Tea &amp; coffee</h1><p>The first   paragraph tells<br>what the tea is about, at some length.</p>
<script>var x = "<p>not text</p>";</script><p>The second one ends the story here, in a few more words.</p></article>
<footer>&copy; Nobody</footer></body></html>"""


def test_held_out_layouts():
    model, right, all_blocks = m.default_model(), 0, 0
    for page in labelled_pages(150, seed=9):
        blocks, labels = m.label_blocks(page, ".maintext")
        right += sum(a == b for a, b in zip(model.labels(blocks), labels))
        all_blocks += len(labels)
    assert right / all_blocks > 0.98


# Made-up articles, each with the text to find.
TELL = "The river rises in the hills and reaches the sea after a long way through the plain."
MORE = "Its water was used by mills for many years, and a few of them still work today."
ARTICLES = [
    (f"<p>{TELL}</p><ul><li><a href=/a>Upper river</a></li><li><a href=/b>Lower river</a></li></ul><p>{MORE}</p>",
     f"{TELL} Upper river Lower river {MORE}"),
    (f"<p class=it's>{TELL}</p><p>{MORE}</p>", f"{TELL} {MORE}"),
    (f"<h2>Sources</h2><p>{TELL}</p><ol><li><a href=/1>A history of mills</a>, 1990</ol><p>{MORE}</p>",
     f"Sources {TELL} A history of mills, 1990 {MORE}"),
    (f"<p>{TELL}</p><table><tr><th>Length<td>120 km<tr><th>Source<td><a href=/h>Hills</a></table><p>{MORE}</p>",
     f"{TELL} Length 120 km Source Hills {MORE}"),
    (f"<p>{TELL}</p><figure><img src=r.png alt='a > b'><figcaption>The mill in <a href=/m>May</a></figcaption></figure><p>{MORE}</p>",
     f"{TELL} The mill in May {MORE}"),
    (f"<p>See <a href=/x>the hills</a>, <a href=/y>the plain</a> and <a href=/z>the sea</a>.</p><p>{TELL}</p>",
     f"See the hills, the plain and the sea. {TELL}"),
    (f"<p>{TELL}</p><p><small>Note: lengths are rounded.</small></p><p>{MORE}</p>", f"{TELL} Note: lengths are rounded. {MORE}"),
    (f"<p>{TELL}</p><dl><dt><a href=/w>Weir</a><dd>A low dam<dt>Mill<dd>A house with a wheel</dl><p>{MORE}</p>",
     f"{TELL} Weir A low dam Mill A house with a wheel {MORE}"),
    (f'<p data-x="1" title="5 o\'clock" hidden-note=\'"\'>{TELL}</p><blockquote>{MORE}</blockquote>', f"{TELL} {MORE}"),
    (f"<h1>The river</h1><p>{TELL}<p>{MORE}<h3>Mills</h3><pre>one\ntwo</pre><p>{TELL}", f"The river {TELL} {MORE} Mills one two {TELL}"),
]


@pytest.mark.parametrize("opening", ["article", "div class=content", "main"])
@pytest.mark.parametrize("article,text", ARTICLES)
def test_articles_are_found_whole(opening, article, text):
    page = (f"<html><body><header><a href=/>The Daily</a></header><nav><ul><li><a href=/n>News</a><li><a href=/s>Sport</a></ul></nav>"
            f"<{opening}>{article}</{opening.split()[0]}><aside class=related><h3>Read on</h3><ul><li><a href=/q>Ten quick meals</a>"
            f"</ul></aside><div class=comments><p>I liked this one.</p></div><footer>&copy; The Daily</footer></body></html>")
    assert m.default_model().main_text(page) == text


def test_only_raw_text_elements_hide_the_rest_of_a_page():
    texts = lambda page: " ".join(b.text for b in m.leaf_blocks(page))
    for tag in ("select", "svg", "object", "canvas", "noscript", "template", "math"):
        assert texts(f"<p>One</p><{tag} id=a><p>Two</p>") == "One Two"
        assert texts(f"<p>One</p><{tag}><p>Two</p><!-- </{tag}> --><p>Three</p>") == "One Two Three"
    for tag in ("select", "svg", "object", "canvas", "noscript", "template"):
        assert texts(f"One <{tag}>a<{tag}>b</{tag}>c</{tag}> two") == "One two"
        assert texts(f"One <{tag}><p>two</p><{tag}>b</{tag}> three") == "One two three"
    assert texts("<p>One</p><script>var x = '<p>Two</p>'") == "One"
    formula = "<math><msup><mi>x</mi><mn>2</mn></msup><annotation encoding='application/x-tex'>x^2</annotation></math>"
    assert texts(f"<p>Here {formula} is a square.</p>") == "Here x2 is a square."


def test_labels_are_the_best_of_all():
    model = m.default_model()
    blocks = m.leaf_blocks(PAGE)[:8]
    scores, move = model.scores(blocks), model.move

    def total(labels):
        return sum(s[y] for s, y in zip(scores, labels)) + sum(move[a][b] for a, b in zip(labels, labels[1:]))

    best = max(product((0, 1), repeat=len(blocks)), key=total)
    assert abs(total(model.labels(blocks)) - total(best)) < 1e-9


def test_page_texts(spark, tmp_path):
    long = "<article>" + "<p>These words fill a very long page of text.</p>" * 20_000 + "</article>"
    rows = [(1, "u", PAGE), (1, "u", PAGE), (2, None, None), (3, "", ""), (4, "v", "<<p <div"), (5, "w", long)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = m.page_texts(spark, str(tmp_path)).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == 6 and all(r.n_chars == len(r.text) for r in found)
    assert texts[1] == ("Tea & coffee The first paragraph tells what the tea is about, at some length. "
                        "The second one ends the story here, in a few more words.")
    assert texts[2] == texts[3] == ""
    assert texts[5] == " ".join(["These words fill a very long page of text."] * 20_000)


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert m.page_texts(spark, str(tmp_path)).collect() == []
