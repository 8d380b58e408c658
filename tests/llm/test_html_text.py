import re
import time

import numpy as np
import pytest

from ladderflow.llm.html_text import Labeller, blocks, extract, layout, page_texts, path_words, train

TEXTS = ["the quick brown fox jumps over the lazy dog and runs away from the old barn. " * 4, "menu home about", "été à la mer."]


@pytest.fixture(scope="module")
def model():
    return train([f"<p>{t}</p>" for t in TEXTS])


def test_blocks_of_odd_markup():
    texts = lambda page: [b[1] for b in blocks(page)]
    assert texts(None) == texts("") == texts("<p> \n </p>") == []
    assert texts("a<b>b</b> c<br>d<p>e &amp; f&#233;<p>g<!-- x <p>no</p> -->h") == ["ab c d", "e & fé", "gh"]
    assert texts("<title>no</title><SCRIPT>var t='</p>';</SCRIPT>1 < 2<style>p{}") == ["1 < 2"]
    assert texts("<div>x</span></div></div>y</p><") == ["x", "y", "<"]
    assert len(blocks("<div>" * 3000 + "x")) == 1 and len(texts("<p>word</p>" * 5000)) == 5000


def test_text_after_silent_elements():
    texts = lambda page: [b[1] for b in blocks(page)]
    # Lower-casing the dotted capital I makes a text longer.
    assert texts("\u0130" * 20 + "<script>no</SCRIPT ><p>one</p><p>two</p>") == ["\u0130" * 20, "one", "two"]
    assert texts("<style>no</styles>no</style>yes") == ["yes"]
    assert texts('<p>one</p><svg class="i"/><p>two</p><svg><text>no</text></svg><p>three</p><svg />four') == ["one", "two", "three", "four"]
    assert texts("<script src=x />no</script>yes") == ["yes"]


def test_paths_where_end_tags_are_left_out():
    paths = lambda page: {text: " ".join(path_words(inner)) for inner, text, _ in blocks(page)}
    rows = "<tr><th>k<td>v" * 100
    got = paths(f"<nav><ul>{'<li>x' * 100}</ul></nav><article><table>{rows}</table><p>main</article><footer>end</footer>")
    assert got == {"x": "nav ul li", "k": "article table tr th", "v": "article table tr td", "main": "article p", "end": "footer"}
    assert paths("<nav>" + "<div>" * 200 + "x</nav><p>y")["y"] == "p"
    got = paths("<ul><li>a<ul><li>b<li>c</ul>d<li><div>e<li>f</ul><dl><dt>g<dd>h<dl><dt>i</dl>j<dt>k</dl>")
    assert got == {"a": "ul li", "b": "ul li ul li", "c": "ul li ul li", "d": "ul li", "e": "ul li div", "f": "ul li",
                   "g": "dl dt", "h": "dl dd", "i": "dl dd dl dt", "j": "dl dd", "k": "dl dt"}
    got = paths("<table><thead><tr><td>a<tbody><tr><td>b<table><tr><td>c</table>d<tr><td>e</table><select><option>f<option>g</select>h")
    assert got == {"a": "table thead tr td", "b": "table tbody tr td", "c": "table tbody tr td table tr td", "d": "table tbody tr td",
                   "e": "table tbody tr td", "f": "select option", "g": "select option", "h": ""}
    assert paths("<p>a<div class=comments><p>b<table><tr><td><p>c</table>d") == {
        "a": "p", "b": "div comments p", "c": "div comments table tr td p", "d": "div comments"}


def test_quoted_attributes_and_deep_pages():
    texts = lambda page: [b[1] for b in blocks(page)]
    assert texts('<p title="a > b">hello<p title = \'<b>\' class=x>you<img alt="1 > 0"/>two') == ["hello", "youtwo"]
    assert texts("<p class=it's>one</p><p title=\"open>two</p>") == ["one", "two"]
    began = time.process_time()
    deep = blocks("<div class='a b'>x" * 16_000)
    assert len(deep) == 16_000 and time.process_time() - began < 1
    assert len(path_words(deep[-1][0])) == 48_000
    assert len(blocks('<p a="' * 20_000)) <= 1 and time.process_time() - began < 2


def test_gradients_agree_with_differences():
    rng = np.random.default_rng(2)
    model = Labeller(1)
    x = rng.normal(size=(5, 3, model.weights[0].shape[1]))
    inside = np.arange(5)[:, None] < np.array([5, 3, 1])
    wanted = (rng.random((5, 3)) < 0.5).astype(float)

    def loss():
        p, _ = model.run(x, inside)
        return -((wanted * np.log(p) + (1 - wanted) * np.log(1 - p)) * inside).sum() / inside.sum()

    for w, g in zip(model.weights, model.gradients(x, inside, wanted), strict=True):
        for at in [tuple(rng.integers(s) for s in w.shape) for _ in range(12)]:
            w[at] += 1e-5
            up = loss()
            w[at] -= 2e-5
            assert abs((up - loss()) / 2e-5 - g[at]) < 1e-6
            w[at] += 1e-5


def test_labels_layouts_it_has_not_seen(model):
    rng = np.random.default_rng(77)
    made = [(blocks(p), w) for p, w in (layout(rng, TEXTS) for _ in range(200))]
    made = [(b, w) for b, w in made if b and len(b) == len(w)]
    right = [(got == np.array(w)).mean() for got, (_, w) in zip(model.label([b for b, _ in made]), made, strict=True)]
    assert np.mean(right) > 0.97


def test_extracts_the_article(spark, model):
    said = "The quick brown fox jumps over the lazy dog &amp; runs."
    page = (f"<html><head><title>t</title></head><body><nav><a href=/>home</a></nav><div class=ad>Buy now</div><article><h1>A fox</h1><p>{said}"
            f"<p>{said}</article><section class='comments'><p>so true</p></section><footer>&copy; us</footer>")
    df = spark.createDataFrame([(1, page, 5), (1, page, 5), (2, None, 5), (3, "", 5)], "page_id long, html string, text int")
    main = "A fox\nThe quick brown fox jumps over the lazy dog & runs.\nThe quick brown fox jumps over the lazy dog & runs."
    assert [r.text for r in extract(df, model).orderBy("page_id").collect()] == [main, main, "", ""]
    assert extract(df.limit(0), model).count() == 0


def test_other_parts_inside_the_article(model):
    said = "The quick brown fox jumps over the lazy dog and runs away from the old barn."
    links = "".join(f"<li><a href='/{k}'>old barn {k}</a></li>" for k in range(5))
    page = (f"<nav><ul><li><a href=/>home</a><li><a href=/a>about</a></ul></nav><article><h1>A fox</h1><p>{said}</p><div class='advert'><p>menu home</p></div>"
            f"<p>{said}</p><aside><p>the lazy dog</p></aside><ul>{links}</ul><p>{said}</p><form><div>your name</div></form><p>{said}</p>"
            f"<section class='comments'><p>{said}</p><p>so true</p></section></article><footer>us</footer>")
    found = blocks(page)
    kept = [text for (_, text, _), keep in zip(found, model.label([found])[0], strict=True) if keep]
    assert kept == ["A fox", said, said, *(f"old barn {k}" for k in range(5)), said, said]


def test_texts_are_the_articles_of_landed_pages(spark, data_root):
    rows = page_texts(spark, f"{data_root}/sf0.01").collect()
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").collect()}
    articles = {i: "\n".join(b[1] for b in blocks(re.search(r"<article>.*?</article>", page, re.S)[0])) for i, page in pages.items()}
    assert len(rows) == len(pages) and {r.page_id: r.text for r in rows} == articles
