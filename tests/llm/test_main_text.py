"""Main text of web pages: the block parser on odd markup, and the model on made-up pages that it has not seen."""

import itertools
import random

import numpy as np

from sellerlake.llm import main_text
from sellerlake.llm.html_blocks import leaf_blocks

WORDS = ["an", "be", "co", "di", "le", "ma", "nor", "st", "tu", "er", "R&D", "«oh»"]


def made_up_pages(n: int, seed: int) -> list[tuple[str, str]]:
    """(html, main text): articles between menus, adverts and comments, in two layouts."""
    r = random.Random(seed)
    text = lambda k: " ".join(r.choices(WORDS, k=k))
    escape = lambda s: s.replace("&", "&amp;")
    out = []
    for _ in range(n):
        lines = [text(r.randint(1, 40)) for _ in range(r.randint(1, 8))]
        menu = "".join(f"<li><a href='/'>{escape(text(2))}</a>" for _ in range(5))
        inside = "".join(f"<p>{escape(line)}\n" for line in lines)
        kind = r.choice(["article", "div class='post'"])
        comments = f"<div class=comments><p>{escape(text(20))}<p>{escape(text(5))}</div>"
        out.append((f"<nav><ul>{menu}</ul></nav><div class='ad'>{escape(text(9))}</div><{kind}>{inside}</{kind.split()[0]}>"
                    f"{comments}<footer>&copy; {escape(text(4))}</footer>", "\n".join(lines)))
    return out


def test_blocks_of_odd_markup():
    page = """<html><head><title>no</title><script>if (a</b) "<p>no</p>"</script></head><body class=Home-page>
      loose &amp; <b>bold</b>text<br>next<!-- <p>no --><ul><li>one<li><a href="x>y">two</a> 2</ul></span></p>
      <table><tr><td>a<td>b<tr><td>1 < 2</table><STYLE>p{}</STYLE><div id='sideBar'>&lt;p&gt;&nbsp;x<p></div>end"""
    blocks = leaf_blocks(page)
    assert [b.text for b in blocks] == ["loose & boldtext next", "one", "two 2", "a", "b", "1 < 2", "<p> x", "end"]
    assert blocks[0].path == blocks[-1].path == ("html", "body home page")
    assert blocks[2].path[-2:] == ("ul", "li") and blocks[2].linked == 0.6
    assert blocks[5].path[-3:] == ("table", "tr", "td") and blocks[6].path[-1] == "div side bar"
    assert leaf_blocks("") == leaf_blocks("<p> \n</p><script>never closed") == []
    assert [b.text for b in leaf_blocks("plain <!-- never closed")] == ["plain"]
    assert len(leaf_blocks("<p>x" * 50_000)) == 50_000 and leaf_blocks("<p a='" * 2000 + ">x")[-1].text == "x"


def test_best_choices_are_those_of_all_sequences():
    r = np.random.default_rng(3)
    for _ in range(50):
        model = main_text.Model({}, r.normal(size=(2, 2)), r.normal(size=2))
        scores = r.normal(size=6).tolist()
        value = lambda y: model.first[y[0]] + sum(s for s, b in zip(scores, y) if b) + sum(model.follow[a, b] for a, b in zip(y, y[1:]))
        assert main_text.choose(scores, model) == [bool(b) for b in max(itertools.product((0, 1), repeat=6), key=value)]
    assert main_text.choose([], model) == []


def test_fitted_weights_are_the_likeliest():
    sequences = [([["a"], ["b"], ["b"]], [True, False, False]), ([["b"], ["a"]], [False, True]), ([["a"]], [False]), ([], [])]

    def likelihood(model):
        total = 0
        for blocks, truth in sequences[:3]:
            scores = [sum(model.features[f] for f in b) for b in blocks]
            value = lambda y: model.first[y[0]] + sum(s for s, b in zip(scores, y) if b) + sum(model.follow[a, b] for a, b in zip(y, y[1:]))
            total += value([int(b) for b in truth]) - np.logaddexp.reduce([value(y) for y in itertools.product((0, 1), repeat=len(truth))])
        return total - 0.05 * (sum(w * w for w in model.features.values()) + (model.follow**2).sum() + (model.first**2).sum())

    best = main_text.fit(sequences, rounds=400, penalty=0.1)
    for name in ("a", "b"):
        for move in (-0.01, 0.01):
            assert likelihood(best._replace(features={**best.features, name: best.features[name] + move})) < likelihood(best)
    for place in itertools.product((0, 1), repeat=2):
        follow = best.follow.copy()
        follow[place] += 0.01
        assert likelihood(best._replace(follow=follow)) < likelihood(best)


def test_main_text_of_unseen_pages(spark):
    labelled = spark.createDataFrame([*made_up_pages(300, 1), (None, "x"), ("<p>x", None)], "html string, text string")
    model = main_text.train(labelled, pages=250)
    pages = made_up_pages(200, 2)
    rows = [(i, html, "old", "é") for i, (html, _) in enumerate(pages)] + [(900, None, "old", None), (901, "", "old", None), (None, pages[0][0], None, None)]
    rows += [rows[1]]
    table = spark.createDataFrame(rows, "page_id bigint, html string, text string, url string")
    found = main_text.extract_main_text(table, model)
    assert found.columns == ["page_id", "url", "text"] and found.count() == len(rows)
    got = {row.page_id: row.text for row in found.collect()}
    assert sum(got[i] == text for i, (_, text) in enumerate(pages)) >= 195
    assert got[900] == got[901] == "" and got[None] == got[0]
    assert main_text.extract_main_text(table.limit(0), model).count() == 0
    nothing = main_text.train(labelled.limit(0))
    assert main_text.extract_main_text(table, nothing).count() == len(rows)
