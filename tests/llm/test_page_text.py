"""Blocks of awkward pages, and labels learnt from a few made-up layouts."""

from __future__ import annotations

import random

from snapcount.llm.page_text import main_text, page_blocks, train
from tests.llm.conftest import prose

PAGE = ("<html><head><title>T</title><style>p{{}}</style></head><body><nav><a href=/>{0}</a><a href=/>{1}</a></nav>"
        "<div class='post' {2}><h1>{3}</h1><p>{4}.</p><p>{5}.</p></div><div id='comments'><p>{6}.</p></div><footer>&copy; {7}</footer>")


def page(seed, mark=""):
    rng = random.Random(seed)
    parts = [" ".join(prose(seed * 10 + i, rng.randrange(1, 40))) for i in range(8)]
    parts[2] = mark
    return PAGE.format(*parts), "\n\n".join([parts[3], parts[4] + ".", parts[5] + "."])


def test_blocks():
    html = """<p>a&nbsp;&amp; b<br>c <b>bold<p>next<!-- <p>no</p> --><script>"</p><p>no"</script> one<ul><li>x<li>y <a>z</a></ul>
              </div></p><td>cell</article>&copy tail < 3 &lt;i&gt;<textarea>"""
    assert [b.text for b in page_blocks(html)] == ["a & b c bold", "next one", "x", "y z", "cell© tail < 3 <i>"]
    assert page_blocks(None) == page_blocks("") == page_blocks("<p> </p>") == []
    assert len(page_blocks("<div>" * 3000 + "deep")) == 1


def test_main_text(spark):
    tagger = train(page(i, "data-main")[0] for i in range(60))
    held_out = [page(i) for i in range(100, 140)]
    rows = [(i, "u", html) for i, (html, _) in enumerate(held_out)] + [(None, None, None), (100, "u", ""), (100, "u", "")]
    got = main_text(spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as text"), tagger).collect()
    texts = {r.page_id: r.text for r in got}
    assert sum(texts[i] == want for i, (_, want) in enumerate(held_out)) >= 39
    assert all(r.n_chars == len(r.text) for r in got) and len(got) == len(rows) and texts[None] == texts[100] == ""
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string"), tagger).count() == 0
