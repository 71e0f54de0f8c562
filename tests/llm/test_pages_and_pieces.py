from __future__ import annotations

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from touchcredit.llm import main_text, pieces

PROSE = "Some words of prose stand here and go on for a while, as articles do."


def test_asides_are_left_out():
    page = f"""<header>Site</header><div class="nav-menu"><a>Home</a></div><h1>T &amp; U</h1><p>{PROSE}<p class=ad>Buy<p>A <b>b</b>c.
      <form>Sign up</form><script>if (a < b) "</p>"</script><div id="comments"><p>{PROSE}</p></div><footer>2020"""
    assert main_text.extract(page, {}) == f"T & U\n{PROSE}\nA bc."


def test_marked_article_wins_over_other_text():
    page = f"<p>{PROSE}</p><article><header><h1>Title</h1></header><p>{PROSE}</p><aside>x</aside><p>end</p></article><p>more</p>"
    assert main_text.extract(page, {}) == f"Title\n{PROSE}\nend"


def test_topics_of_headings_and_sections_are_no_asides():
    page = f"<article><h2 id='related-work'>Related</h2><section id=search><p>{PROSE}</p></section><section id=comments>Hi</section><div id=ad>Buy</div></article>"
    assert main_text.extract(page, {}) == f"Related\n{PROSE}"


def test_weights_learned_from_marked_pages_serve_pages_without_marks(spark):
    body = f"<h1>Some title</h1><p>{PROSE}</p><p>{PROSE} <a href=x>Linked</a> end.</p>"
    advert = "<div>Buy these fine shoes and hats today for half the usual price or less</div>"
    rows = [(i, "u", f"<body>{advert}<article>{body}</article>{advert}</body>") for i in range(20)]
    rows += [(99, "u", f"<body>{advert}{body}{advert}</body>"), (99, "u", f"<body>{advert}{body}{advert}</body>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    weights = main_text.fit(pages)
    assert weights["div"] < 0 < weights["p"] and weights["tag"] < 0
    found = [r.text for r in main_text.main_texts(pages, weights).collect()]
    assert found == [f"Some title\n{PROSE}\n{PROSE} Linked end."] * 22


@pytest.mark.parametrize("part", [" a<b", "<a '", "<!a", "</b>", "<b><div></div>", "<p><i></p>"])
def test_long_broken_pages_take_linear_time(part):
    began = time.process_time()
    main_text.extract("<div>" + part * (600_000 // len(part)), {})
    assert time.process_time() - began < 20


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "u", ""), (3, "u", "<"), (None, "u", "<p>a"), (4, "u", "<div>" * 20_000 + PROSE)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text.main_texts(pages, main_text.fit(pages)).collect()}
    assert found == {1: "", 2: "", 3: "<", None: "a", 4: PROSE}


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("aabehinorst  .\n\té🙂的"), max_size=60))
def test_ids_equal_the_library_and_decode(text):
    machine = pieces.transducer(pieces.default_model())
    ids, bounds = machine.encode(["", text, text])
    assert machine.decode(ids, bounds).to_pylist() == ["", text, text]
    ids = ids[bounds[1] : bounds[2]]
    assert ids.tolist() == SentencePieceProcessor(model_file=pieces.default_model()).encode(text)


def test_encode_table(spark):
    rows = [(1, None), (2, ""), (3, "a ▁ b"), (3, "a ▁ b"), (None, " x" * 20_000)]
    found = pieces.encode(spark.createDataFrame(rows, "doc_id long, text string"), pieces.default_model()).collect()
    assert sorted(r.decoded for r in found) == sorted(t or "" for _, t in rows)
