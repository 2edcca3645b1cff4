import itertools
import random
import time

from regulens.llm.main_text import block_weights, extract_main_text, main_text, minimum_cut

PROSE = "In spring the birds come back from the south and build their nests under the roofs of the old farm houses."


def test_cut_is_as_cheap_as_any():
    rng = random.Random(4)
    for _ in range(1500):
        n = rng.randint(1, 8)
        gain = [rng.randint(-6, 6) for _ in range(n)]
        edges = [(a, b, rng.randint(1, 4)) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.5]

        def cost(side, gain=gain, edges=edges):
            return sum(abs(g) for g, s in zip(gain, side, strict=True) if s != (g > 0)) + sum(c for a, b, c in edges if side[a] != side[b])

        assert cost(minimum_cut(gain, edges)) == min(map(cost, itertools.product([False, True], repeat=n)))


def test_article_is_told_from_the_rest():
    page = f"""<!DOCTYPE html><html><head><title>No</title><style>p > b {{}}</style></head><body class="has-sidebar">
      <header><a href="/">Site</a></header><nav><ul><li><a href="/a">Birds</a></ul></nav>
      <div id="cookieNotice"><p>{PROSE}</p></div>
      <article><h1>Birds &amp; farms</h1><p title="a > b">{PROSE}<p>Short <b>and</b>
          <i>bold</i>.<br>New&nbsp;line &lt;p&gt;<script>if (1 < 2) document.write("<p>no</p>")</script>
      <div class="advert">{PROSE}</div><p>{PROSE}</p><ul><li>One<li>Two</ul><!-- <p>no</p> -->
      <section class="reader comments"><p>{PROSE}</p></section></article>
      <aside><p>{PROSE}</p></aside><form><label>Name</label></form><footer>&copy; Site</footer></body>"""
    assert main_text(page, block_weights()).split("\n") == ["Birds & farms", PROSE, "Short and bold. New line <p>", PROSE, "One", "Two"]


def test_pages_without_marked_articles():
    weights = block_weights()
    assert main_text(f"<div><p>{PROSE}</p><p>Yes.</p></div><div><a href=x>Home</a></div><div><a href=y>About us</a></div>", weights) == f"{PROSE}\nYes."
    assert main_text("just 1 < 2 words", weights) == "just 1 < 2 words"
    assert main_text("<nav>Menu</nav>", weights) == ""


def test_long_and_broken_pages_take_little_time():
    start = time.time()
    for page in ('<a "' * 50_000, "<p>x" * 20_000, "<div>" * 20_000 + "x", "< " * 100_000 + ">", "<script>" * 9, "<!-- " * 50_000, "<p>x</nav>" * 20_000):
        main_text(page, block_weights())
    assert time.time() - start < 30


def test_odd_rows(spark):
    rows = [(1, "<p>One.</p>", "x"), (1, "<p>One.</p>", "x"), (None, None, None), (2, "", "y")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    assert sorted((r.page_id or 0, r.text) for r in extract_main_text(pages).collect()) == [(0, ""), (1, "One."), (1, "One."), (2, "")]
    assert extract_main_text(pages.limit(0)).columns == ["page_id", "html", "text"]
