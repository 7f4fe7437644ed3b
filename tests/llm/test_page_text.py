"""Main text of pages: written markup cases, generated sites and odd rows."""

import random

from mercurio.llm.page_text import learn_template, main_text, match, outline, read_page


def test_parts_around_the_article_are_left_out():
    html = """<html><head><title>Title</title><style>p{}</style></head><body class="has-sidebar">
      <header>Site</header><nav><ul><li>Home<li>News</ul></nav><div class="ad">Buy</div><div id="cookieNotice">Cookies</div>
      <article class="post comment-open"><header><h1>Head &amp; line</h1></header><p>One <b>bo</b>ld&nbsp; word<br>next
      <p>Two <span class="ad">not this</span>here<script>var p = "</p>";</script></p><form>Name</form>
      <table><tr><td>a<td>b</table></article>
      <section class="comments"><p>First!</p></section><div role="search">Find</div><footer>&copy; us</footer></body></html>"""
    assert main_text(html) == "Head & line One bold word next Two here a b"


def test_odd_markup():
    assert main_text(None) == main_text("") == main_text("<!-- only this") == ""
    assert main_text("plain &lt;text&gt; <b>here") == "plain <text> here"
    assert main_text("<div>" * 5000 + "deep" + "</div>" * 5000) == "deep"
    assert main_text("<p>a</div></p></p>b<li>c") == "a b c"
    assert main_text("<p>" + "long " * 100_000 + "</p>") == ("long " * 100_000).strip()


def test_matching_keeps_order():
    a = outline(read_page("<div><h1>x</h1><p>x</p><ul><li>x</ul></div>"))[1]
    b = outline(read_page("<div><ul><li>x</ul><h1>x</h1><p>x</p></div>"))[1]
    assert match(a, a)[0] == 5
    assert match(a, b)[0] == 3  # the list or what stands before it, not both
    assert match(a, ())[0] == 0


def site(rng, pages):
    """Made-up pages of one site and their articles: texts that repeat stand where no name tells them apart."""
    words = ["sun", "rain", "wind", "snow", "fog", "hail"]
    out = []
    for _ in range(pages):
        article = [" ".join(rng.choices(words, k=9)) for _ in range(rng.randint(1, 6))]
        extra = "<div class=box><p>today only</p></div>" if rng.random() < 0.5 else ""
        out.append((f"<body><div class=top><p>The Daily</p></div>{extra}<div class=text><p>Read this first</p>"
                    + "".join(f"<p>{a}</p>" for a in article) + "</div><div class=end><p>All rights reserved</p></div></body>",
                    " ".join((["today only"] if extra else []) + article)))
    return out


def test_template_texts_are_learned():
    pages = site(random.Random(1), 40)
    learned = learn_template([html for html, _ in pages[:20]])
    assert [main_text(html, *learned) for html, _ in pages] == [text for _, text in pages]
    few = learn_template([html for html, _ in pages[:5]])
    assert few[1] == {} and main_text(pages[0][0], *few).startswith("The Daily")
    # Copies of one page say nothing about its template.
    assert learn_template([pages[0][0]] * 20)[1] == {}
