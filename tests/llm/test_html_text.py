"""Main text of pages built from known articles, broken markup included."""

import random

from hearth.llm import html_text
from hearth.llm.html_text import extract_text, main_text
from tests.llm.corpus import prose

AROUND = (
    '<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body><header>Site name</header>'
    '<nav><ul><li><a href="/a">Menu one</a></li><li><a href="/b">Menu two</a></li></ul></nav><!-- note --><div class="ad">Buy this now, it is cheap.</div>',
    '<div id="comments"><p>A reader says this and much more about it.</p></div><aside>More</aside><form>Name <input></form><footer>&copy; Site</footer></body></html>',
)


def page(blocks, tag="article"):
    return AROUND[0] + f"<{tag}>" + "".join(blocks) + f"</{tag}>" + AROUND[1]


def test_known_articles(spark):
    rnd = random.Random(4)
    rows, want = [], {}
    for k in range(60):
        lines = [prose(rnd, rnd.randint(1, 120)).replace("\n", " ") for _ in range(rnd.randint(1, 8))]
        blocks = [f"<h1>{lines[0]}</h1>", *(f"<p>{x.replace(' ', ' <b>&amp;</b>  ', 1)}</p>" for x in lines[1:])]
        rows.append((k, page(blocks, rnd.choice(["article", "main", "div class=post"])), "x"))
        want[k] = "\n".join([lines[0], *(x.replace(" ", " & ", 1) for x in lines[1:])])
    rows += [(90, None, "x"), (91, "", "x"), (92, "<p>", "x"), (93, "plain &lt;text&gt;", "x")]
    want |= {90: "", 91: "", 92: "", 93: "plain <text>"}
    found = extract_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()
    missed = [r.page_id for r in found if r.text != want[r.page_id]]
    assert len(found) == len(rows) and missed == []


def test_broken_markup():
    assert main_text("<body><article><h1>Title</h1><p><b>One two<br><p>Three</p><p>Four <i>five<p>Six</article><footer>x") == "Title\nOne two\nThree\nFour five\nSix"
    assert main_text("<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table>e &am") == "a\nb\nc\nd\ne &am"
    assert main_text("<article>a<nav>b</nav>c<script>d</article>") == "a\nc"
    assert main_text("<div>" * 3000 + "deep" + "</div>" * 3000) == "deep"


def test_dropped_elements_end_with_what_holds_them():
    assert main_text("<p class=promo>Subscribe<p>Article one two three") == "Article one two three"
    assert main_text("<ul><li class=ad>Buy<li>One two three</ul>") == "One two three"
    assert main_text("<div><nav>Menu</div><p>Article one two three</p>") == "Article one two three"
    assert main_text("<head><title>T</title><body><p>Article one") == "Article one"
    assert main_text("<article>One<div><form>Name <input></div><p>Two</article><aside>More") == "One\nTwo"


def test_wrappers_keep_the_article():
    text = "One two three four five, six seven eight nine ten."
    around = "<nav><a href=/>Home</a></nav>", "<footer>Site</footer>"
    for start, end in [
        ('<div class="site-content has-sidebar">', "</div>"),
        ('<div class="post no-comments">', "</div>"),
        ('<div class="sidebar">', "</div>"),
        ("<form action=page.aspx>", "</form>"),
        ("<form><main>", "</main></form>"),
        ("<header><article>", "</article></header>"),
    ]:
        assert main_text(f"{around[0]}{start}<p>{text}</p><div class=comments>Good</div>{end}{around[1]}") == text, start
    comments = f'<div id="comments"><article>{text * 3}</article></div><div class="cookie-banner">{text * 9}</div>'
    assert main_text(f"<form><article><p>{text}</p></article>{comments}</form>") == text
    assert main_text(f"<p>{text}</p><footer>{text * 3}</footer>") == text


def test_density_finds_articles_without_telling_names(monkeypatch):
    rnd = random.Random(8)
    menu = "<div><ul>" + "".join(f"<li><a href=/{k}>Menu {k}</a></li>" for k in range(6)) + "</ul></div><div>Buy this now, it is cheap.</div>"
    pages = []
    for k in range(40):
        lines = [prose(rnd, 6), *(prose(rnd, rnd.randint(30, 120)) for _ in range(rnd.randint(3, 8)))]
        lines = [" ".join(x.split()) for x in lines]
        heading, paragraphs = f"<h1>{lines[0]}</h1>", [f"<p>{x}</p>" for x in lines[1:]]
        inner = "".join(paragraphs)
        if k % 2:  # the heading stands outside the block that holds the paragraphs
            inner = f"<div>{inner}</div>"
        pages.append((f"<body>{menu}<div>{heading}{inner}</div><div>&copy; Site, all rights</div></body>", "\n".join(lines)))
    assert [main_text(page) for page, _ in pages] == [text for _, text in pages]
    monkeypatch.setattr(html_text, "_measure", lambda nodes: None)
    assert all(main_text(page) != text for page, text in pages)
