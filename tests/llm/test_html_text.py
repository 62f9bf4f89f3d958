"""The main text of made-up pages."""

from dirsift.llm.html_text import extract_main_text, main_text

LONG = "A sentence of the article that is long enough to stand out from menus. " * 3
PAGE = f"""<!DOCTYPE html><html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
<header class="site">Site name</header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>Head &amp; line</h1><p>{LONG}</p><p>Short.<p>{LONG}<b>bold</b> &lt;tag&gt;
 end</article><div id="comments"><p>{LONG}</p></div><aside>Related</aside><footer>&copy; 2026</footer></body></html>"""


def test_pages(spark):
    rows = [(1, "u1", PAGE, "x"), (2, "u2", None, "y"), (3, "u3", "", None), (4, None, "plain &eacute; text", "z"), (5, "u", "<nav>only menu</nav>", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars string")
    got = {r.page_id: r for r in extract_main_text(pages).collect()}
    assert got[1].text == f"Head & line\n{LONG.strip()}\nShort.\n{LONG}bold <tag> end"
    assert [got[i].text for i in (2, 3, 4, 5)] == ["", "", "plain é text", ""]
    assert all(r.n_chars == len(r.text) for r in got.values())
    assert extract_main_text(pages.limit(0)).count() == 0


def test_all_sections_of_an_article():
    items = "<ul><li>a<li>b<li>c<li>d</ul>"
    numbers = "<table><tr><td>1<td>2<td>3<tr><td>4<td>5<td>6</table>"
    parts = f"<section><h2>Intro</h2><p>{LONG}</p>{items}{numbers}</section><section><h2>More</h2><p>{LONG[:80]}</p></section>"
    whole = ["Intro", LONG.strip(), *"abcd123456", "More", LONG[:80].strip()]
    for page in (f"<main>{parts}</main>", f"<body>{parts}</body>", f"<body><div>{parts.replace('section', 'div')}</div></body>",
                 f"<main>{parts}<section><h2>End</h2><p>Brief.</p></section></main>"):
        assert main_text(page).split("\n")[:len(whole)] == whole
    assert main_text(f"<main>{parts}<section><h2>End</h2><p>Brief.</p></section></main>").endswith("End\nBrief.")


def test_text_in_the_body_is_cut_at_surge_and_dive():
    menu = "<ul><li>Home<li>News<li>Shop<li>Help</ul>"
    page = f"<body>{menu}<h1>Title</h1><p>{LONG}</p>{menu}<p>{LONG}</p><p>End.</p>{menu}</body>"
    assert main_text(page).split("\n") == ["Title", LONG.strip(), "Home", "News", "Shop", "Help", LONG.strip(), "End."]


def test_wrappers_around_the_article_are_kept():
    text = f"<h1>Title</h1><p>{LONG}</p>"
    for names in ("content has-sidebar", "no-sidebar", "with-nav", "post no-comments", "content widget"):
        for inner in (text, f"<article>{text}</article>"):
            assert main_text(f'<body><nav>Home</nav><div class="{names}">{inner}</div></body>') == f"Title\n{LONG.strip()}"
    for inner in (text, f"<article>{text}</article>"):
        page = f'<body><form action="/"><nav>{LONG}</nav><div>{inner}</div><div id="comments">{LONG * 3}</div></form><div>Legal note</div></body>'
        assert main_text(page) == f"Title\n{LONG.strip()}"


def test_asides_longer_than_the_article_stay_out():
    aside = f'<div class="site-footer">{LONG * 2}</div><aside>{LONG * 2}</aside>'
    assert main_text(f"<body><div><h1>Title</h1><p>{LONG}</p></div><form><p>{LONG[:70]}</p></form>{aside}</body>") == f"Title\n{LONG.strip()}"
    assert main_text(f'<body><div class="ad">{LONG}</div><article><p>Brief.</p></article>{aside}</body>') == "Brief."


def test_marked_paragraphs_and_items_stay_out():
    text = f"<h1>Title</h1><p>{LONG}</p>"
    for beside in ('<p class="ad">Buy now!</p>', '<p class="ad">Buy now!', '<p class="cookie-notice">We use cookies</p>', '<ul><li class="comment">So true</ul>',
                   '<div class="user-comments"><p>So true</p></div>', '<div id="respond">Leave a reply</div>', '<ul><li class="ad">Buy<li>Kept</li></ul>'):
        kept = "Kept\n" if "Kept" in beside else ""
        assert main_text(f"<body><article>{text}{beside}<p>{LONG}</p></article></body>") == f"Title\n{LONG.strip()}\n{kept}{LONG.strip()}"
