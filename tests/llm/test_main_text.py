"""Main text of made-up pages."""

import pytest

from drover.llm.main_text import extract_main_text, main_text

PROSE = "The ship was late and it is not clear who was on the deck with the captain of the port."


def test_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{margin:0}}</style><script>var t="</p>";</script></head>
    <body><nav><ul><li><a href="/a">Home</a></li></ul></nav><!-- x > y --><div class="ad">Buy the best of it now</div>
    <article><h1>Big  &amp; small</h1><p><b>One</b>two.<br><p>a&nbsp;b
      c</p><p>***</p><div class="share-bar">Tell friends</div></article>
    <section id="comments"><p>{PROSE}</p></section><aside>{PROSE}</aside><form>{PROSE}</form><footer>&copy; us</footer></body></html>"""
    assert main_text(page) == "Big & small Onetwo. a b c ***"


def test_short_blocks_follow_their_neighbours_without_an_article():
    page = f"<div>Menu</div><p><a href=x>{PROSE}</a></p><h2>Heading</h2><p>{PROSE}</p><p>Short.</p><p>{PROSE}</p>"
    assert main_text(page) == f"Heading {PROSE} Short. {PROSE}"


def test_story_beside_teaser_articles():
    cards = "".join(f"<article><h3><a href=/{i}>Other story {i}</a></h3></article>" for i in range(3))
    assert main_text(f"<div><h1>Title</h1><p>{PROSE}</p><p>{PROSE}</p></div>{cards}") == f"Title {PROSE} {PROSE}"
    assert main_text(f"<article><p>{PROSE}</p><p>Short.</p></article><div><p>{PROSE}</p></div>") == f"{PROSE} Short. {PROSE}"


def test_names_on_what_holds_the_story():
    side = f'<div class="sidebar"><p>{PROSE}</p></div>'
    story = f"<p>{PROSE}</p><p>{PROSE} Really.</p>"
    want = f"{PROSE} {PROSE} Really."
    assert main_text(f'<div class="layout has-sidebar">{side}<article>{story}</article></div>') == want
    assert main_text(f'<article class="post comments-open">{story}</article>{side}') == want
    assert main_text(f'<main><div class="has-sidebar">{side}<div>{story}</div></div></main>') == want
    assert main_text(f'<div class="layout has-sidebar">{side}<div>{story}</div></div>') == want


def test_pages_without_sure_text():
    assert main_text("<nav>Home</nav><h1>Closed</h1><p>We are back on Monday.</p><footer>us</footer>") == "Closed We are back on Monday."


def test_prose_in_other_languages():
    polish = "Statek przypłynął późno i nikt nie wiedział, kto stał wtedy na pokładzie obok starego kapitana portu."
    page = f"<nav>Menu</nav><p>{polish}</p><p><a href=x>Dalej</a></p><p>{polish}</p><footer>my</footer>"
    assert main_text(page) == f"{polish} {polish}"


def test_broken_pages():
    assert main_text("<article><p>cut off in <b>the mid") == "cut off in the mid"
    assert main_text('<article>a<p title="x > y">b</p><script>never closed') == "a b"
    assert main_text("<article>1 < 2 &lt;b&gt;") == "1 < 2 <b>"
    assert main_text("<" * 50_000 + '<a "' * 2_000) is not None


def test_rows(spark):
    pages = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (2, "<main>" + "<p>é </p>" * 50_000, "x")], "page_id int, html string, text string")
    found = [(r.page_id, len(r.text)) for r in extract_main_text(pages).collect()]
    assert found == [(1, 0), (2, 0), (2, 99_999)]
    assert extract_main_text(pages.limit(0)).collect() == []


STORY = "The river rose in the night and the people of the town were on the roofs by the morning."


@pytest.mark.parametrize("before", [
    "<button>Share", "<div><button class=x>Share</div>", "<select><option>One<option>Two", "<svg/>", "<iframe src=x />", "<button/>",
    "<button><div>Share</div></button>", "<button><span>Share</span></button>", "<svg><text>Share</text></svg>",
])
def test_controls_end_with_the_block_around_them(before):
    page = f"<article>{before}<p>{STORY}</p><div>{STORY}</div><button>More</button></article>"
    assert main_text(page) == f"{STORY} {STORY}"
