from sigframe.llm.maintext import main_text, page_blocks

SCHEMA = "page_id long, url string, html string, text string"


def texts(spark, rows, **options):
    df = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    return {r.page_id: r.text for r in main_text(df, **options).collect()}


def test_article_without_its_surroundings():
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li>Home</li></ul></nav>
        <div class="ad">Buy</div><article><h1>A &amp;amp; B</h1><p><b>one<br>two <i>thr</i>ee<p>2 < 3</p>
        <script>var a = "</p>";</script><form>Search</form><div class="comments"><p>First!</p></div></article>
        <footer>&copy; us</footer>"""
    assert page_blocks(page) == (True, ["A &amp; B", "one two three", "2 < 3"])


def test_repeated_runs_of_a_host_go(spark):
    menu = "<div>home about us contact imprint and terms of use today</div>"
    rows = [(1, "http://a.example/1", menu + "<p>first story</p>"), (2, "http://A.example/2", menu + "<p>second story</p>"),
            (3, "http://b.example/1", menu + "<p>third story</p>"), (4, None, None), (5, "u", "")]
    found = texts(spark, rows)
    assert found[1] == "first story" and found[2] == "second story"
    assert found[3] == "home about us contact imprint and terms of use today\nthird story"
    assert found[4] == found[5] == ""


def test_copied_articles_and_repeated_rows_stay(spark):
    article = "<article><p>one story that two pages of a host carry in full</p></article>"
    found = texts(spark, [(1, "http://a.example/1", article), (2, "http://a.example/2", article)])
    assert found[1] == found[2] == "one story that two pages of a host carry in full"
    row = (1, "http://a.example/1", "<p>one open page of more than eight words that comes twice</p>")
    assert texts(spark, [row, row])[1].startswith("one open page")
    assert texts(spark, []) == {}


def test_notice_inside_articles_goes_if_it_also_stands_outside(spark):
    notice = "we use cookies to remember what you have read here"
    title = "how the old bridge over the river was built again"
    pages = [f"<article><h1>{title}</h1><p>first story</p><div>{notice}</div></article>",
             f"<article><h1>{title}</h1><p>first story</p><p>as printed</p><div>{notice}</div></article>",
             f"<article><p>second story</p><div>{notice}</div><p>its end</p></article>",
             f"<nav>{title}</nav><article><p>third story</p></article><div class=cookie>{notice}</div>"]
    found = texts(spark, [(n, f"http://a.example/{n}", page) for n, page in enumerate(pages)])
    assert found == {0: f"{title}\nfirst story", 1: f"{title}\nfirst story\nas printed", 2: "second story\nits end",
                     3: "third story"}
    quoted = [page.replace(f"<div>{notice}</div>", f"<p>{notice}</p>") for page in pages]
    assert texts(spark, [(n, "http://a.example/", page) for n, page in enumerate(quoted)])[2].split("\n")[1] == notice
    elsewhere = texts(spark, [(n, f"http://{n}.example/", page) for n, page in enumerate(pages)])
    assert elsewhere[2] == f"second story\n{notice}\nits end"


def test_open_copies_of_a_text_keep_it_and_lose_the_menu(spark):
    menu = "<div>home about us contact imprint and terms of use today</div>"
    story = " ".join(f"word{i}" for i in range(60))
    other = " ".join(f"term{i}" for i in range(60))
    rows = [(1, "http://a.example/1", f"{menu}<p>{story}</p>"), (2, "http://a.example/2", f"{menu}<p>{story}</p>"),
            (3, "http://a.example/3", f"{menu}<p>{story}</p><p>printed on Monday</p>"),
            (4, "http://a.example/4", f"{menu}<p>{other}</p>"), (5, "http://b.example/1", f"{menu}<p>{story}</p>")]
    found = texts(spark, rows)
    assert found[1] == found[2] == story and found[3] == story + "\nprinted on Monday" and found[4] == other
    assert found[5].endswith(story) and found[5].startswith("home")
    assert texts(spark, rows[:2])[1].endswith(story)


def test_wrappers_hide_no_article():
    story = "<article><p>The story.</p><div class='share'>Share</div></article>"
    comments = "<section id=comments><article>A comment that is longer than the story.</article></section>"
    for page in (f"<body class='has-sidebar'><nav>Home</nav>{story}{comments}", f"<form><div>Menu</div>{story}</form>{comments}",
                 f"<div class='page has-sidebar'>{story}</div>{comments}", f"<div class='has-related'>{story}</div>",
                 f"<form><main class='no-sidebar'><div class='with-nav'>{story}</div></main>{comments}</form>",
                 f"<main><p>The story.</p>{comments}</main>"):
        assert page_blocks(page) == (True, ["The story."]), page
    assert page_blocks("<body class='has-sidebar'><p>Open text.") == (False, ["Open text."])
    teaser = "<div class=sidebar><article>Next</article></div>"
    assert page_blocks(f"<p>Open text.</p>{teaser}") == (False, ["Open text."])


def test_article_keeps_elements_with_telling_names():
    kept = ("<div class='entry-header'><h1>Title</h1></div>", "<section class='social-history'><p>Title</p></section>",
            "<p id='navigation'>Title</p>", "<section id=navigation><h2>Title</h2></section>",
            "<div class=header><h1>Title</h1></div>", "<h2 class=related>Title</h2>", "<div class='post ad-hoc'>Title</div>")
    for element in kept:
        assert page_blocks(f"<article>{element}<p>Text.</p></article>") == (True, ["Title", "Text."]), element
    for element in ("<div class='x ad'>No</div>", "<div class='comments-area'><p>No</p></div>", "<div role=navigation>No</div>",
                    "<section id=comments><p>No</p></section>", "<div class='share-buttons'>No</div>", "<aside>No</aside>",
                    "<div class='related-posts'><ul><li>No</li></ul></div>", "<form><p>No</p></form>"):
        assert page_blocks(f"<article>{element}<p>Text.</p></article>") == (True, ["Text."]), element


def test_long_copies_are_compared_as_a_whole(spark):
    """Copies that differ in many runs, but in less than half of them."""
    story = [f"word{i}" for i in range(3_000)]
    other = story[:2_200] + [f"other{i}" for i in range(800)]
    rows = [(i, f"http://a.example/{i}", f"<p>{' '.join(words)}</p>") for i, words in enumerate((story, other))]
    assert {i: len(text.split()) for i, text in texts(spark, rows).items()} == {0: 3_000, 1: 3_000}
