import time

from shoplens.llm.hosts import judge_urls, spread
from shoplens.llm.main_text import PageReader, main_text

SCHEMA = "page_id bigint, url string, html string"


def test_article_without_what_stands_around_it(spark):
    page = ("<html><head><title>t</title><style>p{}</style></head><body><nav><a>Menu</a></nav>"
            "<div class='cookie-notice'>Accept</div><article><header><h1>Head &amp; line</h1></header>"
            "<p>One<br>two\n  <b>bold<p>Three &#x41; &#xD800;</p><script>var a='</p>'</script>"
            "<form><p>Mail</p></form><aside>More</aside><div id='comments'><p>First!</p></div>"
            "<p>In<i>li</i>ne</p></article><footer>&copy; x</footer>")
    rows = [(1, "http://a.b/1", page), (2, None, None), (3, "x", ""), (None, "http://a.b/2", "plain <p>text"),
            (5, "http://a.b/3", "<nav>unclosed menu<article><p>Kept"), (5, "http://a.b/3", "</p></div><p>")]
    got = main_text(spark.createDataFrame(rows, SCHEMA)).collect()
    texts = sorted((r.page_id or 0, r.text, r.n_chars) for r in got)
    main = "Head & line One two bold Three A \ufffd Inline"
    assert texts == sorted([(1, main, len(main)), (2, "", 0), (3, "", 0), (0, "plain text", 10),
                            (5, "Kept", 4), (5, "", 0)])


def test_elements_on_many_pages_of_a_host_are_its_template(spark):
    box = "<div><p>Read our other stories</p></div>"
    rows = [(i, f"https://site.one/{i}", f"<body>{box}<div><p>Story {i}</p></div></body>") for i in range(12)]
    rows += [(100 + i, f"https://site.two/{i}", f"<body>{box}<div><p>Tale {i}</p></div></body>") for i in range(3)]
    # copies of one page are no template
    rows += [(200 + i, f"https://site.six/{i}", "<body><div><p>Same page</p></div></body>") for i in range(15)]
    # an article keeps its own paragraphs even if all pages have them
    rows += [(300 + i, f"https://site.ten/{i}", f"<article><p>Motto</p><p>Part {i}</p></article>") for i in range(12)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[3] == "Story 3" and got[101] == "Read our other stories Tale 1"
    assert got[205] == "Same page" and got[304] == "Motto Part 4"
    assert main_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeated_content_is_no_template(spark):
    body = "<div><p>Same report</p></div>"
    rows = [(i, f"https://site.one/{i}", f"<div><article><h1>Title {i}</h1>{body}</article></div>") for i in range(12)]
    # a list on 12 of 150 pages is content, a box on all of them is not
    rows += [(100 + i, f"https://site.two/{i}", f"<div><p>Box</p></div><p>Tale {i}</p>" + "<ul><li>Sizes</ul>" * (i < 12))
             for i in range(150)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[3] == "Title 3 Same report" and got[103] == "Tale 3 Sizes" and got[120] == "Tale 20"


def test_names_of_boxes_are_matched_whole(spark):
    article = ("<article><h2 id='related-work'>Related work</h2><section id='share-prices'>Prices</section>"
               "<p class='ad-free'>Free</p><div class='shareButtons'>Tweet</div><p class='ad'>Buy</p></article>")
    rows = [(1, "http://a.b/1", article), (2, "http://a.b/2", "<div class='page has-sidebar'><p>Text</p></div>"),
            (3, "http://a.b/3", "<head><title>t</title><body><p>No end of head")]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: "Related work Prices Free", 2: "Text", 3: "No end of head"}


def test_boxes_inside_articles_go_and_repeated_reports_stay(spark):
    box = "<div><p>Join our club</p></div>"
    rows = [(i, f"https://site.one/{i}", f"<article><p>A long story with the number {i}</p>{box}</article>") for i in range(12)]
    report = "<section>First part</section><section>Second part</section>"
    rows += [(100 + i, f"https://site.two/{i}", f"<article><h1>Day {i}</h1>{report}</article>") for i in range(12)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[3] == "A long story with the number 3" and got[104] == "Day 4 First part Second part"


def test_deeply_nested_pages_take_linear_time():
    start = time.process_time()
    page = PageReader().read("<div>a" * 40_000)
    assert len(page["blocks"]) == len(page["elements"]) == 40_000 and time.process_time() - start < 2


RULES = [("block", "bad", "/"), ("allow", "good.bad", "/en/"), ("allow", "fine", "/")]


def test_rules_and_links_judge_urls(spark):
    link = "<a class='x' href='http://{}/'>".format
    rows = [(1, "http://X.bad/a?q#f", ""), (2, "http://www.good.bad/en/1", ""), (3, "http://x.bad", ""),
            (4, "http://notbad/a", link("x.bad") * 3), (5, "http://news.fine/a", link("friend.io")),
            (6, "http://friend.io/a#x", ""), (7, None, None), (8, "no scheme", "<a href='/r'>"), (8, "s://h?x/y", "")]
    got = sorted(tuple(r)[:5] for r in judge_urls(spark.createDataFrame(rows, SCHEMA), RULES).fillna("-").collect())
    assert got == sorted([
        (1, "x.bad", "/a", "bad/", "block"), (2, "www.good.bad", "/en/1", "good.bad/en/", "allow"),
        (3, "x.bad", "", "-", "allow"), (4, "notbad", "/a", "-", "allow"),
        (5, "news.fine", "/a", "fine/", "allow"), (6, "friend.io", "/a", "-", "allow"),
        (7, "", "", "-", "allow"), (8, "", "", "-", "allow"), (8, "h", "", "-", "allow")])


def test_distrust_reaches_hosts_that_link_to_blocked_ones(spark):
    link = "<a href='http://{}/'>".format
    rows = [(1, "http://x.bad/a", ""), (2, "http://farm.io/a", link("x.bad") * 3),
            (3, "http://boss.io/", link("farm.io")), (4, "http://news.fine/a", link("friend.io")),
            (5, "http://friend.io/a", "")]
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, SCHEMA), RULES).collect()}
    assert [got[i].verdict for i in range(1, 6)] == ["block", "block", "block", "allow", "allow"]
    assert got[2].distrust > got[3].distrust > 0 and got[5].trust > 0


def test_spread_equals_power_iteration(spark):
    edges = [("a", "b", 0.5), ("a", "c", 0.5), ("b", "c", 1.0), ("c", "a", 1.0)]
    got = {r.host: r["rank"] for r in spread(
        spark.createDataFrame([("a", 2.0), ("b", 2.0)], "host string, weight double"),
        spark.createDataFrame(edges, "src string, dst string, weight double"), steps=6).collect()}
    start = rank = {"a": 0.5, "b": 0.5, "c": 0.0}
    for _ in range(6):
        rank = {h: 0.15 * start[h] + sum(0.85 * rank[s] * w for s, d, w in edges if d == h) for h in start}
    assert all(abs(got[h] - rank[h]) < 1e-12 for h in rank)


def test_links_without_a_scheme_and_long_chains(spark):
    rows = [(0, "http://x.bad/a", ""), (99, "https://farm.io/", "<a href='//x.bad/y'>")]
    rows += [(i, f"http://h{i}.io/", f"<a href='http://h{i - 1}.io/'>" if i > 1 else "<a href=//x.bad>") for i in range(1, 17)]
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, SCHEMA), RULES).collect()}
    assert all(r.verdict == "block" and r.distrust > 0 for r in got.values())
