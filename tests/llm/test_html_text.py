"""Main text of web pages; all pages here are made up for the tests."""

from snapdeck.llm.html_text import extract_text


def texts(spark, *bodies):
    rows = [(i, f"https://site.example/{i}", body) for i, body in enumerate(bodies)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_names_of_the_page_and_of_things_elsewhere_say_nothing(spark):
    assert texts(spark, '<body class="sidebar"><p>one</p></body>', '<body class="no-sidebar"><p>two</p></body>',
                 '<div class="has-sidebar"><p>three</p><div class="sidebar">links</div></div>') == ["one", "two", "three"]


def test_text_that_a_site_repeats_inside_its_articles_is_removed(spark):
    pages = [f"<article><h1>Title {i}</h1><p>Story {i}</p><p>Follow us</p><div>Rate this</div></article>"
             for i in range(30)]
    assert texts(spark, *pages) == [f"Title {i} Story {i}" for i in range(30)]


def test_articles_stay_on_a_site_full_of_copies(spark):
    stories = ["the same story"] * 90 + [f"story {i}" for i in range(10)]
    pages = [f"<div><p>{story}</p></div><section>Our site</section>" for story in stories]
    assert texts(spark, *pages) == stories


def test_rare_texts_stay_in_a_branch_of_the_template(spark):
    pages = [f"<p>story {i}</p><div>{'Our site' if i else 'A correction'}</div>" for i in range(40)]
    assert texts(spark, *pages) == ["story 0 A correction"] + [f"story {i}" for i in range(1, 40)]


def test_headings_that_articles_share_stay_with_their_text(spark):
    pages = [f"<article><h1>Cake {i}</h1><h2>Ingredients</h2><p>{i} eggs</p><h2>Method</h2><p>Bake {i} minutes</p>"
             "<h2>Newsletter</h2><p>Write to us</p></article>" for i in range(60)]
    assert texts(spark, *pages) == [f"Cake {i} Ingredients {i} eggs Method Bake {i} minutes" for i in range(60)]


def test_names_that_only_begin_like_a_template_part(spark):
    page = ("<article><section class='related-work'>Earlier studies</section><p class='share-price'>Up 3%</p>"
            "<p class='notice-period'>Two weeks</p><div class='related-posts'>More</div><ul id='comment-list'><li>me too</ul>"
            "<div class='site_footer-2'>Imprint</div></article>")
    assert texts(spark, page) == ["Earlier studies Up 3% Two weeks"]


def test_deeply_nested_and_odd_pages(spark):
    deep = "<div class='row'>" * 20_000 + "end"
    assert texts(spark, deep, None, "", "<h2>Only a heading", "<article><h2>Open <p>text</article>") == [
        "end", "", "", "Only a heading", "Open text"]


def test_empty_table_and_extra_columns(spark):
    rows = [(1, "http://a.example", "<p>text</p>", "h", "t", 5), (None, None, "<p>text</p>", None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string, template string, leaf long")
    assert {r.page_id: r.text for r in extract_text(pages).collect()} == {1: "text", None: "text"}
    assert extract_text(pages.limit(0)).collect() == []
