"""Page and message operators on small rows made up for these tests."""

from __future__ import annotations

from eventide.llm import quote_links, url_filter


def test_rules_decide_by_the_longest_fit(spark):
    urls = ["https://a.example.net/en/1?x", "http://B.net/", "http://net", "https://example.com/de/1", "https://x.org/fr/#a", None, "no address", "http://notexample.com/de/"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    got = url_filter.judge_urls(pages, url_filter.known_by_rules(pages)).orderBy("page.page_id").collect()
    assert [r.rule for r in got] == ["example.net/en/", "net/", None, "example.com/de/", "org/fr/", None, None, None]
    assert [(r.host, r.path) for r in got[:3]] == [("a.example.net", "/en/1"), ("b.net", "/"), ("net", "")]
    assert (got[5].host, got[5].path) == ("", "") and all(r.verdict in ("allow", "block") for r in got)


def test_models_tell_unseen_addresses_apart(spark):
    kinds = [("https://casino-win.test/slots/", False), ("https://library.test/books/", True)]
    known = spark.createDataFrame([(f"{u}{i}", ok) for i in range(200) for u, ok in kinds], "url string, allow boolean")
    pages = spark.createDataFrame([(1, "https://casino-bets.test/slots/x"), (2, "https://old-library.test/books/y")], "page_id long, url string")
    assert {r.page.page_id: r.verdict for r in url_filter.judge_urls(pages, known, rules=()).collect()} == {1: "block", 2: "allow"}


def test_quotes_link_replies(spark):
    rows = [(1, 0, "u", "First question\nmore"), (1, 1, "a", "An answer"), (1, 2, "u", "> first  QUESTION\nBack to it"), (1, 3, "a", ">> First question\n> Back to it\nYes"),
            (2, 0, "u", None), (None, 5, "u", "alone"), (3, 4, "u", "> unknown\ntext")]
    got = {(r.conv_id, r.turn): r for r in quote_links.linked_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert [got[1, t].reply_to for t in range(4)] == [None, 0, 0, 2]
    assert [got[1, t].depth for t in range(4)] == [0, 1, 1, 2] and {got[1, t].thread for t in range(4)} == {0}
    assert (got[1, 3].text, got[2, 0].text, got[None, 5].text, got[3, 4].text) == ("Yes", "", "alone", "text")
