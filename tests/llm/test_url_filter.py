"""Aliases of addresses that differ only in their query; all addresses are made up."""

from proscenium.llm.url_filter import UrlRule, filter_urls


def test_pages_with_different_queries_are_judged_apart(spark):
    urls = ["http://site.test/index.php?id=1", "http://site.test/index.php?id=2", "http://site.test/index.php?id=1#top", "http://far.test/a", "http://bare.test?x"]
    links = [(urls[0], "http://bad.test/x?y=1"), ("http://r.test/go?url=a", urls[3]), ("http://r.test/go?url=b", "http://bad.test/"), (urls[4], "http://bad.test/z")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = filter_urls(pages, spark.createDataFrame(links, "from_url string, to_url string"), [UrlRule("block", "bad.test/")]).collect()
    assert {r.page_id: r.verdict for r in got} == {0: "block", 1: "allow", 2: "block", 3: "allow", 4: "block"}
