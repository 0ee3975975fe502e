from pyspark.sql import functions as F

from newsprism.functions.html import parse_html, select
from newsprism.operators import extract


def test_resolve_url_rules(spark):
    df = spark.createDataFrame([("//h/a",), ("/a",), ("a",), ("http://x/y",), ("HTTP://x",)], "href string")
    out = [r[0] for r in df.select(extract.resolve_url(F.col("href"), F.lit("https://b"))).collect()]
    assert out == ["https://h/a", "https://b/a", "https://b/a", "http://x/y", "https://b/HTTP://x"]


def test_local_time_patterns():
    assert extract.find_local_time("10/12/2024 15:30", ["d/M/yyyy H:mm"]) == "2024-12-10 15:30:00"
    assert extract.find_local_time("31/2/2024 15:30", ["d/M/yyyy H:mm"]) is None
    assert extract.find_local_time("Thứ bảy, 3/3/2026 16:55 (GMT+7)", ["d/M/yyyy H:mm"]) == "2026-03-03 16:55:00"
    assert extract.find_local_time("not-a-date", ["dd/MM/yyyy HH:mm"]) is None
    assert extract.find_local_time("110/12/2024 15:30", ["dd/MM/yyyy HH:mm"]) is None


def test_publish_time_in_zone(spark):
    df = spark.createDataFrame([(None, "2024-12-10 15:30:00", None)], "time_attr_ms long, time_local string, meta_time_ms long")
    ms = df.select(extract.publish_time(df, F.lit("Asia/Ho_Chi_Minh"))).first()[0]
    assert ms == 1733819400000


def test_iso_meta_time():
    assert extract.iso_to_ms("2026-03-03T16:55:34+07:00") == 1772531734000
    assert extract.iso_to_ms("2026-03-03T16:55:34") is None


def test_dirty_html_tree():
    # Made-up page: unclosed paragraphs and a closing tag inside a script.
    root = parse_html('<div class="b k"><p>one<p>two</div><script>var t = "</p>";</script><p>three')
    assert [n.text() for n in select(root, "div.b p")] == ["one", "two"]
    assert [n.text() for n in select(root, "p")] == ["one", "two", "three"]
    assert select(root, "div > p")[0].text() == "one"


def test_article_id_md5(spark):
    df = spark.createDataFrame([("https://example.com/a-1.html",)], "url string")
    assert extract.assign_article_ids(df).first().id == "41357eb0cdc37ebe8cee0a753ab1cf44"


def test_site_dates_agree_with_iso_meta_tags(spark, sf001):
    """Two independent signals on each page: the site-format date and the ISO meta tag."""
    pages = spark.read.parquet(f"{sf001}/crawled_pages.parquet")
    rules = spark.read.parquet(f"{sf001}/site_rules.parquet")
    articles = extract.good_pages(pages, "article")
    parsed = extract.parse_pages(articles, rules).join(
        articles.select("page_id", "source").join(rules.select("source", "time_zone"), "source"), "page_id")
    local = F.unix_millis(F.to_utc_timestamp(F.to_timestamp("time_local", "yyyy-MM-dd HH:mm:ss"), F.col("time_zone")))
    both = parsed.select(F.coalesce("time_attr_ms", local).alias("site"), F.col("meta_time_ms").alias("meta")).filter(
        F.col("site").isNotNull() & F.col("meta").isNotNull())
    assert both.count() > 20
    assert both.filter(F.floor(F.col("site") / 60000) != F.floor(F.col("meta") / 60000)).count() == 0
