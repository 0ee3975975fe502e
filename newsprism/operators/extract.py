"""Article and link extraction from a table of fetched pages, driven by per-site rules.

Site rules are data (one row per site), so one job serves every site. Pages
are joined to the rules table (one row per site and promised not to grow, so
it is broadcast), parsed once each in ``mapInPandas``, and everything after
the parse -- URL resolution, link filters, de-duplication, ids, time-zone
conversion -- is Spark built-ins.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsprism.functions.html import meta_content, parse_html, select

_PARSED_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("hrefs", T.ArrayType(T.StringType())),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("imageUrl", T.StringType()),
    T.StructField("time_attr_ms", T.LongType()),
    T.StructField("time_local", T.StringType()),
    T.StructField("meta_time_ms", T.LongType()),
])

# Date pattern letters: d, M, H take one or two digits; dd, MM, HH, mm, ss two; yyyy four.
_FIELD_PATTERNS = [("yyyy", r"(?P<y>\d{4})"), ("MM", r"(?P<M>\d{2})"), ("dd", r"(?P<d>\d{2})"),
                   ("HH", r"(?P<H>\d{2})"), ("mm", r"(?P<m>\d{2})"), ("ss", r"(?P<s>\d{2})"),
                   ("M", r"(?P<M>\d{1,2})"), ("d", r"(?P<d>\d{1,2})"), ("H", r"(?P<H>\d{1,2})")]


def date_pattern_regex(fmt: str) -> re.Pattern:
    """Regular expression for a date pattern; other characters are literal; no digit may touch the match."""
    out, i = [], 0
    while i < len(fmt):
        for token, regex in _FIELD_PATTERNS:
            if fmt.startswith(token, i):
                out.append(regex)
                i += len(token)
                break
        else:
            out.append(re.escape(fmt[i]))
            i += 1
    return re.compile(r"(?<!\d)" + "".join(out) + r"(?!\d)")


def find_local_time(text: str | None, formats: list[str]) -> str | None:
    """``yyyy-MM-dd HH:mm:ss`` of the leftmost valid match of the first format that yields one."""
    if not text:
        return None
    for fmt in formats or []:
        m = date_pattern_regex(fmt).search(text)
        if not m:
            continue
        g = m.groupdict()
        try:
            value = dt.datetime(int(g["y"]), int(g["M"]), int(g["d"]), int(g.get("H") or 0),
                                int(g.get("m") or 0), int(g.get("s") or 0))
        except (KeyError, ValueError, TypeError):
            continue
        return value.strftime("%Y-%m-%d %H:%M:%S")
    return None


def iso_to_ms(text: str | None) -> int | None:
    """Epoch ms of an ISO-8601 time with offset; None when missing, invalid or without offset."""
    if not text:
        return None
    try:
        value = dt.datetime.fromisoformat(text.strip().replace("Z", "+00:00"))
    except ValueError:
        return None
    if value.tzinfo is None:
        return None
    return int(value.timestamp() * 1000)


def _first_text(nodes) -> str | None:
    return nodes[0].text() if nodes else None


def _joined_text(nodes) -> str | None:
    texts = [n.text() for n in nodes]
    texts = [t for t in texts if t]
    return " ".join(texts) if texts else None


def parse_page(row: dict) -> dict:
    """All fields one page can give, from a single parse."""
    root = parse_html(row["html"])
    out = {"page_id": row["page_id"]}
    if row["fetch_kind"] == "listing":
        out["hrefs"] = [a.attrs["href"] for a in select(root, row["link_selector"]) if a.tag == "a" and "href" in a.attrs]
        return out
    out["title"] = _joined_text(select(root, row["title_selector"]))
    out["description"] = _joined_text(select(root, row["description_selector"]))
    out["content"] = _joined_text(select(root, row["content_selector"]))
    out["author"] = _first_text(select(root, row["author_selector"]))
    crumbs = select(root, row["category_selector"])
    crumb = row["category_crumb"]
    out["category"] = crumbs[crumb - 1].text() or None if crumb and 0 < crumb <= len(crumbs) else None
    keywords = meta_content(root, "keywords")
    out["tags"] = [t.strip() for t in keywords.split(",") if t.strip()] if keywords else None
    out["imageUrl"] = meta_content(root, "og:image")
    times = select(root, row["time_selector"])
    attr = row["time_attribute"]
    if times:
        el = times[0]
        if attr == "datetime":
            out["time_attr_ms"] = iso_to_ms(el.attrs.get("datetime"))
        source = el.attrs.get(attr) if attr and attr != "datetime" else el.text()
        out["time_local"] = find_local_time(source, list(row["time_formats"]) if row["time_formats"] is not None else [])
    out["meta_time_ms"] = iso_to_ms(meta_content(root, "article:published_time"))
    return out


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [f.name for f in _PARSED_SCHEMA.fields]
    for pdf in batches:
        rows = [parse_page(r) for r in pdf.to_dict("records")]
        yield pd.DataFrame([{c: r.get(c) for c in columns} for r in rows], columns=columns)


RULE_COLUMNS = ["link_selector", "title_selector", "description_selector", "content_selector", "author_selector",
                "category_selector", "category_crumb", "time_selector", "time_attribute", "time_formats"]


def good_pages(pages: DataFrame, kind: str) -> DataFrame:
    """Successful fetches (status 200, html present) of one kind."""
    return pages.filter((F.col("fetch_kind") == kind) & (F.col("http_status") == 200) & F.col("html").isNotNull())


def with_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Pages joined to their site's rules (the rules table has one row per site)."""
    return pages.join(F.broadcast(rules), "source")


def parse_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """One parse per page: anchors for listings, article fields and time candidates for articles."""
    joined = with_rules(pages, rules).select("page_id", "fetch_kind", "html", *RULE_COLUMNS)
    return joined.mapInPandas(_parse_batches, _PARSED_SCHEMA)


def resolve_url(href: Column, base: Column) -> Column:
    """``http...`` unchanged; ``//`` gets ``https:``; ``/`` is appended to base; else base + '/' + href."""
    return (F.when(href.startswith("http"), href)
            .when(href.startswith("//"), F.concat(F.lit("https:"), href))
            .when(href.startswith("/"), F.concat(base, href))
            .otherwise(F.concat(base, F.lit("/"), href)))


def page_anchors(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Every anchor href under the link selector of each listing page, 1-based in document order."""
    listings = good_pages(pages, "listing")
    parsed = parse_pages(listings, rules)
    return (parsed.select("page_id", F.posexplode("hrefs").alias("pos", "href"))
            .withColumn("pos", (F.col("pos") + 1).cast("int")))


def resolve_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    anchors = page_anchors(pages, rules)
    base = pages.select("page_id", "source").join(F.broadcast(rules.select("source", "host")), "source")
    return (anchors.join(base, "page_id")
            .select("page_id", "pos", "href", resolve_url(F.col("href"), F.concat(F.lit("https://"), F.col("host"))).alias("url")))


def extract_links(pages: DataFrame, rules: DataFrame, limit: int = 50) -> DataFrame:
    """Article links per listing page: resolved (unless the site says not to), filtered by the
    site's link pattern, first occurrence of each URL, first ``limit`` in document order."""
    anchors = page_anchors(pages, rules)
    site = pages.select("page_id", "source").join(
        F.broadcast(rules.select("source", "host", "link_pattern", "resolve_links")), "source")
    resolved = anchors.join(site, "page_id").withColumn(
        "url", F.when(F.col("resolve_links"), resolve_url(F.col("href"), F.concat(F.lit("https://"), F.col("host"))))
        .otherwise(F.col("href")))
    kept = resolved.filter(F.expr("url RLIKE link_pattern"))
    first = kept.groupBy("page_id", "url").agg(F.min("pos").alias("first_pos"))
    w = Window.partitionBy("page_id").orderBy("first_pos")
    return (first.withColumn("pos", F.row_number().over(w)).filter(F.col("pos") <= limit)
            .select("page_id", F.col("pos").cast("int"), "url"))


def publish_time(parsed: DataFrame, zone: Column) -> Column:
    """Attribute time, else site-format local time in the site's zone, else the ISO meta tag (epoch ms)."""
    local = F.unix_millis(F.to_utc_timestamp(F.to_timestamp(F.col("time_local"), "yyyy-MM-dd HH:mm:ss"), zone))
    return F.coalesce(F.col("time_attr_ms"), local, F.col("meta_time_ms"))


def extract_articles(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Article rows from article pages; pages without title or content are dropped."""
    articles = good_pages(pages, "article")
    parsed = parse_pages(articles, rules)
    meta = articles.select("page_id", "source", "url", "fetched_at").join(
        F.broadcast(rules.select("source", "time_zone")), "source")
    out = parsed.join(meta, "page_id").withColumn("publishTime", publish_time(parsed, F.col("time_zone")))
    out = out.filter(F.col("title").isNotNull() & (F.col("title") != "") & F.col("content").isNotNull() & (F.col("content") != ""))
    return out.select("page_id", F.md5(F.encode("url", "UTF-8")).alias("id"), "url", "title", "description", "content",
                      "author", "source", "category", "tags", "imageUrl", "publishTime",
                      F.unix_millis("fetched_at").alias("crawlTime"))


def parse_publish_times(pages: DataFrame, rules: DataFrame) -> DataFrame:
    articles = good_pages(pages, "article")
    parsed = parse_pages(articles, rules)
    zones = articles.select("page_id", "source").join(F.broadcast(rules.select("source", "time_zone")), "source")
    return parsed.join(zones, "page_id").select("page_id", publish_time(parsed, F.col("time_zone")).alias("publish_time"))


def assign_article_ids(df: DataFrame) -> DataFrame:
    """``id`` = lowercase hex MD5 of the URL's UTF-8 bytes, exactly as stored."""
    return df.withColumn("id", F.md5(F.encode("url", "UTF-8")))
