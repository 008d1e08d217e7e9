"""Drop lines that most pages of a site repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A line is boilerplate if at least this share of its site's pages, and this many pages, hold it.
MAX_SHARE = 0.3
MIN_PAGES = 3
# Elements whose content is never text, and elements that end a line.
HIDDEN = r"(?is)<(?:!--.*?--|(script|style|template|noscript)\b[^>]*>.*?</\1\s*)>"
BREAKS = r"(?i)</?(address|article|aside|blockquote|body|br|dd|div|dl|dt|footer|form|h[1-6]|head|header|hr|html|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>"
ENTITIES = (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&copy;", "©"),
            ("&middot;", "·"), ("&amp;", "&"))


def host_of(url: Column) -> Column:
    """The lower-case host of a URL, without user or port; NULL if it has none."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.lower(host), F.lit(""))


def page_lines(html: Column) -> Column:
    """The visible lines of a page, trimmed, without empty ones."""
    text = F.regexp_replace(F.coalesce(html, F.lit("")), HIDDEN, "\n")
    text = F.regexp_replace(F.regexp_replace(text, BREAKS, "\n"), r"<[^>]*>", "")
    for name, sign in ENTITIES:
        text = F.replace(text, F.lit(name), F.lit(sign))
    return F.filter(F.transform(F.split(text, r"[\r\n]+"), lambda line: F.trim(line)), lambda line: line != "")


def drop_site_lines(pages: DataFrame, max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """Drop lines that at least ``max_share`` of a site's pages hold, if those are ``min_pages`` or more.

    ``pages`` needs ``page_id``, ``url`` and ``html``. Returns ``page_id``,
    ``host``, ``n_lines``, ``n_dropped`` and ``text``, the lines kept. Pages
    without a host in their URL share no site and keep all lines; NULL and empty
    pages have none. How many lines a site can lose on a page's account is at most
    its mean number of lines divided by ``max_share``, so a site's list stays small.
    """
    lined = pages.select("page_id", host_of(F.col("url")).alias("host"), page_lines(F.col("html")).alias("lines"))
    named = lined.where("host is not null")
    held = (named.select("host", F.explode(F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line)))).alias("line"))
            .groupBy("host", "line").agg(F.count("*").alias("held")).where(F.col("held") >= min_pages))
    totals = named.groupBy("host").agg(F.count("*").alias("total"))
    common = (held.join(totals, "host").where(F.col("held") >= max_share * F.col("total"))
              .groupBy(F.col("host").alias("_host")).agg(F.collect_list("line").alias("_common")))
    marked = lined.join(common, F.col("host") == F.col("_host"), "left")
    kept = F.when(F.col("_common").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda line: ~F.array_contains("_common", F.xxhash64(line))))
    return (marked.withColumn("_kept", kept)
            .select("page_id", "host", F.size("lines").cast("bigint").alias("n_lines"),
                    (F.size("lines") - F.size("_kept")).cast("bigint").alias("n_dropped"),
                    F.array_join("_kept", "\n").alias("text")))
