"""Judge URLs by host and path rules, then by a list of known URLs.

The list may be large. A blocked Bloom filter of it, of a fixed maximum size, is broadcast
and lets most unlisted URLs go at once; only the possible hits are joined with the list,
which removes the filter's false positives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolyard.llm.bloom import may_contain

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Query parameters that name a visit and not a page.
TRACKING = r"(^|&)(utm_[^=&]*|ref|fbclid|gclid)(=[^&]*)?(?=&|$)"
Rule = tuple[str, str, str]  # verdict, host, path


def host(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One spelling for URLs of the same page: no scheme, ``www.``, fragment, tracking or final slash."""
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, TRACKING, ""), "^&", "")
    page = F.concat(F.regexp_replace(host(url), r"^www\.", ""), F.regexp_replace(path(url), "/+$", ""))
    return F.when(query == "", page).otherwise(F.concat_ws("?", page, query))


def first_rule(of_host: Column, of_path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits, as ``host + path``, and its verdict; both null if none fits."""
    name = verdict = F.lit(None).cast("string")
    for says, at, under in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((of_host == at) | of_host.endswith("." + at)) & of_path.startswith(under)
        name, verdict = F.when(fits, at + under).otherwise(name), F.when(fits, says).otherwise(verdict)
    return name, verdict


def judge_urls(pages: DataFrame, rules: Sequence[Rule], blocked: DataFrame, key: str = "page_id",
               url: str = "url", blocked_url: str = "url") -> DataFrame:
    """Per page its host, path, the rule that fits it and the verdict, `allow` or `block`.

    Without a rule, a page is blocked if its canonical URL is that of a row of ``blocked``.
    Null URLs and those without ``://`` have an empty host and path and are never listed.
    Repeated rows of either table change nothing.
    """
    known = F.col(blocked_url).contains("://")
    listed = blocked.where(known).select(canonical(F.col(blocked_url)).alias("_listed")).distinct()
    possible = may_contain(listed, "_listed")
    name, verdict = first_rule(F.col("host"), F.col("path"), rules)
    judged = (
        pages.select(F.col(key), host(F.col(url)).alias("host"), path(F.col(url)).alias("path"), canonical(F.col(url)).alias("_url"))
        .withColumns({"rule": name, "_says": verdict})
        .withColumn("_maybe", F.col("_says").isNull() & (F.col("host") != "") & possible(F.coalesce("_url", F.lit(""))))
    )
    columns = [key, "host", "path", "rule"]
    clear = judged.where(~F.col("_maybe")).select(*columns, F.coalesce("_says", F.lit("allow")).alias("verdict"))
    checked = judged.where("_maybe").join(listed, F.col("_url") == F.col("_listed"), "left")
    return clear.unionByName(checked.select(*columns, F.when(F.col("_listed").isNull(), "allow").otherwise("block").alias("verdict")))
