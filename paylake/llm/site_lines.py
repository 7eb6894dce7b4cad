"""Line deduplication by site-relative frequency.

A menu, a footer or a licence line stands on a large share of one site's pages but may be rare in the corpus.  Each
line's page count is therefore divided by the number of pages of its own site.

Copies of a page are not further pages: a document that a site holds many times would otherwise look like boilerplate
from its first line to its last, and no copy would keep its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.staging import documents, stage

#: Hashes that stand for a page's text when near copies are looked for.
SAMPLE = 32


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _sample(text: Column) -> Column:
    """The least ``SAMPLE`` hashes of a text's passages, which texts with much in common largely share.

    The text is cut after words that end in certain letters, so that an edit changes only the cuts beside it, and two
    neighbouring pieces, of about seven words, are a passage.  Where such cuts are rare, as in other scripts, each
    character is a piece, and eight are a passage.
    """
    plain = F.lower(text)
    pieces = F.split(plain, r"[en]\s")

    def hashed(pieces: Column, length: int) -> Column:
        # the outer transform binds the pieces to a name, so that they are made once and not for each passage
        return F.transform(F.array(pieces), lambda p: F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(p) - length, F.lit(0))),
            lambda i: F.xxhash64(*[F.get(p, i + k) for k in range(length)])))[0]

    passages = F.when(F.length(plain) > 100 * F.size(pieces), hashed(F.split(plain, ""), 8)).otherwise(hashed(pieces, 2))
    return F.slice(F.sort_array(F.array_distinct(passages)), 1, SAMPLE)


def distinct_pages(docs: DataFrame, site: str, text: str) -> DataFrame:
    """One row for each different page of a site: ``_site``, its ``_lines`` as keys, and ``_weight``.

    Equal pages are one row.  Each of n near copies weighs about 1 / n, so that they count as one page together: n is
    the number of the site's pages that share all but the rarest quarter of its text.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line) != "")
    pages = docs.select(
        F.col(site).alias("_site"), F.array_distinct(F.transform(lines, _line_key)).alias("_lines"), _sample(F.col(text)).alias("_runs"))
    pages = stage(
        pages.groupBy("_site", F.xxhash64("_site", "_lines", "_runs").alias("_page"))
        .agg(F.first("_lines").alias("_lines"), F.first("_runs").alias("_runs")), "distinct-pages")
    runs = pages.select("_page", F.explode("_runs").alias("_run"), "_site").select("_page", F.xxhash64("_site", "_run").alias("_run"))
    shared = runs.groupBy("_run").agg(F.count("*").alias("_pages")).where("_pages > 1")
    copies = (
        runs.join(shared, "_run").groupBy("_page").agg(F.sort_array(F.collect_list("_pages")).alias("_shared"))
    )
    # runs that no other page has come first, and aren't in the list
    place = F.floor(F.size("_runs") / 4).cast("int") - (F.size("_runs") - F.size("_shared"))
    weight = F.when(place >= 0, 1 / F.get("_shared", place)).otherwise(1.0)
    return pages.join(copies, "_page", "left").select("_site", "_lines", F.coalesce(weight, F.lit(1.0)).alias("_weight"))


def site_boilerplate(docs: DataFrame, site: str, text: str, max_ratio: float, min_pages: int) -> DataFrame:
    """One row for each site that has boilerplate: ``_site`` and ``_boilerplate``, the keys of its frequent lines.

    A site can't have many: its pages hold so many lines on average, and each of these takes up ``max_ratio`` of them.
    """
    different = distinct_pages(docs, site, text)
    counts = (
        different.select("_site", "_weight", F.explode("_lines").alias("_line"))
        .groupBy("_site", "_line").agg(F.sum("_weight").alias("_with_line")).where(F.col("_with_line") >= min_pages)
    )
    pages = different.groupBy(F.col("_site").alias("_of")).agg(F.sum("_weight").alias("_pages"))
    return (
        counts.join(pages, F.col("_site").eqNullSafe(F.col("_of")))
        .where(F.col("_with_line") > max_ratio * F.col("_pages"))
        .groupBy("_site").agg(F.collect_set("_line").alias("_boilerplate"))
    )


def drop_site_boilerplate(
    docs: DataFrame, site: str = "source", text: str = "text", max_ratio: float = 0.05, min_pages: int = 5
) -> DataFrame:
    """``docs`` without the lines that more than ``max_ratio`` of their site's pages carry; adds ``lines_removed``.

    A line counts once a page, without the white space around it.  Blank lines are never boilerplate, nor are lines
    on fewer than ``min_pages`` pages, so that small sites keep their text.  Rows without a site form one site.  A
    NULL text stays NULL with 0 lines removed, and a text that is all boilerplate becomes empty.  Copies and near
    copies of a page count as one page.
    """
    # staged, so that the optimizer knows its size: it is broadcast only if that is below Spark's threshold
    frequent = stage(site_boilerplate(docs, site, text, max_ratio, min_pages), "site-boilerplate")
    joined = docs.drop("lines_removed").join(frequent, docs[site].eqNullSafe(frequent["_site"]), "left")
    return (
        joined.withColumn("_lines", F.split(text, "\n"))
        .withColumn("_kept", F.when(
            F.col("_boilerplate").isNull(), F.col("_lines")
        ).otherwise(F.filter("_lines", lambda line: ~F.array_contains("_boilerplate", _line_key(line)))))
        .withColumn(text, F.array_join("_kept", "\n"))
        .withColumn("lines_removed", F.coalesce(F.size("_lines") - F.size("_kept"), F.lit(0)))
        .drop("_site", "_boilerplate", "_lines", "_kept")
    )


def documents_without_site_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """All documents, each without the lines that are frequent in its source."""
    return drop_site_boilerplate(documents(spark, root))
