"""From captured page bodies to landed product documents.

Products sit in a page as one-line JSON objects starting with
``{"_type":"PRODUCT"``. A fragment runs from that marker to the first ``}}``
on the same line, plus one more ``}`` when it follows directly; the rule does
not balance braces, so a product that ends in a single brace runs on into the
next one and the pair is rejected as invalid JSON. Matching is a built-in
``regexp_extract_all``; nothing leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricemart.functions import json as J
from pricemart.sources.pages import is_usable, page_manifest

# Product fragment: the marker in any ASCII letter case, then the fewest
# characters other than a line feed up to the first "}}", then one optional "}".
FRAGMENT_PATTERN = r'(?i)\{"_type":"product"[^\n]*?\}\}\}?'

PAGE_KEY = ("listing_id", "date_extracted", "page_no")


def fragments_of(html, pattern: str = FRAGMENT_PATTERN):
    return F.coalesce(F.regexp_extract_all(html, F.lit(pattern), F.lit(0)),
                      F.array().cast("array<string>"))


def extract_fragments(pages: DataFrame, pattern: str = FRAGMENT_PATTERN, keep: Sequence[str] = ()) -> DataFrame:
    """One row per fragment, numbered from 1 in page order within its capture."""
    return (pages.where(F.col("html").isNotNull())
            .select("capture_id", *keep, F.posexplode(fragments_of(F.col("html"), pattern)).alias("pos", "fragment"))
            .select("capture_id", *keep, (F.col("pos") + 1).cast("int").alias("fragment_no"), "fragment"))


def capture_summary(pages: DataFrame, pattern: str = FRAGMENT_PATTERN, with_validity: bool = False) -> DataFrame:
    """Per capture: page key, usability and fragment counts, computed beside the scan.

    ``with_validity`` also counts the fragments that parse as one JSON
    object, which costs a parse of every fragment.
    """
    frags = fragments_of(F.col("html"), pattern)
    n_valid = (F.size(F.filter(frags, lambda f: J.single_object(f).isNotNull())) if with_validity
               else F.lit(None)).cast("int")
    return pages.select(
        *PAGE_KEY, "capture_id", "captured_at",
        is_usable(pages).alias("usable"),
        F.size(frags).cast("int").alias("n_fragments"),
        n_valid.alias("n_valid"))


def choose_page_capture(pages: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """The capture ingestion uses per page and batch date.

    Latest usable capture (greatest captured_at, then capture_id), else the
    latest capture of any kind. A partial aggregate of a struct, so retries
    of a page combine before the shuffle.
    """
    s = summary if summary is not None else capture_summary(pages)
    pick = F.max(F.struct("usable", "captured_at", "capture_id", "n_fragments", "n_valid"))
    return (s.groupBy(*PAGE_KEY)
            .agg(pick.alias("c"), F.count(F.lit(1)).alias("n_captures"))
            .select(*PAGE_KEY, F.col("c.capture_id").alias("capture_id"),
                    F.col("c.usable").alias("usable"), "n_captures",
                    F.col("c.n_fragments").alias("n_fragments"),
                    F.col("c.n_valid").alias("n_valid")))


def pagination_cutoff(chosen: DataFrame) -> DataFrame:
    """Pages before the first page without fragments, per listing and batch date.

    A page p >= 1 is kept when pages 1..p all have a chosen capture with at
    least one fragment, i.e. when p equals the running count of such pages.
    A page with no fragment -- an error page included -- cuts off the rest.
    """
    positive = chosen.where((F.col("page_no") >= 1) & (F.col("n_fragments") > 0))
    w = Window.partitionBy("listing_id", "date_extracted").orderBy("page_no")
    return (positive.withColumn("running", F.row_number().over(w))
            .where(F.col("page_no") == F.col("running"))
            .select(*PAGE_KEY, "capture_id", "n_fragments", "n_valid"))


def parse_fragments(fragments: DataFrame) -> DataFrame:
    """Adds ``document`` (VARIANT or null), ``valid`` and the document's ``product_id``."""
    doc = J.single_object(F.col("fragment"))
    return (fragments.withColumn("document", doc)
            .withColumn("valid", F.col("document").isNotNull())
            .withColumn("product_id", J.as_int(J.get(F.col("document"), "id"))))


def document_id(batch_date, capture_id, fragment_no):
    """24 hex characters, stable for the same batch, capture and position."""
    key = F.concat_ws("|", batch_date.cast("string"), capture_id.cast("string"), fragment_no.cast("string"))
    return F.substring(F.md5(key), 1, 24)


def page_yield(pages: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Per listing and batch date: captures, pages, kept pages, fragments and valid documents."""
    s = summary if summary is not None else capture_summary(pages, with_validity=True)
    kept = pagination_cutoff(choose_page_capture(pages, s))
    kept_stats = (kept.groupBy("listing_id", "date_extracted")
                  .agg(F.count(F.lit(1)).alias("n_kept"),
                       F.sum("n_fragments").alias("n_fragments"),
                       F.sum("n_valid").alias("n_valid")))
    base = (s.groupBy("listing_id", "date_extracted")
            .agg(F.count(F.lit(1)).alias("n_captures"),
                 F.countDistinct("page_no").alias("n_pages"),
                 F.max(F.col("captured_at").cast("timestamp_ntz")).alias("last_captured_at")))
    out = base.join(kept_stats, ["listing_id", "date_extracted"], "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "listing_id", "date_extracted", "n_captures", "n_pages",
        F.coalesce(F.col("n_kept").cast("bigint"), zero).alias("n_kept"),
        F.coalesce(F.col("n_fragments").cast("bigint"), zero).alias("n_fragments"),
        F.coalesce(F.col("n_valid").cast("bigint"), zero).alias("n_valid"),
        (F.coalesce(F.col("n_fragments").cast("bigint"), zero)
         - F.coalesce(F.col("n_valid").cast("bigint"), zero)).alias("n_rejected"),
        "last_captured_at")


def manifest_coverage(listings: DataFrame, pages: DataFrame) -> DataFrame:
    """Every manifest page of every listing and batch date, with what its chosen capture gave.

    A listing counts on a date if it is active or was captured on it; one
    without manifest pages has a row with a null page. ``end_page`` is the
    first page that was fetched well and held no product: the listing's end.
    Pages before it without a usable capture are ``lost``.
    """
    dates = pages.agg(F.collect_set("date_extracted")).scalar()  # one per batch
    crawled = (listings.where("active").select("listing_id", F.explode(dates).alias("date_extracted"))
               .unionByName(pages.join(listings, "listing_id", "left_semi").select("listing_id", "date_extracted")).distinct())
    chosen = choose_page_capture(pages).drop("n_valid")
    rows = (crawled.join(page_manifest(listings).dropDuplicates(["listing_id", "page_no"]), "listing_id", "left")
            .join(chosen, list(PAGE_KEY), "left"))
    usable = F.coalesce("usable", F.lit(False))
    end = F.min(F.when(usable & (F.col("n_fragments") == 0), F.col("page_no"))).over(Window.partitionBy("listing_id", "date_extracted"))
    return rows.withColumn("end_page", end).select(
        *PAGE_KEY, "url", "end_page", F.col("capture_id").isNotNull().alias("captured"),
        (F.col("page_no").isNotNull() & ~usable & (F.col("end_page").isNull() | (F.col("page_no") < F.col("end_page")))).alias("lost"))


def listing_coverage(coverage: DataFrame) -> DataFrame:
    """Per listing and batch date: pages never captured, and whether the crawl was short or only the listing."""
    return (coverage.groupBy("listing_id", "date_extracted")
            .agg(F.count("page_no").alias("n_manifest"), F.count_if(F.col("page_no").isNotNull() & ~F.col("captured")).alias("n_never_captured"),
                 F.max("end_page").alias("end_page"), F.count_if("lost").alias("n_lost"))
            .withColumn("short_crawl", F.col("n_lost") > 0))


def reject_reason(fragment) -> F.Column:
    """Why a fragment is not exactly one JSON object.

    Brackets outside strings are followed from left to right, keeping the
    closing ones still owed. After a complete object, more closing braces mean
    ``trailing_brace`` and other text ``run_on``. Otherwise the text is
    ``truncated`` if it parses once its open string and brackets are closed,
    else ``malformed``.
    """
    marks = F.regexp_replace(F.regexp_replace(fragment, r'(?s)"(?:[^"\\]|\\.)*+(?:"|\z)', "x"), r"\s+|(?<=[^{}\[\]\s])[^{}\[\]\s]+", "")
    start = F.struct(F.lit("").alias("owed"), F.lit(False).alias("done"), F.lit(False).alias("more"))

    def follow(at, c):
        owed = (F.when(c == "{", F.concat(F.lit("}"), at["owed"])).when(c == "[", F.concat(F.lit("]"), at["owed"]))
                .when(c.isin("}", "]"), F.substring(at["owed"], 2, 2**31 - 1)).otherwise(at["owed"]))
        return F.when(at["done"], F.struct(at["owed"].alias("owed"), F.lit(True).alias("done"), (at["more"] | (c != "}")).alias("more"))).otherwise(
            F.struct(owed.alias("owed"), (owed == "").alias("done"), F.lit(False).alias("more")))

    end = F.aggregate(F.filter(F.split(marks, ""), lambda c: c != ""), start, follow)
    closed = lambda text: J.single_object(F.concat(fragment, F.lit(text), end["owed"])).isNotNull()
    return (F.when(F.try_parse_json(fragment).isNotNull(), F.when(end["more"], "run_on").otherwise("trailing_brace"))
            .when(closed("") | closed('"') | closed('":0'), "truncated").otherwise("malformed"))


def reject_reasons(pages: DataFrame, pattern: str = FRAGMENT_PATTERN) -> DataFrame:
    """Rejected fragments and the captures that hold them, by listing, batch date and reason."""
    rejected = F.filter(fragments_of(F.col("html"), pattern), lambda f: J.single_object(f).isNull())
    return (pages.select("listing_id", "date_extracted", "capture_id", F.explode(rejected).alias("fragment"))
            .groupBy("listing_id", "date_extracted", "capture_id", reject_reason(F.col("fragment")).alias("reason")).count()
            .groupBy("listing_id", "date_extracted", "reason")
            .agg(F.sum("count").alias("n_fragments"), F.count_distinct("capture_id").alias("n_captures")))


def kept_fragments(pages: DataFrame, batch_dates, pattern: str = FRAGMENT_PATTERN,
                   keep: Sequence[str] = ("date_extracted",)) -> DataFrame:
    """Parsed fragments of the kept pages of one or more batch dates; ``None`` means all.

    The page scan is filtered to the batch dates (pushed into Parquet).
    Fragments are extracted beside the scan and only then joined to the kept
    captures, so no page body is shuffled. The join is an inner one: Spark
    would move a semi-join below the extraction.
    """
    dates = list(batch_dates) if isinstance(batch_dates, (list, tuple, set)) else [batch_dates]
    day = pages if batch_dates is None else pages.where(F.col("date_extracted").isin([F.lit(d).cast("date") for d in dates]))
    kept = pagination_cutoff(choose_page_capture(day, capture_summary(day, pattern))).select("capture_id")
    return parse_fragments(extract_fragments(day, pattern, keep).join(kept.distinct(), "capture_id"))


def land_documents(pages: DataFrame, batch_dates, pattern: str = FRAGMENT_PATTERN) -> DataFrame:
    """Valid documents of kept pages with a stable document id and their batch date."""
    parsed = kept_fragments(pages, batch_dates, pattern).where(F.col("valid"))
    return landed(parsed)


def landed(valid_fragments: DataFrame) -> DataFrame:
    return valid_fragments.select(
        "capture_id", "fragment_no", "product_id", "date_extracted",
        document_id(F.col("date_extracted"), F.col("capture_id"), F.col("fragment_no")).alias("doc_id"),
        "document")


# Reference SQL (DuckDB dialect, tables as views under their names). DuckDB's
# RE2 engine reads the fragment pattern the same way as Java's.

_PATTERN_SQL = "'" + FRAGMENT_PATTERN.replace("'", "''") + "'"

_VALID_SQL = "(starts_with({0}, '{{') AND COALESCE(CASE WHEN json_valid({0}) THEN json_type({0}) = 'OBJECT' END, false))"

_ID_SQL = """CASE json_type({0}, '$.id')
      WHEN 'BIGINT' THEN TRY_CAST(json_extract_string({0}, '$.id') AS INTEGER)
      WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string({0}, '$.id') AS INTEGER)
      WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string({0}, '$.id'), '-?[0-9]+')
                               THEN TRY_CAST(json_extract_string({0}, '$.id') AS INTEGER) END END"""

_CAPTURES_SQL = f"""
  SELECT *, COALESCE(http_status = 200, false) AND html IS NOT NULL AS usable,
         COALESCE(len(regexp_extract_all(html, {_PATTERN_SQL}, 0)), 0) AS n,
         ROW_NUMBER() OVER (PARTITION BY listing_id, date_extracted, page_no
                            ORDER BY COALESCE(http_status = 200, false) AND html IS NOT NULL DESC,
                                     captured_at DESC, capture_id DESC) AS rn,
         COUNT(*) OVER (PARTITION BY listing_id, date_extracted, page_no) AS n_captures
  FROM listing_pages
"""

CHOOSE_PAGE_CAPTURE_SQL = f"""
SELECT listing_id, date_extracted, page_no, capture_id, usable, CAST(n_captures AS BIGINT) AS n_captures
FROM ({_CAPTURES_SQL}) WHERE rn = 1
"""

EXTRACT_FRAGMENTS_SQL = f"""
WITH m AS (SELECT capture_id, regexp_extract_all(html, {_PATTERN_SQL}, 0) AS f
           FROM listing_pages WHERE html IS NOT NULL)
SELECT capture_id, CAST(i AS INT) AS fragment_no, f[i] AS fragment FROM m, generate_series(1, len(f)) AS g(i)
"""

_KEPT_SQL = f"""
  WITH ch AS (SELECT * FROM ({_CAPTURES_SQL}) WHERE rn = 1),
       keys AS (SELECT listing_id, date_extracted, MAX(page_no) AS mx FROM ch GROUP BY 1, 2),
       stop AS (SELECT k.listing_id, k.date_extracted, MIN(g.p) AS s
                FROM keys k, generate_series(1, GREATEST(k.mx, 0) + 1) AS g(p)
                WHERE NOT EXISTS (SELECT 1 FROM ch c WHERE c.listing_id = k.listing_id
                                  AND c.date_extracted = k.date_extracted AND c.page_no = g.p AND c.n > 0)
                GROUP BY 1, 2)
  SELECT ch.* FROM ch JOIN stop USING (listing_id, date_extracted) WHERE ch.page_no >= 1 AND ch.page_no < stop.s
"""

PAGINATION_CUTOFF_SQL = f"""
SELECT listing_id, date_extracted, page_no, capture_id, CAST(n AS INT) AS n_fragments FROM ({_KEPT_SQL})
"""

PARSE_FRAGMENTS_SQL = f"""
WITH f AS ({EXTRACT_FRAGMENTS_SQL})
SELECT capture_id, fragment_no, {_VALID_SQL.format('fragment')} AS valid,
       CASE WHEN {_VALID_SQL.format('fragment')} THEN {_ID_SQL.format('fragment')} END AS product_id
FROM f
"""

PAGE_YIELD_REPORT_SQL = f"""
WITH kept AS ({_KEPT_SQL}),
     frag AS (SELECT k.listing_id, k.date_extracted, u.f
              FROM kept k, unnest(regexp_extract_all(k.html, {_PATTERN_SQL}, 0)) AS u(f)),
     ks AS (SELECT listing_id, date_extracted, COUNT(*) AS n_kept FROM kept GROUP BY 1, 2),
     fs AS (SELECT listing_id, date_extracted, COUNT(*) AS n_fragments,
                   COUNT(*) FILTER (WHERE {_VALID_SQL.format('f')}) AS n_valid FROM frag GROUP BY 1, 2),
     base AS (SELECT listing_id, date_extracted, COUNT(*) AS n_captures, COUNT(DISTINCT page_no) AS n_pages,
                     MAX(captured_at) AS last_captured_at FROM listing_pages GROUP BY 1, 2)
SELECT b.listing_id, b.date_extracted, CAST(b.n_captures AS BIGINT) AS n_captures, CAST(b.n_pages AS BIGINT) AS n_pages,
       CAST(COALESCE(ks.n_kept, 0) AS BIGINT) AS n_kept, CAST(COALESCE(fs.n_fragments, 0) AS BIGINT) AS n_fragments,
       CAST(COALESCE(fs.n_valid, 0) AS BIGINT) AS n_valid,
       CAST(COALESCE(fs.n_fragments, 0) - COALESCE(fs.n_valid, 0) AS BIGINT) AS n_rejected, b.last_captured_at
FROM base b LEFT JOIN ks USING (listing_id, date_extracted) LEFT JOIN fs USING (listing_id, date_extracted)
"""
