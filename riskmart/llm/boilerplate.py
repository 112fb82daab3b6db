"""Remove boilerplate lines that repeat across a site's pages, such as menus, notices and footers.

Uses only built-in Spark functions. Counting shuffles line hashes rather than the lines themselves.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_join,
    array_union,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    explode_outer,
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    size,
    split,
    transform,
    trim,
    when,
    xxhash64,
)

from riskmart.llm.tables import row_struct
from riskmart.operators.joins import join_splitting_hot_keys
from riskmart.scratch import checkpoint

# Each line is an 8-byte hash and each host has at least one, so this caps the broadcast at tens of megabytes.
BROADCAST_LINE_LIMIT = 500_000

# HTML elements that start or end a line of text, and the entities that markup requires.
_BLOCK_TAGS = "article|aside|blockquote|br|dd|div|dt|footer|h[1-6]|header|hr|li|main|nav|p|pre|section|title|tr"
_HTML_ENTITIES = {
    "&nbsp;": " ",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&#x27;": "'",
    "&amp;": "&",
}


def url_host(url: Column | str) -> Column:
    """Extract the lowercase host from a URL, without user info or port. Return null if there is no host."""
    host = regexp_extract(
        lower(url),
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)",
        1,
    )
    return nullif(host, lit(""))


def html_to_text(html: Column | str) -> Column:
    """Convert HTML to text with one line per block, stripping tags, comments, scripts and styles. Preserve nulls."""
    hidden_pattern = r"!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z)"
    inline_pattern = rf"(?!/?(?:{_BLOCK_TAGS})\b)[/!?a-z][^<>]*>"
    text = regexp_replace(html, rf"(?is)<(?:{hidden_pattern}|{inline_pattern})", "")
    text = btrim(regexp_replace(text, r"(?:</?[A-Za-z][^<>]*>\s*+)++", "\n"), lit("\n"))
    for entity, character in _HTML_ENTITIES.items():
        text = replace(text, lit(entity), lit(character))
    return text


def _line_hash(line: Column) -> Column:
    return xxhash64(
        trim(when(line.endswith("\r"), rtrim(line, lit("\r"))).otherwise(line))
    )


def _boilerplate_by_host(
    pages: DataFrame, max_ratio: float, min_pages: int, count_copies: bool
) -> DataFrame:
    """Return the boilerplate line hashes for each host that has any.

    Regardless of host size, the number of hashes is below its mean lines per page divided by ``max_ratio``.
    """
    # Count the blank line once for every page, so the same aggregation yields the host's page count.
    blank_hash = xxhash64(lit(""))
    hashes = array_union(
        transform(split(coalesce("row.text", lit("")), "\n"), _line_hash),
        array(blank_hash),
    )
    hashed_pages = pages.select("host", hashes.alias("lines"))
    pages_to_count = hashed_pages if count_copies else hashed_pages.distinct()
    # The arrays are never empty. explode_outer only stops Spark from evaluating them twice to check that.
    line_counts = (
        pages_to_count.select("host", explode_outer("lines").alias("line"))
        .groupBy("host", "line")
        .count()
    )
    line_counts = checkpoint(line_counts.filter(col("count") >= min_pages))
    page_counts = line_counts.filter(col("line") == blank_hash).select(
        "host", col("count").alias("pages")
    )
    line_stats = join_splitting_hot_keys(
        line_counts.filter(col("line") != blank_hash), page_counts, ["host"]
    )
    frequent_lines = line_stats.filter(col("count") / col("pages") > max_ratio)
    return checkpoint(
        frequent_lines.groupBy("host").agg(collect_list("line").alias("boilerplate"))
    )


def drop_boilerplate(
    pages: DataFrame,
    host: Column | str,
    max_ratio: float = 0.02,
    min_pages: int = 3,
    broadcast_limit: int = BROADCAST_LINE_LIMIT,
    *,
    count_copies: bool = True,
) -> DataFrame:
    """Remove ``text`` lines found on more than ``max_ratio`` of a host's pages and on at least ``min_pages`` pages.

    Lines are split on line feeds and compared by 64-bit hash, ignoring surrounding spaces and a trailing carriage
    return. Blank lines are always kept. Every row counts as a page, including duplicates and rows without text,
    and pages with a null host are grouped as one host. Null text stays null; text that loses all its lines
    becomes empty.

    With ``count_copies=False``, a host's pages with the same distinct lines in the same order count as one page. A
    heavily duplicated article then keeps its text, so downstream deduplication can select one copy. Lines shared
    by many different versions of an article are still removed.

    Returns all rows and columns, plus ``n_lines`` (input line count, 0 for null or empty text) and ``n_dropped``,
    which replace any existing columns with those names. The boilerplate lookup is broadcast if it has at most
    ``broadcast_limit`` lines in total. Otherwise a shuffle join is used, with skewed hosts split across tasks.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must be above 0 and at most 1")
    row = row_struct(pages).dropFields("n_lines", "n_dropped").alias("row")
    keyed_pages = pages.select(xxhash64(host).alias("host"), row)
    host_boilerplate = _boilerplate_by_host(
        keyed_pages, max_ratio, min_pages, count_copies
    )
    if (
        host_boilerplate.agg(F.sum(size("boilerplate"))).first()[0] or 0
    ) <= broadcast_limit:
        joined = keyed_pages.join(broadcast(host_boilerplate), "host", "left")
    else:
        joined = join_splitting_hot_keys(
            keyed_pages, host_boilerplate, ["host"], "left"
        )

    with_lines = joined.withColumn(
        "lines", when(col("row.text") != "", split("row.text", "\n")).otherwise(array())
    )
    matched_hashes = array_intersect(
        transform("lines", _line_hash), coalesce("boilerplate", array())
    )
    with_matches = with_lines.withColumn("present", matched_hashes)
    content_lines = F.filter(
        "lines", lambda line: ~array_contains("present", _line_hash(line))
    )
    cleaned = with_matches.withColumn(
        "kept", when(size("present") > 0, content_lines).otherwise(col("lines"))
    )
    text = when(isnotnull("row.text"), array_join("kept", "\n"))
    return cleaned.withColumn("row", col("row").withField("text", text)).select(
        "row.*",
        size("lines").cast("long").alias("n_lines"),
        (size("lines") - size("kept")).cast("long").alias("n_dropped"),
    )
