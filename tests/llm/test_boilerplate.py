from collections import Counter

import pytest

from riskmart.llm import queries
from riskmart.llm.boilerplate import drop_boilerplate, html_to_text, url_host
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def reference_boilerplate_removal(
    pages: list[tuple], max_ratio: float, min_pages: int, count_copies: bool = True
) -> list[tuple]:
    """Remove boilerplate lines from (page_id, host, text) tuples in plain Python."""

    def normalize_line(line: str) -> str:
        return line.rstrip("\r").strip(" ")

    lines = [
        (host, tuple(dict.fromkeys(map(normalize_line, f"{text or ''}\n".split("\n")))))
        for _, host, text in pages
    ]
    counted_pages = lines if count_copies else set(lines)
    pages_per_host = Counter(host for host, _ in counted_pages)
    line_counts = Counter(
        (host, line) for host, page_lines in counted_pages for line in page_lines
    )
    boilerplate = {
        key
        for key, n in line_counts.items()
        if key[1] and n >= min_pages and n / pages_per_host[key[0]] > max_ratio
    }
    results = []
    for page_id, host, text in pages:
        lines = text.split("\n") if text else []
        content_lines = [
            line for line in lines if (host, normalize_line(line)) not in boilerplate
        ]
        results.append(
            (
                page_id,
                host,
                text and "\n".join(content_lines),
                len(lines),
                len(lines) - len(content_lines),
            )
        )
    return results


def make_site_pages() -> list[tuple]:
    """Build pages where one line appears on 40% of a small site but 4% of a large one, and another on exactly 20%."""
    large_site = [
        f"{generate_text(n, 5)}\n\n{'Sign in' if n < 4 else 'Share' if n < 24 else ' Home '}\r\nHome"
        for n in range(100)
    ]
    small_site = [
        f"{'Sign in' if n < 4 else generate_text(-n, 5)}\nagain {n}\nagain {n}\nagain {n}"
        for n in range(9)
    ] + ["Sign in"]
    texts_by_host = [
        ("large", large_site),
        ("small", small_site),
        (None, ["Menu\nx", "Menu\ny", "Menu"]),
    ]
    pages = [(host, text) for host, texts in texts_by_host for text in texts]
    return [
        (doc_id, text, "en", host) for doc_id, (host, text) in enumerate(pages)
    ] + make_edge_case_rows()


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_drops_lines_above_per_host_frequency_threshold(spark, broadcast_limit):
    docs = with_conflicting_columns(documents(spark, make_site_pages()))
    result = drop_boilerplate(
        docs.selectExpr("*", "7 AS n_lines"), "source", 0.2, 3, broadcast_limit
    )
    assert result.columns == [*docs.columns, "n_lines", "n_dropped"]
    expected = reference_boilerplate_removal(
        [(row[0], row[3], row[1]) for row in make_site_pages()], 0.2, 3
    )
    assert to_multiset(
        result.select("doc_id", "source", "text", "n_lines", "n_dropped")
    ) == to_multiset(expected)
    assert (
        expected[0][2].endswith("Sign in\r")
        and expected[5][2].endswith("Share\r")
        and expected[109][2] == ""
    )


def test_counting_duplicate_pages_once_keeps_content_and_drops_boilerplate(spark):
    article = f"{generate_text(900, 30)}\n{generate_text(901, 30)}"
    rows = make_site_pages() + [
        (5000 + i, f"Home\n{article}", "en", "large") for i in range(50)
    ]
    result = drop_boilerplate(
        documents(spark, rows), "source", 0.2, 3, count_copies=False
    )
    expected = reference_boilerplate_removal(
        [(row[0], row[3], row[1]) for row in rows], 0.2, 3, count_copies=False
    )
    assert to_multiset(
        result.select("doc_id", "source", "text", "n_lines", "n_dropped")
    ) == to_multiset(expected)
    assert {row[2] for row in expected[-50:]} == {article}


def test_extracts_host_from_url_and_text_from_html(spark):
    urls = [
        "HTTPS://user:x@WWW.Example.com:8080/a?b#c",
        "//example.org",
        "http://[::1]:80/",
        "no url",
        "",
        None,
    ]
    hosts = (
        spark.createDataFrame([(url,) for url in urls], "url string")
        .select(url_host("url"))
        .collect()
    )
    assert [row[0] for row in hosts] == [
        "www.example.com",
        "example.org",
        "[::1]",
        None,
        None,
        None,
    ]
    expected_by_html = {
        '<!DOCTYPE html><script>"</p>"</script><!-- <p>x --><P class="a">one <b>two</b></P> <p>1 &lt; 2<br/>3 < 4': (
            "one two\n1 < 2\n3 < 4"
        ),
        "<p>" * 20_000 + "deep<style>never closed": "deep",
        None: None,
    }
    html_df = spark.createDataFrame(
        [(html,) for html in expected_by_html], "html string"
    )
    assert dict(html_df.select("*", html_to_text("html")).collect()) == expected_by_html


def test_query_matches_reference_without_python_udfs(spark, corpus_dir):
    pages = queries.read_table(spark, corpus_dir, "pages").select(
        "page_id", url_host("url"), html_to_text("html")
    )
    result = queries.boilerplate_removal(spark, corpus_dir)
    expected = reference_boilerplate_removal(pages.collect(), 0.02, 3)
    assert to_multiset(result) == to_multiset(expected) and any(
        row[4] for row in expected
    )
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
    assert drop_boilerplate(documents(spark, []), "source").collect() == []
