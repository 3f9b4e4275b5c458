"""Test boilerplate removal against hand-computed results and reference line counts. All pages are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from stagebook.llm import queries
from stagebook.llm.html_text import host_of, visible_text
from stagebook.llm.line_dedup import boilerplate_lines, drop_boilerplate
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import bag

PAGES_SCHEMA = "page_id bigint, host string, text string"


def evaluate_expression(spark, expression, inputs):
    df = spark.createDataFrame([(value,) for value in inputs], "given string")
    return dict(df.select("given", expression(F.col("given"))).collect())


def test_extracts_host_from_url(spark):
    examples = {
        "https://user:pw@WWW.Example.com.:8080/a@b?c": "www.example.com",
        "//example.org#top": "example.org",
        "http://[::1]/": "[::1]",
        "not a url": None,
        None: None,
    }
    assert evaluate_expression(spark, host_of, examples) == examples


def test_extracts_visible_text_from_html(spark):
    examples = {
        '<P>One <b>two</b><br/>three</p><script>x = "</p>"</script><!-- <p>no --> <li> four ': "One two\nthree\nfour",
        "&lt;p&gt; &amp;amp; &eacute;&#233;&#x1F3AD;": "<p> &amp; éé🎭",
        "&nope; &#0; &#xD800; R&D &": "&nope; &#0; &#xD800; R&D &",
        "1 < 2 <picture>kept</picture><style>never closed": "1 < 2 kept",
        "": "",
        None: None,
    }
    assert evaluate_expression(spark, visible_text, examples) == examples


def test_drops_lines_above_per_host_frequency_threshold(spark, as_if_huge):
    long_page = "\n".join(f"line {number}" for number in range(20_000))
    pages = [
        (1, "a", "Menu\nhalf\n\nown\nown\nown"),
        (2, "a", "  Menu\r\nhalf\n\nMenu"),
        (3, "a", "Menu\n\n"),
        (None, "a", None),
        (5, "b", "Menu"),
        (6, "b", ""),
        *[(7, None, "Menu")] * 2,
        *[(8, "c", long_page)] * 2,
    ]
    pages_df = with_conflicting_columns(spark.createDataFrame(pages, PAGES_SCHEMA))
    rows = drop_boilerplate(pages_df, ratio=0.5, min_pages=2).collect()
    assert bag(
        (row.page_id, row.text, row.n_lines, row.n_dropped) for row in rows
    ) == bag(
        [
            (1, "half\n\nown\nown\nown", 6, 1),
            (2, "half\n", 4, 2),
            (3, "\n", 3, 1),
            (None, None, 0, 0),
            (5, "Menu", 1, 0),
            (6, "", 0, 0),
            *[(7, "Menu", 1, 0)] * 2,
            *[(8, "", 20_000, 20_000)] * 2,
        ]
    )
    assert_conflicting_columns_preserved(rows)
    host_a_boilerplate_df = boilerplate_lines(
        pages_df.where("host = 'a'"), ratio=0.5, min_pages=2
    )
    assert bag(host_a_boilerplate_df.select("n_pages", "host_pages")) == bag([(3, 4)])


def test_empty_table_and_invalid_ratio(spark):
    assert drop_boilerplate(spark.createDataFrame([], PAGES_SCHEMA)).isEmpty()
    with pytest.raises(ValueError):
        drop_boilerplate(spark.createDataFrame([], PAGES_SCHEMA), ratio=0)


def test_query_matches_reference_without_python_udfs(spark, sample_dir):
    pages_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    pages = pages_df.select(
        "page_id", host_of(F.col("url")), visible_text(F.col("html"))
    ).collect()
    pages_per_host = Counter(host for _, host, _ in pages)
    pages_per_line = Counter(
        (host, line) for _, host, text in pages for line in set(text.split("\n"))
    )
    boilerplate = {
        (host, line)
        for (host, line), count in pages_per_line.items()
        if count >= 3 and count / pages_per_host[host] > 0.1
    }
    expected = [
        (
            page_id,
            "\n".join(
                line for line in text.split("\n") if (host, line) not in boilerplate
            ),
        )
        for page_id, host, text in pages
    ]
    result_df = queries.pages_without_boilerplate(spark, sample_dir)
    assert boilerplate and bag(result_df.select("page_id", "text")) == bag(expected)
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
