"""Extract the main text of web pages using per-host wrapper induction.

Each task aligns its own pages into partial wrappers, which are then merged in two stages. This
spreads a large host across tasks and avoids shuffling pages during wrapper inference.
"""

import functools
import itertools
import json
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_agg,
    col,
    concat_ws,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from tallygate.llm.articles import Rule, extract_blocks, build_extraction_rules
from tallygate.llm.batches import (
    Batches,
    map_batches,
    map_large_groups,
    slice_batches,
    sanitize_text,
    apply_arrow_udf,
)
from tallygate.llm.markup import names_in, parse
from tallygate.llm.rows import unique_column_name
from tallygate.llm.wrappers import TEMPLATE_PAGES, Pattern
from tallygate.operators.joins import lookup_join
from tallygate.scratch import materialize

# If a host's wrapper exceeds this size, it is rebuilt without the names that few of its pages use.
MAX_PATTERNS = 2000

_COMMON_NAME_FRACTION = 0.01
_HOST_BATCH_SIZE = 256
_MERGING_TASKS_PER_HOST = 16
_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
_PARTIAL_WRAPPER_SCHEMA = "host string, wrapper string"
_NAME_COUNTS_SCHEMA = "host string, name string, pages long"
_WRAPPER_SUMMARY_SCHEMA = "struct<pages: long, expression: string, rules: string>"
_BYTES_PER_ROW = 64


def infer_wrappers(
    pages: DataFrame,
    max_patterns: int = MAX_PATTERNS,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return a materialized table of per-host wrappers: `host`, `pages`, `expression` and `rules`.

    All pages with a host are used, and each of those hosts gets a wrapper. If a wrapper would
    exceed `max_patterns`, rare names such as post slugs are dropped from the labels so that their
    elements align. `names` then lists the retained names; otherwise it is null. A wrapper that
    still exceeds the limit is not truncated.
    """
    html_df = pages.select(_extract_host(url_column), sanitize_text(html_column)).toDF(
        "host", "html"
    )
    html_df = html_df.filter("host != '' AND html != ''")
    no_name_filter = lit(None).cast("string")
    wrappers = _build_wrappers(
        html_df.withColumn("names", no_name_filter), max_patterns
    )
    wrappers = materialize(wrappers.withColumn("names", no_name_filter))
    oversized_hosts = wrappers.filter(isnull("rules")).select("host")
    if oversized_hosts.isEmpty():
        return wrappers
    names_df = materialize(_find_common_names(_join_hosts(html_df, oversized_hosts)))
    rebuilt_wrappers = _build_wrappers(
        _join_hosts(html_df, names_df), max_patterns=None
    ).join(names_df, "host")
    return materialize(
        wrappers.filter(isnotnull("rules")).unionByName(rebuilt_wrappers)
    )


def extract_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Add a `text` column with each page's full article, minus boilerplate, markup and comments.

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    separated by a blank line. By default, `wrappers` is inferred from `pages`. If a page has no
    wrapper (e.g. its URL is null), one is inferred from that page alone. Null pages, empty pages
    and pages without an article produce an empty string. Duplicate rows produce identical text.
    """
    if wrappers is None:
        wrappers = infer_wrappers(pages, url_column=url_column, html_column=html_column)
    host_column, rules_column, names_column = (
        unique_column_name(pages, name) for name in ("host", "rules", "names")
    )
    rules_df = wrappers.select("host", "rules", "names").toDF(
        host_column, rules_column, names_column
    )
    joined_df = _join_hosts(
        pages.withColumn(host_column, _extract_host(url_column)), rules_df, "left"
    )
    page = struct(
        sanitize_text(html_column).alias("html"),
        col(rules_column).alias("rules"),
        col(names_column).alias("names"),
    )
    text = apply_arrow_udf(_extract_main_texts, page, "string")
    return joined_df.withColumn("text", text).drop(
        host_column, rules_column, names_column
    )


def _extract_host(url_column: str) -> Column:
    return lower(regexp_extract(sanitize_text(url_column), _HOST_PATTERN, 1))


def _join_hosts(df: DataFrame, hosts_df: DataFrame, how: str = "inner") -> DataFrame:
    """Join a materialized lookup table with one row per host. Its first column is the join key."""
    row_bytes = octet_length(concat_ws("", *hosts_df.columns)) + _BYTES_PER_ROW
    total_bytes = hosts_df.agg(F.sum(row_bytes)).first()[0] or 0
    return lookup_join(df, hosts_df, hosts_df.columns[:1], total_bytes, how)


def _build_wrappers(html_df: DataFrame, max_patterns: int | None) -> DataFrame:
    """Build one wrapper per host from the `host`, `html` and `names` columns.

    All wrapper fields are null for a host whose wrapper exceeds `max_patterns`.
    """
    align = functools.partial(_align_pages, max_patterns=max_patterns)
    merge = functools.partial(_align_wrappers, max_patterns=max_patterns)
    wrappers = map_batches(html_df, align, _PARTIAL_WRAPPER_SCHEMA)
    for num_salts in (_MERGING_TASKS_PER_HOST, 1):
        salted_key = xxhash64("host", pmod(xxhash64("wrapper"), lit(num_salts)))
        salted_df = wrappers.withColumn("group", salted_key)
        wrappers = map_large_groups(
            salted_df, "group", merge, _PARTIAL_WRAPPER_SCHEMA, ["host"]
        )
    summary = apply_arrow_udf(
        _summarize_wrappers, col("wrapper"), _WRAPPER_SUMMARY_SCHEMA
    ).alias("described")
    return wrappers.select("host", summary).select("host", "described.*")


def _find_common_names(html_df: DataFrame) -> DataFrame:
    """Return, per `host`, a JSON array of the `names` frequent enough to be part of a template."""
    counts = map_batches(html_df, _count_names, _NAME_COUNTS_SCHEMA)
    counts = materialize(
        counts.groupBy("host", "name").agg(F.sum("pages").alias("pages"))
    )
    pages = col("pages")
    min_pages = greatest(
        pages * _COMMON_NAME_FRACTION, least(pages / 2, lit(TEMPLATE_PAGES))
    )
    thresholds = counts.filter(isnull("name")).select("host", min_pages.alias("needed"))
    common_names = _join_hosts(counts, thresholds).filter("pages >= needed")
    return common_names.groupBy("host").agg(
        to_json(sort_array(array_agg("name"))).alias("names")
    )


def _count_names(batches: Batches) -> Batches:
    """Count the pages containing each name, per host. A null name holds the host's page total."""
    row_type = pa.struct(
        {"host": pa.string(), "name": pa.string(), "pages": pa.int64()}
    )
    for batch in slice_batches(batches, "html"):
        counts = Counter(
            (row["host"], name)
            for row in batch.to_pylist()
            for name in (None, *names_in(parse(row["html"])))
        )
        count_rows = [(*key, page_count) for key, page_count in counts.items()]
        yield pa.RecordBatch.from_struct_array(pa.array(count_rows, row_type))


@functools.lru_cache(maxsize=_HOST_BATCH_SIZE)
def _parse_names(names: str | None) -> frozenset[str] | None:
    return None if names is None else frozenset(json.loads(names))


def _exceeds_max_patterns(wrapper: Pattern, max_patterns: int | None) -> bool:
    return max_patterns is not None and wrapper.size() > max_patterns


def _serialize_partial_wrappers(
    wrappers: Iterable[tuple[str, Pattern | None]],
) -> pa.RecordBatch:
    rows = [
        (host, wrapper and json.dumps(wrapper.to_plain())) for host, wrapper in wrappers
    ]
    row_type = pa.struct({"host": pa.string(), "wrapper": pa.string()})
    return pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def _align_pages(batches: Batches, max_patterns: int | None) -> Batches:
    wrappers: dict[str, Pattern | None] = {}
    for batch in slice_batches(batches, "html"):
        for row in batch.to_pylist():
            if wrapper := wrappers.setdefault(row["host"], Pattern()):
                wrapper.add_page(row["html"], _parse_names(row["names"]))
                if _exceeds_max_patterns(wrapper, max_patterns):
                    wrappers[row["host"]] = None
        if len(wrappers) > _HOST_BATCH_SIZE:
            yield _serialize_partial_wrappers(wrappers.items())
            wrappers = {}
    yield _serialize_partial_wrappers(wrappers.items())


def _align_wrappers(_group: int, batches: Batches, max_patterns: int | None) -> Batches:
    rows = (row for batch in batches for row in batch.to_pylist())
    for host, partials in itertools.groupby(rows, lambda row: row["host"]):
        wrapper = Pattern()
        for row in partials:
            if row["wrapper"]:
                wrapper.merge(Pattern.from_plain(json.loads(row["wrapper"])))
            if not row["wrapper"] or _exceeds_max_patterns(wrapper, max_patterns):
                wrapper = None
                break
        yield _serialize_partial_wrappers([(host, wrapper)])


def _summarize_wrappers(wrappers: pa.Array) -> pa.Array:
    def summarize(wrapper: str) -> tuple[int, str, str]:
        pattern = Pattern.from_plain(json.loads(wrapper))
        return pattern.pages, str(pattern), json.dumps(build_extraction_rules(pattern))

    row_type = pa.struct(
        {"pages": pa.int64(), "expression": pa.string(), "rules": pa.string()}
    )
    return pa.array(
        [wrapper and summarize(wrapper) for wrapper in wrappers.to_pylist()], row_type
    )


def _infer_page_rules(html: str) -> Rule:
    wrapper = Pattern()
    wrapper.add_page(html)
    return build_extraction_rules(wrapper)


def _extract_main_texts(pages: pa.Array) -> pa.Array:
    parse_rules = functools.cache(json.loads)

    def extract_page_text(html: str, rules: str | None, names: str | None) -> str:
        rule = parse_rules(rules) if rules else _infer_page_rules(html)
        return "\n\n".join(extract_blocks(parse(html, _parse_names(names)), rule))

    return pa.array(
        (extract_page_text(**page) for page in pages.to_pylist()), pa.string()
    )
