"""Apply URL allow and block rules without joining the pages to the rules.

Each URL is expanded into candidate rule keys: a suffix of its host followed by a prefix of its path. One Bloom cascade,
built over the candidate keys of all pages, tests whether a key is a rule. A second tests whether that rule blocks.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    left,
    length,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from gristwork.llm.bloom_cascade import MAX_BYTES, BloomCascade
from gristwork.runtime import collect_bounded

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
MAX_RULE_SHAPES = 100_000


def extract_host(url: Column | str) -> Column:
    """Return the ASCII-lowercased text from the first ``://`` up to ``/``, ``?`` or ``#``, or an empty string."""
    return _ascii_lower(
        coalesce(regexp_extract(url, HOST_AND_PATH_PATTERN, 1), lit(""))
    )


def extract_path(url: Column | str) -> Column:
    """Return the text after the host up to ``?`` or ``#``, or an empty string."""
    return coalesce(regexp_extract(url, HOST_AND_PATH_PATTERN, 2), lit(""))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default_verdict: str = ALLOW,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Return one row per page: ``page_id``, ``host``, ``path``, the matched ``rule``, its ``verdict``, and ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all subdomains when its path
    is a prefix of the URL's path. Rule paths must be empty, null or start with ``/``. The longest rule takes
    precedence, with ties broken by the longer host. A rule listed as both allow and block is treated as block. Rules
    without a host or a verdict are ignored.

    Unmatched URLs get ``default_verdict`` and a null rule. This includes URLs that are null or lack ``://``, whose host
    and path are empty. Duplicate rows and null ids are evaluated like any other row. Empty input gives empty output.
    """
    rules = rules.where((col("host") != "") & col("verdict").isin(ALLOW, BLOCK)).select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    parsed_df = pages.select(
        "page_id",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        "url",
    )
    candidates = _candidate_rule_keys(rules)
    rule_keys_df = rules.select(concat("host", "path").alias("key"), "verdict")
    rule_filter = BloomCascade.of(
        rule_keys_df,
        parsed_df.select(explode(candidates["key"]).alias("key")),
        max_bytes,
    )
    block_filter = BloomCascade.of(
        rule_keys_df.where(col("verdict") == BLOCK), rule_keys_df, max_bytes
    )

    longest_match = array_max(
        F.filter(candidates, lambda candidate: rule_filter.contains(candidate["key"]))
    )
    rule = col("rule")
    verdict = (
        when(rule.isNull(), default_verdict)
        .when(block_filter.contains(rule), BLOCK)
        .otherwise(ALLOW)
    )
    matched_df = parsed_df.withColumn("rule", longest_match["key"])
    return matched_df.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "url"
    )


def _candidate_rule_keys(rules: DataFrame) -> Column:
    """Build a URL's candidate keys, one per rule shape (host label count, path length), as structs that sort by priority."""
    shapes = rules.select(size(split("host", r"\.")), length("path")).distinct()
    shapes = sorted(collect_bounded(shapes, MAX_RULE_SHAPES, "shapes of rules"))

    def build_candidate(shape: Column) -> Column:
        host = call_function("substring_index", col("host"), lit("."), -shape[0])
        key = concat(host, left("path", shape[1]))
        return struct(
            length(key).alias("length"),
            length(host).alias("host_length"),
            key.alias("key"),
        )

    return transform(
        lit([list(shape) for shape in shapes]).cast("array<array<int>>"),
        build_candidate,
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
