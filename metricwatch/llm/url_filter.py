"""Allow or block URLs by host and path rules, using built-in functions and without joining the pages."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricwatch.llm.bloom_cascade import BloomCascade
from metricwatch.llm.rows import unique_column_name
from metricwatch.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict STRING, host STRING, path STRING"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def filter_urls(
    pages_df: DataFrame,
    rules_df: DataFrame,
    default: str = ALLOW,
    url_col: str = "url",
    cascade_rules: int = 1_000_000,
) -> DataFrame:
    """Label each URL as allowed or blocked according to its longest matching rule.

    A rule has a ``verdict``, a ``host`` and a ``path``. It matches URLs on that host or its subdomains whose
    path starts with the rule's path. A Bloom filter cascade over all host suffixes and path prefixes of these
    pages determines exactly which are rules, and a second cascade which rules block. The pages are scanned
    several times and must not change between scans. A cascade uses under ten bytes per rule; more than
    ``cascade_rules`` rules are hash-partitioned across several cascades, which are applied sequentially.

    Adds the following columns, overwriting any of the same name:

    - ``host``: the text after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased;
    - ``path``: the text after the host up to ``?`` or ``#``;
    - ``rule``: the matched rule's host and path, or null. Blocking rules take precedence at equal length;
    - ``verdict``: the matched rule's verdict, or ``default`` if no rule matches.

    A URL that is null or has no ``://`` has an empty host and path. Duplicate rows get the same result. A null
    rule path is treated as empty. Rules that lack a host or verdict, or can never match, are ignored.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {default}")
    rules_df = (
        rules_df.select(
            "verdict",
            _ascii_lower(F.col("host")).alias("host"),
            F.nvl("path", F.lit("")).alias("path"),
        )
        .filter(F.col("verdict").isin(ALLOW, BLOCK) & F.col("host").rlike(r"\A[^/]+\z"))
        .filter(F.col("path").rlike(r"\A(/|\z)"))
        .withColumn("key", F.concat("host", "path"))
    )
    host, path = (
        F.regexp_extract(F.nvl(url_col, F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    best_match_col = unique_column_name(pages_df)
    pages_df = pages_df.withColumns({"host": _ascii_lower(host), "path": path})
    num_passes = max(math.ceil(rules_df.count() / cascade_rules), 1)
    for pass_index in range(num_passes):
        pages_df = materialize(pages_df) if pass_index else pages_df
        pass_match = _longest_matching_rule(
            pages_df,
            rules_df.filter(F.pmod(F.xxhash64("key"), F.lit(num_passes)) == pass_index),
        )
        pages_df = pages_df.withColumn(
            best_match_col,
            F.greatest(F.col(best_match_col), pass_match) if pass_index else pass_match,
        )
    best_match = F.col(best_match_col)
    return pages_df.withColumns(
        {
            "rule": best_match["rule"],
            "verdict": F.nvl(best_match["verdict"], F.lit(default)),
        }
    ).drop(best_match_col)


def _longest_matching_rule(pages_df: DataFrame, rules_df: DataFrame) -> Column:
    keys = _candidate_keys(rules_df)
    rule_cascade = BloomCascade.build(
        rules_df.select("key"), pages_df.select(F.explode(keys))
    )
    blocklist_cascade = BloomCascade.build(
        rules_df.filter(F.col("verdict") == BLOCK).select("key"), rules_df.select("key")
    )

    def to_sortable_match(key: Column) -> Column:
        verdict = F.when(blocklist_cascade.contains(key), BLOCK).otherwise(ALLOW)
        return F.struct(
            F.length(key).alias("length"), verdict.alias("verdict"), key.alias("rule")
        )

    return F.array_max(
        F.transform(F.filter(keys, rule_cascade.contains), to_sortable_match)
    )


def _candidate_keys(rules_df: DataFrame) -> Column:
    """Build the rule keys that could match a page, limited to the host depths and path lengths in the rules."""
    host_depths, path_lengths = rules_df.agg(
        F.collect_set(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))
    ).first()
    host_depths, path_lengths = (
        F.lit(sorted(values)).cast("array<int>")
        for values in (host_depths, path_lengths)
    )
    host_suffixes = F.transform(
        host_depths,
        lambda depth: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -depth
        ),
    )
    path_prefixes = F.array_distinct(
        F.transform(path_lengths, lambda length: F.left("path", length))
    )
    return F.flatten(
        F.transform(
            F.array_distinct(host_suffixes),
            lambda host: F.transform(path_prefixes, lambda path: F.concat(host, path)),
        )
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
