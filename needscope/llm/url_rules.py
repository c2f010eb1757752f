"""Allow and block rules for URLs, matched by hashed expressions as in safe-browsing lists.

Each URL is expanded into candidate expressions: a host suffix followed by a path prefix. Candidates are
equi-joined to the rules on a SHA-256 prefix, and each match is then verified against the full digest. The cost
grows with the number of URLs plus the number of rules, never with their product.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from needscope.llm.scratch import materialize
from needscope.runtime import collect_small, typed_literal

PREFIX_BYTES = 4

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def extract_host(url: Column | str) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``) with A-Z lowercased; empty if absent."""
    return _ascii_lower(F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 1), F.lit("")))


def extract_path(url: Column | str) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``); empty if absent."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Return the ``host``, ``path``, best matching ``rule`` and ``verdict`` for each ``page_id`` and ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if its path is a
    prefix of the URL's. Precedence is longest rule, then longest host, then ``block`` over ``allow``. If no rule
    matches, as with a null or malformed URL or an empty rule list, ``rule`` is null and ``default`` applies.

    Rules without a host or verdict are ignored, and a null path matches every path. Each page row produces one
    output row, including duplicates and rows with a null id. Other columns are ignored. ``prefix_bytes`` affects
    how many rules share a join key, but never the result.
    """
    host, path = F.col("host"), F.col("path")
    rules = rules.select(
        _ascii_lower(host).alias("host"),
        F.coalesce(path, F.lit("")).alias("path"),
        "verdict",
    )
    rules = rules.filter((host != "") & F.col("verdict").isNotNull()).distinct()
    urls = pages.select(
        "page_id", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    candidates = _explode_url_expressions(urls, rules).withColumn(
        "prefix", F.substring("digest", 1, prefix_bytes)
    )

    # Materialize the rules so Spark knows their size: it broadcasts them if small and otherwise splits skewed partitions.
    joined = candidates.join(
        materialize(_group_rules_by_prefix(rules, prefix_bytes), "url-rules"),
        "prefix",
        "left",
    )
    digest_matches = F.filter("rules", lambda rule: rule["digest"] == F.col("digest"))
    best_matches = joined.groupBy(*urls.columns).agg(
        F.max(F.array_max(digest_matches)).alias("winner"),
        F.count_if(F.coalesce("place", F.lit(0)) == 0).cast("int").alias("rows"),
    )
    verdict = F.explode(
        F.array_repeat(F.coalesce("winner.verdict", F.lit(default)), F.col("rows"))
    )
    return best_matches.select(*urls.columns, "winner.rule", verdict.alias("verdict"))


def _group_rules_by_prefix(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Group rules by hash prefix, as structs that sort by precedence."""
    expression = F.concat("host", "path")
    digest = _digest(F.col("host"), F.col("path"))
    precedence = (
        F.length(expression).alias("length"),
        F.length("host").alias("host_length"),
        "verdict",
    )
    entry = F.struct(*precedence, expression.alias("rule"), digest.alias("digest"))
    return rules.groupBy(F.substring(digest, 1, prefix_bytes).alias("prefix")).agg(
        F.collect_list(entry).alias("rules")
    )


def _explode_url_expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each URL into one row per candidate expression, with its index (``place``) and ``digest``.

    A URL with no candidates keeps one row with nulls. Only combinations of host label count and path length
    that occur in the rules can match, so even a very long URL has few candidates.
    """
    host, path = F.col("host"), F.col("path")
    shapes = collect_small(
        rules.select(
            _count_host_labels(host).alias("labels"), F.length(path).alias("length")
        ).distinct()
    )
    shape_array = typed_literal(
        [shape.asDict() for shape in shapes], "array<struct<labels: int, length: int>>"
    )
    applicable = F.filter(
        shape_array,
        lambda shape: (shape["labels"] <= F.col("labels"))
        & (shape["length"] <= F.length(path)),
    )

    def hash_expression(shape: Column) -> Column:
        host_suffix = F.call_function(
            "substring_index", host, F.lit("."), -shape["labels"]
        )
        return _digest(host_suffix, F.left(path, shape["length"]))

    exploded = F.posexplode_outer(F.transform(applicable, hash_expression)).alias(
        "place", "digest"
    )
    return urls.withColumn("labels", _count_host_labels(host)).select(
        *urls.columns, exploded
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _count_host_labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def _digest(host: Column, path: Column) -> Column:
    # A URL's host and path never contain a question mark, so it is an unambiguous delimiter.
    return F.unhex(F.sha2(F.concat(host, F.lit("?"), path), 256))
