"""Allow or block URLs using host and path rules, joined by hash prefix in pure Spark SQL.

Each URL is expanded into candidate lookup keys, each a host suffix combined with a path prefix.
Only the suffix and prefix lengths that occur in the rules are generated. Candidates are joined to
the rules on the first bytes of their SHA-256 digest, and each match is verified against the full
digest.
"""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import let
from tallyhouse.llm.frames import create_literal_df, temp_column_name, whole_text
from tallyhouse.operators.keyed import add_optimizer_barrier

ALLOW, BLOCK = "allow", "block"

_RULE_OVERHEAD_BYTES = 128


def build_rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Parse rules like ``{"example.org/ads/": "block"}`` into ``host``, ``path``, ``verdict``."""
    rows = []
    for rule, verdict in verdicts.items():
        host, slash, rest = rule.partition("/")
        rows.append({"host": host, "path": slash + rest, "verdict": verdict})
    return create_literal_df(spark, rows, "host string, path string, verdict string")


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return _ascii_lower(F.regexp_extract(url, r"://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = 4,
    broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` and its ``verdict`` to rows with a ``url``.

    A rule matches its host and all subdomains if the URL path starts with the rule's path. The
    longest rule takes precedence, then the one with the longer host, then ``block``. If no rule
    matches, ``rule`` is null and the verdict is ``default``; this includes null URLs and URLs
    without ``://``, whose host and path are empty. Rules with no host or an unknown verdict are
    ignored, and a null rule path matches all paths.

    Every input row is returned exactly once, including duplicates, and existing columns with the
    four output names are overwritten. Each distinct URL is classified once, and the rows of a
    heavily skewed URL are joined to their verdict across several tasks. A rule table larger than
    ``broadcast_bytes`` uses a shuffle join, where Spark likewise splits hot keys such as ``com/``.
    """
    hashed_rules = _hash_rules(rules)
    rule_shapes, estimated_bytes = hashed_rules.agg(
        F.collect_set(F.array(F.size(F.split("host", r"\.")), F.length("path"))),
        F.sum(F.octet_length("host") + F.octet_length("path") + _RULE_OVERHEAD_BYTES),
    ).first()
    precedence = F.struct(
        F.length(F.concat("host", "path")).alias("length"),
        F.length("host").alias("host_length"),
        F.concat("host", "path").alias("rule"),
        "verdict",
    )
    rule_lookup = hashed_rules.select(
        F.substring("digest", 1, prefix_bytes).alias("prefix"),
        F.col("digest").alias("rule_digest"),
        precedence.alias("precedence"),
    )
    if (estimated_bytes or 0) <= broadcast_bytes:
        rule_lookup = F.broadcast(rule_lookup)

    url = whole_text("url")
    parsed = pages.withColumns({"host": extract_host(url), "path": extract_path(url)})
    host_col = temp_column_name()
    path_col = temp_column_name()
    match_col = temp_column_name()
    best_matches = (
        parsed.select("host", "path")
        .distinct()
        .withColumn("digest", F.explode(_candidate_digests(rule_shapes)))
        .withColumn("prefix", F.substring("digest", 1, prefix_bytes))
        .join(rule_lookup, "prefix")
        .groupBy(F.col("host").alias(host_col), F.col("path").alias(path_col))
        .agg(
            F.max(F.when(F.expr("digest = rule_digest"), F.col("precedence"))).alias(
                match_col
            )
        )
    )
    join_condition = (F.col("host") == F.col(host_col)) & (
        F.col("path") == F.col(path_col)
    )
    verdict = F.coalesce(F.col(match_col)["verdict"], F.lit(default))
    joined = parsed.join(add_optimizer_barrier(best_matches), join_condition, "left")
    classified = joined.withColumns(
        {"rule": F.col(match_col)["rule"], "verdict": verdict}
    )
    return classified.drop(host_col, path_col, match_col)


def _hash_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    grouped = valid_rules.groupBy(
        _ascii_lower(F.col("host")).alias("host"), whole_text("path").alias("path")
    )
    strictest_verdict = F.when(F.bool_or(F.col("verdict") == BLOCK), BLOCK).otherwise(
        ALLOW
    )
    deduplicated = grouped.agg(strictest_verdict.alias("verdict"))
    return deduplicated.withColumn("digest", _digest(F.col("host"), F.col("path")))


def _candidate_digests(shapes: list[list[int]]) -> Column:
    """Return a digest for each rule shape (host label count, path length) that fits the URL."""

    def build_digests(labels: Column) -> Column:
        def fits_url(shape: Column) -> Column:
            return (shape[0] <= F.size(labels)) & (shape[1] <= F.length("path"))

        def hash_candidate(shape: Column) -> Column:
            host_suffix = F.array_join(F.slice(labels, -shape[0], shape[0]), ".")
            return _digest(host_suffix, F.left("path", shape[1]))

        all_shapes = F.from_json(F.lit(str(shapes)), "array<array<int>>")
        return F.transform(F.filter(all_shapes, fits_url), hash_candidate)

    return let(F.split("host", r"\."), build_digests)


def _digest(host: Column, path: Column) -> Column:
    """Hash host and path with SHA-256. ``#`` is a safe delimiter because neither contains it."""
    return F.unhex(F.sha2(F.concat(host, F.lit("#"), path), 256))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
