"""URL allowlists and blocklists, matched on hashed host-suffix and path-prefix expressions.

Each URL is expanded only to the suffix and prefix lengths that occur in the rules. The expressions are joined to
the rules on a four-byte SHA-256 prefix, and matches are verified against the full digest. No Python runs on the
executors.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.corpus import null_to_empty
from tillcast.operators.salting import salted_join
from tillcast.scratch import materialize

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def _lowercase_host(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _count_host_labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def _digest(expression: Column | str) -> Column:
    return F.unhex(F.sha2(expression, 256))


def _build_rule_index(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    valid_rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin("allow", "block")
    )
    # Precedence: longest rule first, then block before allow, then lexicographic order.
    rule = F.concat(_lowercase_host(F.col("host")), null_to_empty("path"))
    precedence = F.struct(
        -F.length(rule), F.col("verdict") == "allow", rule.alias("rule"), "verdict"
    )
    length_columns = _count_host_labels(F.col("host")).alias("n_labels"), F.length(
        null_to_empty("path")
    ).alias("path_chars")
    indexed = valid_rules.select(
        precedence.alias("precedence"),
        _digest(rule).alias("rule_digest"),
        *length_columns
    )
    return materialize(
        indexed.withColumn("hash_prefix", F.substring("rule_digest", 1, prefix_bytes)),
        "url-rules",
    )


def _lookup_expressions(urls: DataFrame, rule_index: DataFrame) -> DataFrame:
    """Expand each URL into all host-suffix and path-prefix combinations, at the lengths that occur in the rules."""
    label_counts, path_lengths = (
        F.lit(sorted(values)).cast("array<int>")
        for values in rule_index.agg(
            F.collect_set("n_labels"), F.collect_set("path_chars")
        ).first()
    )
    host, path = F.col("host"), F.col("path")
    suffixes = urls.withColumn("n_labels", F.explode(label_counts)).filter(
        F.col("n_labels") <= _count_host_labels(host)
    )
    expanded = suffixes.withColumn("path_chars", F.explode(path_lengths)).filter(
        F.col("path_chars") <= F.length(path)
    )
    suffix = F.call_function("substring_index", host, F.lit("."), -F.col("n_labels"))
    return expanded.select(
        host, path, F.concat(suffix, F.left(path, "path_chars")).alias("expression")
    )


def judge_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Return each row's ``page_id``, the ``host`` and ``path`` of its ``url``, the matched ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the end, with ASCII letters lowercased.
    The path runs from there to ``?``, ``#`` or the end. Both are empty if the URL is null or has no ``://``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains when
    its path is a prefix of the URL's path. A rule's path starts with a slash, or is null or empty to match any
    path. The longest rule wins; ties go to a blocking rule, then to the lexicographically smallest. If no rule
    matches, ``rule`` is null and the verdict is ``default``. Rules with no host, or with a verdict other than
    ``allow`` or ``block``, are ignored.

    The output has one row per input row, including rows with null or duplicate ids, so empty input gives empty
    output. Other columns are ignored.
    """
    host, path = (
        F.regexp_extract(null_to_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    urls = pages.select(
        "page_id", _lowercase_host(host).alias("host"), path.alias("path")
    )
    rule_index = _build_rule_index(rules, prefix_bytes)

    hashed = _lookup_expressions(urls, rule_index).select(
        "host", "path", _digest("expression").alias("digest")
    )
    probes = hashed.withColumn("hash_prefix", F.substring("digest", 1, prefix_bytes))
    candidates = salted_join(
        probes, rule_index, ["hash_prefix"], deal_by=["host", "path"]
    )
    match_precedence = F.when(
        F.col("digest") == F.col("rule_digest"), F.col("precedence")
    )
    best_matches = candidates.groupBy("host", "path").agg(
        F.min(match_precedence).alias("winner")
    )

    joined = salted_join(
        urls,
        materialize(best_matches, "url-winners"),
        ["host", "path"],
        "left",
        deal_by=["page_id"],
    )
    verdict = F.coalesce("winner.verdict", F.lit(default))
    return joined.select(
        "page_id", "host", "path", "winner.rule", verdict.alias("verdict")
    )
