"""Detect credentials in text and classify them by how many owners and repositories in the corpus share the value.

A value shared by many owners is assumed to be copied from documentation. A random-looking value with one owner is
probably live. Only the SHA-256 of a value leaves the task that found it. No Python runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.corpus import document_join_key, null_to_empty
from tillcast.llm.spans import bind_once, find_matches
from tillcast.operators.salting import salted_join
from tillcast.scratch import materialize


@dataclass(frozen=True)
class Detector:
    """Detection rule for one credential format: capture group ``value_group`` of ``regex``, at least ``min_chars`` long.

    A ``mandatory`` kind is always reported. Other kinds are heuristic and are reported only when classified as live.
    """

    kind: str
    regex: str
    value_group: int = 0
    min_chars: int = 0
    mandatory: bool = False


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_chars=6,
        mandatory=True,
    ),
    Detector("access", "AKIA[A-Z0-9]{16,}", mandatory=True),
    Detector("hex", "[0-9a-f]{24,}", mandatory=True),
    Detector(
        "url_password", r"://[^\s/:@]++:([^\s/:@]++)@", value_group=1, min_chars=6
    ),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]++)",
        1,
        min_chars=40,
    ),
    # A long token mixing digits, lowercase and uppercase letters, like most vendor API keys.
    Detector(
        "opaque",
        r"(?<![\w-])(?=[\w-]{24})(?=[\w-]*?[0-9])(?=[\w-]*?[a-z])(?=[\w-]*?[A-Z])[\w-]++",
    ),
)

# Common placeholders used instead of a real secret.
_PLACEHOLDER_PATTERN = "(?i)example|sample|dummy|changeme|placeholder|password|redacted|your[_-]|xxxx|12345678"
_MIN_DISTINCT_CHARS = 6


def _looks_random(value: Column) -> Column:
    has_enough_distinct_chars = (
        F.size(F.array_distinct(F.split(value, ""))) >= _MIN_DISTINCT_CHARS
    )
    return (
        value.rlike("[0-9]|.[A-Z]")
        & ~value.rlike(_PLACEHOLDER_PATTERN)
        & has_enough_distinct_chars
    )


def _apply_detector(text: Column, detector: Detector, rank: int) -> Column:
    def build_candidate(match: Column, value: Column) -> Column:
        candidate = F.struct(
            match.start.alias("start"),
            F.lit(rank).alias("rank"),
            match.end.alias("end"),
            F.lit(detector.kind).alias("kind"),
            F.lit(detector.mandatory).alias("mandatory"),
            F.sha2(value, 256).alias("value_sha256"),
            _looks_random(value).alias("looks_random"),
        )
        return F.when(F.length(value) >= detector.min_chars, candidate)

    def extract_candidate(match: Column) -> Column:
        value = F.regexp_extract(match.text, detector.regex, detector.value_group)
        return bind_once(
            value if detector.value_group else match.text,
            lambda secret: build_candidate(match, secret),
        )

    return F.array_compact(
        F.transform(find_matches(text, detector.regex), extract_candidate)
    )


def count_owners_and_repositories(candidates: DataFrame) -> DataFrame:
    """Return ``n_owners`` and ``n_repositories`` per ``value_sha256``. A null owner or repository counts as distinct.

    Deduplicates first and then aggregates in stages, so a very common value does not cause partition skew.
    """
    per_owner = (
        candidates.select("value_sha256", "owner", "repository")
        .distinct()
        .groupBy("value_sha256", "owner")
    )
    per_value = per_owner.count().groupBy("value_sha256")
    return per_value.agg(
        F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )


def _classify_secret(min_example_owners: int, min_example_repositories: int) -> Column:
    is_shared = F.col("n_owners") > 1
    is_example = (F.col("n_owners") >= min_example_owners) | (
        is_shared & (F.col("n_repositories") >= min_example_repositories)
    )
    is_placeholder = ~F.col("looks_random")
    return (
        F.when(is_example, "example")
        .when(is_placeholder, "placeholder")
        .when(is_shared, "shared")
        .otherwise("live")
    )


def scan_secrets(
    documents: DataFrame,
    owner: str,
    repository: str,
    detectors: Sequence[Detector] = DETECTORS,
    min_example_owners: int = 3,
    min_example_repositories: int = 20,
) -> DataFrame:
    """Return each row's ``doc_id`` and the credential ``spans`` in its full ``text``, sorted by start and detector.

    ``owner`` and ``repository`` name the columns that identify a document's origin. Each span has ``kind``, ``start``,
    ``end``, ``value_sha256``, ``n_owners``, ``n_repositories`` and a ``verdict``, the first of these that applies:

    - ``example``: at least ``min_example_owners`` owners, or multiple owners across at least
      ``min_example_repositories`` repositories;
    - ``placeholder``: the value does not look random;
    - ``shared``: multiple owners;
    - ``live``: a single owner, regardless of the number of occurrences.

    Null or empty text has no spans. There is one output row per input row, even for null or duplicate ids, so empty
    input gives empty output. Duplicate rows do not inflate the counts. Other columns are ignored.
    """
    join_key = document_join_key(documents).alias("key")
    matches = F.concat(
        *(
            _apply_detector(null_to_empty("text"), detector, rank)
            for rank, detector in enumerate(detectors)
        )
    )
    origin_columns = F.col(owner).cast("string").alias("owner"), F.col(repository).cast(
        "string"
    ).alias("repository")
    candidates = materialize(
        documents.select(join_key, *origin_columns, F.inline(matches)),
        "secret-candidates",
    )

    with_counts_df = salted_join(
        candidates,
        materialize(count_owners_and_repositories(candidates), "secret-owners"),
        ["value_sha256"],
    )
    classified_df = with_counts_df.withColumn(
        "verdict", _classify_secret(min_example_owners, min_example_repositories)
    )
    span = F.struct(
        "start",
        "rank",
        "end",
        "kind",
        "value_sha256",
        "n_owners",
        "n_repositories",
        "verdict",
    )
    reported_df = classified_df.filter(
        F.col("mandatory") | (F.col("verdict") == "live")
    )
    spans_df = reported_df.groupBy("key").agg(
        F.sort_array(F.collect_set(span)).alias("spans")
    )
    joined_df = documents.select("doc_id", join_key).join(spans_df, "key", "left")
    return joined_df.select("doc_id", F.coalesce("spans", F.array()).alias("spans"))
