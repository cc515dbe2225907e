"""Detect credentials in text and classify them by how many owners and repositories they appear in.

Regex patterns find candidates. A value shared by many unrelated owners was copied from documentation or a template,
whereas a high-entropy value with a single owner is probably live. Values are hashed during the scan, so no
plaintext secret is shuffled, stored or returned.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    length,
    lit,
    log2,
    posexplode,
    regexp_extract_all,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from shelfrank.llm.corpus import add_row_numbers, text_or_empty
from shelfrank.operators.relational import skew_safe_join


@dataclass(frozen=True)
class SecretKind:
    """A detection pattern whose leftmost, non-overlapping matches are candidates. Must not match an empty string."""

    name: str
    pattern: str
    value_group: int = 0  # capture group containing the secret value
    min_length: int = 1  # matches with a shorter value are dropped
    always_flagged: bool = False  # whether to also flag examples and placeholders


KINDS = (
    SecretKind(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_length=6,
        always_flagged=True,
    ),
    SecretKind("access", r"AKIA[A-Z0-9]{16,}", always_flagged=True),
    SecretKind("hex", r"[0-9a-f]{24,}", always_flagged=True),
    SecretKind(
        "vendor",
        r"(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{20,}",
    ),
    SecretKind(
        "jwt",
        r"eyJ(?<![A-Za-z0-9_-]eyJ)[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}",
    ),
    SecretKind("url", r"://[^\s/:@]++:([^\s/@]++)@", value_group=1, min_length=6),
    SecretKind(
        "pem",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]++)",
        value_group=1,
        min_length=32,
    ),
)

# Substrings that identify a value as a placeholder.
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|placeholder|change_?me|redacted|your[_-]|password|xxxx|\*\*\*|[<{]"

# Minimum entropy, in bits per character, for a value to be considered random.
_MIN_ENTROPY = 2.5


def _entropy(value: Column) -> Column:
    """Compute the Shannon entropy of a string, in bits per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(value, character)) / length(value)
        return acc - probability * log2(probability)

    return aggregate(
        array_distinct(regexp_extract_all(value, lit("(?s)."), 0)),
        lit(0.0),
        add_entropy_term,
    )


def _find(docs: DataFrame, kinds: Sequence[SecretKind]) -> DataFrame:
    """Replace ``text`` with ``found``, which lists each match's length, preceding gap and value hash per kind."""

    def summarize_match(hit: Column) -> Column:
        return struct(
            length(hit.gap).alias("gap"),
            length(hit.match).alias("length"),
            length(hit.value).alias("value_length"),
            sha2(hit.value, 256).alias("value_sha256"),
            (
                ~hit.value.rlike(_PLACEHOLDER_PATTERN)
                & (_entropy(hit.value) >= _MIN_ENTROPY)
            ).alias("looks_live"),
        )

    def build_hits(kind: SecretKind, matches: Column) -> Column:
        gaps = F.slice(split("text", kind.pattern), 1, size(matches))
        values = (
            regexp_extract_all("text", lit(kind.pattern), kind.value_group)
            if kind.value_group
            else matches
        )
        zipped = arrays_zip(gaps, matches, values).cast(
            "array<struct<gap: string, match: string, value: string>>"
        )
        return when(size(matches) > 0, transform(zipped, summarize_match))

    match_cols = {
        f"matches_{i}": regexp_extract_all("text", lit(kind.pattern), 0)
        for i, kind in enumerate(kinds)
    }
    hits_by_kind = array(
        *(build_hits(kind, col(name)) for kind, name in zip(kinds, match_cols))
    )
    return (
        docs.withColumns(match_cols)
        .withColumn("found", hits_by_kind)
        .drop("text", *match_cols)
    )


def _find_candidates(scanned: DataFrame, kinds: Sequence[SecretKind]) -> DataFrame:
    """Return one row per match whose value meets ``min_length``, with ``start`` and ``end`` offsets."""
    id_cols = ["row_no", "repository", "owner"]
    hits = (
        scanned.select(*id_cols, posexplode("found").alias("kind_no", "hits"))
        .select(*id_cols, "kind_no", posexplode("hits").alias("nth", "hit"))
        .select(*id_cols, "kind_no", "nth", "hit.*")
    )
    end = F.sum(col("gap") + col("length")).over(
        Window.partitionBy("row_no", "kind_no").orderBy("nth")
    )
    with_offsets = hits.withColumn("end", end).withColumn(
        "start", col("end") - col("length")
    )
    return with_offsets.filter(
        col("value_length") >= lit([kind.min_length for kind in kinds])[col("kind_no")]
    )


def _count_owners_and_repositories(candidates: DataFrame) -> DataFrame:
    """Return (value_sha256, n_owners, n_repositories), aggregating in stages to avoid skew on common values."""
    occurrences = candidates.select("value_sha256", "owner", "repository").distinct()
    per_owner = occurrences.groupBy("value_sha256", "owner").count()
    return per_owner.groupBy("value_sha256").agg(
        count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )


def scan_secrets(
    docs: DataFrame,
    repository_col: str = "repository",
    owner_col: str = "owner",
    kinds: Sequence[SecretKind] = KINDS,
    example_owners: int = 3,
    example_repositories: int = 20,
) -> DataFrame:
    """Return (doc_id, spans) per input row. ``repository_col`` and ``owner_col`` name the provenance columns.

    A span is (kind, start, end, flagged, verdict, n_owners, n_repositories, value_sha256). It covers the full match,
    with end-exclusive code point offsets. Spans are sorted by start, then by the order of ``kinds``. Verdicts:

    * ``example``: at least ``example_owners`` owners, or multiple owners and ``example_repositories`` or more repos;
    * ``placeholder``: not an example, but has low entropy or matches the placeholder pattern;
    * ``shared`` or ``live``: any other value, with multiple owners or a single one respectively. Both are ``flagged``.

    Null owners count as one owner, and an owner's null repositories count as one repository. Duplicate rows get
    identical results and do not affect the counts. Null and empty texts have no spans.
    """
    source_cols = (
        col(repository_col).alias("repository"),
        col(owner_col).alias("owner"),
    )
    scanned = add_row_numbers(
        _find(docs.select("doc_id", text_or_empty().alias("text"), *source_cols), kinds)
    )
    candidates = _find_candidates(scanned, kinds)

    is_shared = col("n_owners") > 1
    is_example = (col("n_owners") >= example_owners) | is_shared & (
        col("n_repositories") >= example_repositories
    )
    verdict = (
        when(is_example, "example")
        .when(~col("looks_live"), "placeholder")
        .when(is_shared, "shared")
    )
    classified = skew_safe_join(
        candidates, _count_owners_and_repositories(candidates), "value_sha256"
    ).withColumn("verdict", verdict.otherwise("live"))
    always_flagged = lit([kind.always_flagged for kind in kinds])[col("kind_no")]
    span = struct(
        lit([kind.name for kind in kinds])[col("kind_no")].alias("kind"),
        "start",
        "end",
        (always_flagged | col("verdict").isin("live", "shared")).alias("flagged"),
        "verdict",
        "n_owners",
        "n_repositories",
        "value_sha256",
    )
    sorted_spans = sort_array(
        collect_list(struct("start", "kind_no", span.alias("span")))
    )
    spans_by_row = classified.groupBy("row_no").agg(sorted_spans["span"].alias("spans"))
    return scanned.join(spans_by_row, "row_no", "left").select(
        "doc_id", coalesce("spans", array()).alias("spans")
    )
