"""Detect credentials in text and classify them by how widely they occur in the corpus.

Regular expressions find candidates, then distinct repositories and owners are counted for each candidate's
hash. A value found across many owners and repositories is treated as a copied example, while a
high-entropy value with a single owner is probably a live secret.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    flatten,
    inline,
    least,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from chatdigest.functions.literals import let, literal
from chatdigest.llm.columns import document_key, entropy
from chatdigest.operators.joins import salted_lookup
from chatdigest.sources.scratch import materialize, stored

LIVE = "live"
SHARED = "shared"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"


class SecretDetector(NamedTuple):
    """A regex for one kind of secret. The span is the full match; the value is ``group`` and must match ``valid``.

    Spans from ``base`` detectors are always reported; others only if the value may be a real secret.
    """

    kind: str
    pattern: str
    group: int = 0
    valid: str = ""
    base: bool = False


DETECTORS = (
    SecretDetector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        valid="^.{8}",
        base=True,
    ),
    SecretDetector("access", "AKIA[A-Z0-9]{12,}", base=True),
    SecretDetector("hex", "[0-9a-f]{32,}", base=True),
    SecretDetector(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]+)-----END [A-Z ]+-----",
        group=1,
    ),
    # Documented token prefixes of common services.
    SecretDetector(
        "service_token",
        r"(?<![\w-])(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[\w-]{16,}",
    ),
    SecretDetector("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}"),
    SecretDetector("url_password", r"://[^\s/:@]++:([^\s/@]{6,}+)@", group=1),
    SecretDetector(
        "random",
        r"(?<![\w+-])[\w+-]{24,}={0,2}",
        valid=r"^(?=.*\d)(?:(?=.*[a-z])(?=.*[A-Z])|[\dA-F]{32,}$)",
    ),
)

_PLACEHOLDER_WORDS = "(?i)example|changeme|placeholder|redacted|your[_-]|xxxx"


def document_key_with_owner(owner: str = "source", repository: str = "text") -> Column:
    """Build the ``document`` join key that links :func:`find_secrets` spans back to their input rows."""
    return document_key(
        *(coalesce(col(name).cast("string"), lit("\0")) for name in (owner, repository))
    )


@stored
def find_secrets(
    documents: DataFrame,
    owner: str = "source",
    repository: str = "text",
    widely_copied: int = 3,
    min_entropy: float = 3.0,
    detectors: Sequence[SecretDetector] = DETECTORS,
) -> DataFrame:
    """Return one row per span: ``document``, ``kind``, ``start``, ``end``, and the value's ``fingerprint`` and ``status``.

    Offsets are zero-based code points, end exclusive. Matches of each kind are leftmost and non-overlapping.
    ``n_repositories`` and ``n_owners`` are distinct counts of ``repository`` and ``owner`` over the documents
    containing the value, with null counted as one value. By default each distinct text is a repository, so
    duplicates of one document don't cause its secret to be classified as an example. The first matching status applies:

    - ``example`` if both counts are at least ``widely_copied``.
    - ``placeholder`` if the value contains a placeholder word or has under ``min_entropy`` bits per character.
    - ``live`` if it has one owner or one repository, and ``shared`` otherwise.

    Spans from non-``base`` detectors are reported only if they are live or shared and not inside a base span.
    Null and empty texts produce no spans, duplicate rows' spans are reported once, and other columns are ignored.
    """
    candidates_df = materialize(
        _extract_candidates(documents, owner, repository, min_entropy, detectors)
    )
    usage_df = candidates_df.groupBy("fingerprint").agg(
        count("*").alias("uses"),
        count_distinct("repository").alias("n_repositories"),
        count_distinct("owner").alias("n_owners"),
    )
    usage_df = materialize(usage_df)
    enriched_df = salted_lookup(
        candidates_df,
        usage_df,
        ["fingerprint"],
        ["document", "start"],
        size_column="uses",
    )
    prevalence = least("n_repositories", "n_owners")
    status = (
        when(prevalence >= widely_copied, EXAMPLE)
        .when(col("dull"), PLACEHOLDER)
        .when(prevalence == 1, LIVE)
    )
    classified_df = enriched_df.withColumn("status", status.otherwise(SHARED))
    findings_df = classified_df.filter(col("base") | col("status").isin(LIVE, SHARED))
    return findings_df.select(
        "document",
        "kind",
        "start",
        "end",
        "fingerprint",
        "n_repositories",
        "n_owners",
        "status",
    )


def _extract_candidates(
    documents: DataFrame,
    owner: str,
    repository: str,
    min_entropy: float,
    detectors: Sequence[SecretDetector],
) -> DataFrame:
    """Extract valid matches and their offsets. Values are hashed in the scan, so no plaintext is shuffled or stored."""
    all_matches = flatten(
        array(
            *(_find_matches(rank, detector) for rank, detector in enumerate(detectors))
        )
    )
    matches_df = documents.select(
        document_key_with_owner(owner, repository).alias("document"),
        xxhash64(owner).alias("owner"),
        xxhash64(repository).alias("repository"),
        inline(all_matches),
    )
    value = col("value")
    is_placeholder = (entropy(value) < min_entropy) | value.rlike(_PLACEHOLDER_WORDS)
    hashed_df = matches_df.withColumns(
        {"fingerprint": sha2(value, 256), "dull": is_placeholder}
    ).drop("value")

    match_window = Window.partitionBy("document", "rank").orderBy("number")
    offsets_df = (
        hashed_df.repartition("document")
        .distinct()
        .withColumn("end", F.sum("advance").over(match_window))
    )
    span_cols = {
        "start": col("end") - col("length"),
        "kind": literal([detector.kind for detector in detectors], "array<string>")[
            col("rank")
        ],
        "base": literal([detector.base for detector in detectors], "array<boolean>")[
            col("rank")
        ],
    }
    spans_df = offsets_df.filter("valid").withColumns(span_cols)
    span_window = Window.partitionBy("document").orderBy("start", desc("end"), "rank")
    is_nested = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    ) >= col("end")
    return spans_df.withColumn("inside", is_nested).filter("base OR inside IS NOT TRUE")


def _find_matches(rank: int, detector: SecretDetector) -> Column:
    """Return matches in order. ``advance`` is the match length plus the preceding gap; its running sum is the end offset."""
    text = coalesce("text", lit(""))
    pattern = lit(detector.pattern)

    def build_match_struct(match: Column, index: Column) -> Column:
        return struct(
            lit(rank).alias("rank"),
            index.alias("number"),
            length(match["whole"]).alias("length"),
            (length(match["gap"]) + length(match["whole"])).alias("advance"),
            match["value"].rlike(detector.valid).alias("valid"),
            match["value"].alias("value"),
        )

    def extract_match_details(full_matches: Column) -> Column:
        # Most texts have no match, so avoid rescanning them.
        search_text = when(size(full_matches) > 0, text).otherwise("")
        gaps = F.slice(split(search_text, detector.pattern), 1, size(full_matches))
        zipped = arrays_zip(
            full_matches, gaps, regexp_extract_all(search_text, pattern, detector.group)
        )
        return transform(
            zipped.cast("array<struct<whole: string, gap: string, value: string>>"),
            build_match_struct,
        )

    return let(regexp_extract_all(text, pattern, 0), extract_match_details)
