"""Secret scanning that separates live credentials from examples by how widely each value occurs.

A value published by many unrelated owners is assumed to be copied from documentation. One that looks
random and has only one or two owners is probably live. Candidates are therefore counted across the
whole corpus, keyed by a hash of their value. Raw values are never stored or shuffled.

Only built-in DataFrame functions are used.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.joins import join_lookup, document_key
from sensorlake.llm.texts import quoted_col, sanitize_text
from sensorlake.sources.scratch import materialize


@dataclass(frozen=True)
class Detector:
    """A Java regex ``pattern`` whose ``group`` captures a value of at least ``min_length`` characters.

    Matches from a ``certain`` detector are always reported; other matches are reported only if they
    are live. ``hints`` is a substring prefilter: a text containing none of them cannot match, so the
    regex is skipped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    certain: bool = False
    hints: tuple[str, ...] = ("",)


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        certain=True,
        hints=(":", "="),
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}", certain=True, hints=("AKIA",)),
    Detector("hex", r"[0-9a-f]{24,}", certain=True),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]++)-----END [A-Z ]{0,20}PRIVATE KEY-----",
        group=1,
        hints=("-----BEGIN",),
    ),
    Detector(
        "url_password",
        r"://[^\s:/@]{1,64}+:([^\s/@]{6,128}+)@",
        group=1,
        hints=("://",),
    ),
    Detector(
        "web_token",
        r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}+",
        hints=(".eyJ",),
    ),
    Detector(
        "vendor_token",
        r"\b(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|npm_|AIza)[\w-]{20,}+",
        hints=("_", "glpat-", "xox", "AIza"),
    ),
)

# Common placeholder strings, and the minimum number of distinct characters for a value to look random.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|changeme|your|password|xxxx|12345678|\$\{|<"
)
_MIN_DISTINCT_CHARACTERS = 6


def scan_secrets(
    docs: DataFrame,
    repository_column: str = "doc_id",
    owner_column: str = "source",
    min_owners: int = 3,
    min_repositories: int = 5,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``, sorted by start offset and then ``DETECTORS`` order.

    Each finding has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, a ``certain``
    flag, ``value_sha256``, the value's corpus-wide ``n_repositories`` and ``n_owners``, and a
    ``verdict``. The verdict is ``example`` if both counts reach their minimum. Otherwise it is
    ``live`` if the value looks random, and ``placeholder`` if not.

    Null counts as a distinct value in ``repository_column`` and ``owner_column``. Null and empty texts
    have no findings. Duplicate rows are all returned but counted once. Other columns are ignored.
    """
    owner_repo = F.struct(
        quoted_col(owner_column).alias("owner"),
        quoted_col(repository_column).alias("repository"),
    )
    matches = F.concat(
        *(_extract_matches(rank, detector) for rank, detector in enumerate(DETECTORS))
    )
    scanned = materialize(
        docs.select(
            "doc_id", sanitize_text().alias("text"), owner_repo.alias("holder")
        ).select(document_key(), "holder", matches.alias("matches")),
        "candidates",
    )
    candidates = scanned.select("document", "holder", F.inline("matches"))
    value_counts = (
        candidates.filter("valid")
        .groupBy("value_sha256", "holder.owner")
        .agg(F.count_distinct("holder").alias("n_repositories"))
        .groupBy("value_sha256")
        .agg(
            F.sum("n_repositories").alias("n_repositories"),
            F.count("*").alias("n_owners"),
        )
    )
    is_example = (F.col("n_owners") >= min_owners) & (
        F.col("n_repositories") >= min_repositories
    )
    verdict = (
        F.when(is_example, "example")
        .when(F.col("looks_live"), "live")
        .otherwise("placeholder")
    )
    finding = F.struct(
        "start",
        "rank",
        "end",
        "kind",
        "certain",
        "value_sha256",
        "n_repositories",
        "n_owners",
        "verdict",
    )
    findings = (
        join_lookup(_locate_candidates(candidates), value_counts, ["value_sha256"])
        .withColumn("verdict", verdict)
        .filter(F.col("certain") | (F.col("verdict") == "live"))
        .groupBy("document")
        .agg(F.sort_array(F.collect_list(finding)).alias("findings"))
    )
    return join_lookup(
        scanned.select("document"), findings, ["document"], "left"
    ).select(
        "document.doc_id",
        F.transform(
            F.coalesce("findings", F.array()), lambda f: f.dropFields("rank")
        ).alias("findings"),
    )


def _extract_matches(rank: int, detector: Detector) -> Column:
    """Extract every match with its length and gap from the previous match, used later to derive offsets."""
    text = F.col("text")
    pattern = F.lit(detector.pattern)
    parts = F.arrays_zip(
        F.split(text, pattern).alias("before"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, detector.group).alias("value"),
    )

    def build_match_struct(part: Column, index: Column) -> Column:
        value = part["value"]
        looks_random = (
            F.size(F.array_distinct(F.split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
        )
        return F.struct(
            F.lit(rank).alias("rank"),
            F.lit(detector.kind).alias("kind"),
            F.lit(detector.certain).alias("certain"),
            index.alias("number"),
            F.length(part["before"]).alias("gap"),
            F.length(part["match"]).alias("length"),
            (F.length(value) >= detector.min_length).alias("valid"),
            (looks_random & ~value.rlike(_PLACEHOLDER_PATTERN)).alias("looks_live"),
            F.sha2(value, 256).alias("value_sha256"),
        )

    matches = F.transform(
        F.filter(parts, lambda part: part["match"].isNotNull()), build_match_struct
    )
    has_hint = reduce(or_, (text.contains(hint) for hint in detector.hints))
    return F.when(has_hint & text.rlike(detector.pattern), matches).otherwise(F.array())


def _locate_candidates(candidates: DataFrame) -> DataFrame:
    """Return valid candidates with ``start`` and ``end`` offsets. Each window partition covers only one text."""
    match_window = Window.partitionBy("document", "rank").orderBy("number")
    return (
        candidates.drop("holder")
        .distinct()
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(match_window))
        .withColumn("start", F.col("end") - F.col("length"))
        .filter("valid")
    )
