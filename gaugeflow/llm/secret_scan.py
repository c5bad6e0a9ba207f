"""Secret scanning with corpus-wide ownership frequency, using built-in Spark functions.

Regexes find candidates, and only their SHA-256 hashes leave the scan. Each hash is counted by
distinct repositories and owners. A value shared by many owners is treated as a documentation
example; a rare, random-looking one as a live credential. Strict matches are always reported, with
their status. Loose patterns have many false positives, so only their live matches are reported.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.llm.columns import doc_id, text_or_empty
from gaugeflow.sources.workspace import materialize

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose capture ``group`` is the secret. The group must end where the match ends."""

    name: str
    pattern: str
    group: int = 0
    shortest: int = 0


STRICT_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        shortest=12,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", r"[0-9a-f]{16,}"),
)
LOOSE_PATTERNS = (
    SecretPattern("opaque", r"[A-Za-z0-9+/_-]{20,}+={0,2}"),
    SecretPattern("login", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1, shortest=8),
)
_ALL_PATTERNS = STRICT_PATTERNS + LOOSE_PATTERNS
_PLACEHOLDER_WORDS = (
    r"(?i)changeme|dummy|example|placeholder|sample|xxxx|your|0000|12345"
)
# Digit-to-letter transitions are common in random keys but rare in identifiers and paths.
_DIGIT_THEN_LETTER = r"[0-9][A-Za-z]"
_CASE_CHANGE = r"[a-z][A-Z]{2}"


@dataclass(frozen=True)
class ScanResult:
    """``documents`` has a unique ``row`` id per input row, which ``findings`` references."""

    documents: DataFrame
    findings: DataFrame


def _looks_random(secret: Column, rule: SecretPattern) -> Column:
    is_plausible = ~secret.rlike(_PLACEHOLDER_WORDS) & secret.rlike("[A-Za-z]")
    if rule in STRICT_PATTERNS:
        return is_plausible
    transitions = F.regexp_count(secret, F.lit(f"{_DIGIT_THEN_LETTER}|{_CASE_CHANGE}"))
    return is_plausible & (transitions * 14 >= F.length(secret))


def _find_matches(text: Column, rule: SecretPattern) -> Column:
    """Return all matches in order, each with its end offset relative to the previous match's end."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )

    def build_match_struct(part: Column) -> Column:
        segment = F.concat(part["gap"], part["match"])
        secret = part["secret"]
        return F.struct(
            F.lit(_ALL_PATTERNS.index(rule)).alias("precedence"),
            F.length(segment).alias("advance"),
            F.octet_length(segment).alias("byte_advance"),
            F.length(part["match"]).alias("match_length"),
            F.length(secret).alias("length"),
            F.octet_length(secret).alias("byte_length"),
            F.when(F.length(secret) >= rule.shortest, F.sha2(secret, 256)).alias(
                "sha256"
            ),
            _looks_random(secret, rule).alias("random"),
        )

    matched = F.filter(parts, lambda part: part["match"].isNotNull())
    return F.when(
        text.rlike(rule.pattern), F.transform(matched, build_match_struct)
    ).otherwise(F.array())


def _find_candidates(scanned: DataFrame) -> DataFrame:
    """Return matches with offsets, dropping too-short ones and loose ones inside a strict match."""
    matches = scanned.select(
        "row", "doc_id", F.posexplode("matches").alias("order", "match")
    )
    matches = matches.select("row", "doc_id", "order", "match.*").repartition("row")
    cumulative_window = Window.partitionBy("row", "precedence").orderBy("order")
    end = F.sum("advance").over(cumulative_window)
    byte_end = F.sum("byte_advance").over(cumulative_window)
    with_offsets = matches.withColumns({"end": end, "byte_end": byte_end}).withColumns(
        {
            "match_start": F.col("end") - F.col("match_length"),
            "start": F.col("end") - F.col("length"),
            "byte_start": F.col("byte_end") - F.col("byte_length"),
            "sure": F.col("precedence") < len(STRICT_PATTERNS),
        }
    )
    position_window = Window.partitionBy("row").orderBy("start", "precedence")
    max_strict_end = F.zeroifnull(
        F.max(F.when(F.col("sure"), F.col("end"))).over(position_window)
    )
    candidates = with_offsets.filter(F.col("sha256").isNotNull()).withColumn(
        "covered", max_strict_end
    )
    return candidates.filter(F.col("sure") | (F.col("end") > F.col("covered")))


def _count_owners_and_repositories(scanned: DataFrame) -> DataFrame:
    """Count distinct ``owners`` and ``repositories`` per hash with a three-stage aggregation."""
    occurrences = scanned.select(
        F.explode("matches.sha256").alias("sha256"), "owner", "repository"
    )
    by_owner = (
        occurrences.dropna(subset="sha256")
        .distinct()
        .groupBy("sha256", "owner")
        .count()
    )
    return by_owner.groupBy("sha256").agg(
        F.count("*").alias("owners"), F.sum("count").alias("repositories")
    )


def scan_secrets(
    docs: DataFrame,
    owner_col: str = "source",
    repository_col: str = "doc_id",
    min_example_owners: int = 3,
    min_example_repositories: int = 5,
) -> ScanResult:
    """Scan all documents for secrets, counting each by ``owner_col`` and ``repository_col``.

    A finding has ``row``, ``doc_id``, ``kind``, ``start`` and ``end`` (zero-based code points, end
    exclusive; also as ``byte_start`` and ``byte_end``), ``sure`` (matched a strict pattern), the
    secret's ``sha256``, its ``owners`` and ``repositories``, and a ``status``: example if both
    counts reach their thresholds, else live if it looks random, else placeholder. ``match_start``
    is the start of the full regex match, such as the variable name in an assignment.

    Null counts as one owner and one repository. Duplicate rows are each scanned but do not
    inflate the counts. Null texts, empty texts and empty input produce no findings.
    """
    text = text_or_empty()
    scanned = docs.select(
        F.monotonically_increasing_id().alias("row"),
        doc_id(),
        F.xxhash64(text).alias("text_hash"),
        F.col(owner_col).cast("string").alias("owner"),
        F.col(repository_col).cast("string").alias("repository"),
        F.concat(*(_find_matches(text, rule) for rule in _ALL_PATTERNS)).alias(
            "matches"
        ),
    )
    scanned = materialize(scanned)
    # Materialize the counts so Spark can split join partitions skewed by a widely copied example.
    with_counts = _find_candidates(scanned).join(
        materialize(_count_owners_and_repositories(scanned)), "sha256"
    )
    is_example = (F.col("owners") >= min_example_owners) & (
        F.col("repositories") >= min_example_repositories
    )
    findings = with_counts.withColumns(
        {
            "kind": F.lit([rule.name for rule in _ALL_PATTERNS])[F.col("precedence")],
            "status": F.when(is_example, EXAMPLE)
            .when(F.col("random"), LIVE)
            .otherwise(PLACEHOLDER),
        }
    )
    findings = findings.filter(F.col("sure") | (F.col("status") == LIVE)).select(
        *(
            "row",
            "doc_id",
            "kind",
            "precedence",
            "start",
            "end",
            "byte_start",
            "byte_end",
        ),
        *("match_start", "sure", "sha256", "owners", "repositories", "status"),
    )
    return ScanResult(scanned.select("row", "doc_id", "text_hash"), findings)


def spans_by_document(scan: ScanResult, whole_matches: bool = False) -> DataFrame:
    """Return each scanned row's ``doc_id`` and ``spans`` (possibly empty), sorted by start, then kind.

    A span covers only the secret or, with ``whole_matches``, the full regex match.
    """
    start = F.col("match_start" if whole_matches else "start").alias("start")
    span = F.struct(start, "precedence", "end", "kind", "sure", "status")
    spans_by_row = scan.findings.groupBy("row").agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )
    spans = F.coalesce("spans", F.array()).alias("spans")
    return scan.documents.join(spans_by_row, "row", "left").select("doc_id", spans)


def _get_unredacted_segments(scan: ScanResult, findings: DataFrame) -> DataFrame:
    """Return each affected text's byte ranges before findings (``stretches``) and ``tail`` offset."""
    position_window = Window.partitionBy("row").orderBy("byte_start", "byte_end")
    prev_max_end = F.max("byte_end").over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = F.col("reached").isNull() | (F.col("byte_start") > F.col("reached"))
    segment = F.struct(
        F.zeroifnull("reached").alias("start"), F.col("byte_start").alias("end")
    )
    by_row = findings.withColumn("reached", prev_max_end).groupBy("row")
    segments = by_row.agg(
        F.sort_array(F.collect_list(F.when(is_new_span, segment))).alias("stretches"),
        F.max("byte_end").alias("tail"),
    )
    with_join_keys = segments.join(scan.documents, "row").withColumn(
        "id", F.zeroifnull("doc_id")
    )
    return with_join_keys.select("id", "text_hash", "stretches", "tail").distinct()


def redact_secrets(
    docs: DataFrame,
    scan: ScanResult,
    marker: str = "<REDACTED>",
    keep_examples: bool = False,
) -> DataFrame:
    """Replace each finding, or group of overlapping findings, in the scanned rows with ``marker``.

    ``n_chars``, if present, is recomputed for redacted texts. Everything else is unchanged,
    including null texts and duplicate rows.
    """
    findings = (
        scan.findings.filter(F.col("status") != EXAMPLE)
        if keep_examples
        else scan.findings
    )
    keyed_docs = docs.select(
        F.zeroifnull(F.col("doc_id").cast("long")).alias("id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
        F.struct("*").alias("row"),
    )
    joined = keyed_docs.join(
        materialize(_get_unredacted_segments(scan, findings)),
        ["id", "text_hash"],
        "left",
    )

    def redact(text_bytes: Column) -> Column:
        """Slice by byte offset, which avoids scanning the text for character positions."""
        segments = F.transform(
            "stretches",
            lambda span: F.substr(
                text_bytes, span["start"] + 1, span["end"] - span["start"]
            ),
        )
        with_tail = F.array_append(segments, F.substr(text_bytes, F.col("tail") + 1))
        return F.array_join(with_tail.cast("array<string>"), marker)

    # Wrap the bytes in an array so the text is cast once, not once per segment.
    redacted = F.transform(F.array(F.col("row.text").cast("binary")), redact)[0]
    joined = joined.withColumn("redacted", F.when(F.col("tail").isNotNull(), redacted))
    row = F.col("row").withField("text", F.coalesce("redacted", "row.text"))
    if "n_chars" in docs.columns:
        length = F.length("redacted").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(length, "row.n_chars"))
    return joined.select(row.alias("row")).select("row.*")
