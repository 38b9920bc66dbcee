"""Secret scanning that links the parts of a credential.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong matches are
high-confidence and always reported. Weak matches, such as a username or a random-looking token,
are reported only if their scope has a complementary part. An interval join finds overlapping
parts, and a window scan in each direction finds the nearest non-overlapping one.
Only built-in Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptally.llm.frames import save
from shoptally.llm.spans import Detector, find_spans

_ASSIGNMENT_OPERATOR_PATTERN = r"""["']?\x20*+[:=]\x20*+["']?"""
_ASSIGNMENT_OPERATORS = (":", "=")
_SECRET_ASSIGNMENT_PATTERN = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR_PATTERN}([A-Za-z0-9+/_.=-]+)"


def _build_assignment_pattern(key_pattern: str, value_pattern: str) -> str:
    return (
        rf"(?i)(?<![a-z])(?:{key_pattern}){_ASSIGNMENT_OPERATOR_PATTERN}{value_pattern}"
    )


def _has_long_value(match: Column) -> Column:
    return F.length(F.regexp_extract(match, _SECRET_ASSIGNMENT_PATTERN, 2)) >= 6


def _looks_random(match: Column) -> Column:
    return match.rlike("[0-9]") & match.rlike("[A-Z]") & match.rlike("[a-z]")


STRONG_DETECTORS = (
    Detector(
        "assign", _SECRET_ASSIGNMENT_PATTERN, _has_long_value, _ASSIGNMENT_OPERATORS
    ),
    Detector("access", "AKIA[A-Z0-9]{16,}", clues=["AKIA"]),
    Detector("hex", "[0-9a-f]{24,}"),
)
WEAK_DETECTORS = (
    Detector(
        "account",
        _build_assignment_pattern(
            "user(?:_?name)?|uid|login|account(?:_?name|_?sid)?"
            "|(?:user|account|client|app|key)_?id",
            "[a-z0-9@._+-]{2,}",
        ),
        clues=_ASSIGNMENT_OPERATORS,
    ),
    Detector("session", "ASIA[A-Z0-9]{16,}", clues=["ASIA"]),
    Detector("url_user", r"(?<=://)[^\s:/@]{1,64}+(?=:[^\s/@]++@)", clues=["://"]),
    Detector(
        "url_password", r"(?<=:)(?<=://[^\s:/@]{1,64}:)[^\s/@]++(?=@)", clues=["://"]
    ),
    Detector(
        "passphrase",
        _build_assignment_pattern(
            "pass(?:word|wd|phrase)?|pwd?|pin|key|auth|credentials?",
            r"""[^\s"',;]{4,}""",
        ),
        clues=_ASSIGNMENT_OPERATORS,
    ),
    Detector(
        "random", "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}", _looks_random
    ),
    Detector(
        "url", r"""(?<![a-z0-9+.-])[a-z][a-z0-9+.-]*+://[^\s"'<>,;]++""", clues=["://"]
    ),
    Detector(
        "host",
        _build_assignment_pattern(
            "host(?:name)?|server|endpoint", "[a-z0-9.-]{2,}+(?!://)(?::[0-9]++)?"
        ),
        clues=_ASSIGNMENT_OPERATORS,
    ),
)
_IDENTIFIER_KINDS = ("access", "account", "session", "url_user")
_ENDPOINT_KINDS = ("url", "host")

# A scope ends at a blank line, and before a [section] header or a --- line.
_SCOPE_BOUNDARY_DETECTOR = Detector(
    "break", r"\n(?=[\x20\t\r]*+\n|\[[^\]\n]++\]\r?\n|---)"
)

# Bin width for the interval join, in code points.
_BIN_WIDTH = 200


def find_credentials(docs: DataFrame, reach: int | None = None) -> DataFrame:
    """Scan documents for credentials and return one row per finding.

    The columns are `doc_id`, `kind`, `role`, `start`, `end`, `scope` and `partner_start`.

    A secret complements an identifier or an endpoint in the same scope, limited to `reach` code
    points away if given. The two must not overlap, unless they are a URL and its password.
    `partner_start` is the start offset of the nearest such part; only `STRONG_DETECTORS` matches
    are reported without one. A weak match contained in a strong one is dropped. The result
    contains only locations, never secret values.

    Null and empty texts have no findings. Rows with the same id, including null, are treated as
    one document.
    """
    parts = save(_find_candidate_parts(docs))
    candidates = _pair_adjacent_parts(parts).unionByName(_pair_overlapping_parts(parts))
    in_range = (
        F.col("distance").isNotNull() if reach is None else F.col("distance") <= reach
    )
    nearest_partner_start = F.min(
        F.when(in_range, F.struct("distance", "partner_start"))
    )["partner_start"]
    return (
        candidates.groupBy(*parts.columns)
        .agg(nearest_partner_start.alias("partner_start"))
        .filter("strong OR partner_start IS NOT NULL")
        .drop("strong")
    )


def _pair_adjacent_parts(parts: DataFrame) -> DataFrame:
    """Return two rows per part, pairing it with the previous and the next complementary part."""
    boundaries = parts.select("*", F.explode(F.lit([True, False])).alias("opens"))
    scope_window = Window.partitionBy("doc_id", "scope")
    position = F.expr("if(opens, start, end)")
    is_start = F.col("opens")
    is_secret = F.col("role") == "secret"

    def find_nearest(condition: Column) -> Column:
        end_event = F.when(
            condition & ~is_start, F.struct((-F.col("end")).alias("offset"), "start")
        )
        start_event = F.when(
            condition & is_start, F.struct(F.col("start").alias("offset"), "start")
        )
        preceding = F.min(end_event).over(scope_window.orderBy("place"))
        return F.when(is_start, preceding).otherwise(
            F.min(start_event).over(scope_window.orderBy(F.desc("place")))
        )

    partner = F.when(is_secret, find_nearest(~is_secret)).otherwise(
        find_nearest(is_secret)
    )
    return (
        boundaries.withColumn("place", position)
        .withColumn("other", partner)
        .withColumn("distance", F.expr("other.offset + if(opens, start, -end)"))
        .select(*parts.columns, "distance", F.col("other.start").alias("partner_start"))
    )


def _pair_overlapping_parts(parts: DataFrame) -> DataFrame:
    """Pair overlapping complementary parts where one of the two is a URL password."""
    other_parts = _explode_to_bins(parts).select(F.struct("*").alias("other"))
    distance = F.expr("greatest(other.start - end, start - other.end)")
    same_bin = F.expr(
        "doc_id <=> other.doc_id AND scope = other.scope AND bin = other.bin"
    )
    overlaps_url_password = F.expr("'url_password' IN (kind, other.kind)") & (
        distance < 0
    )
    is_complementary = F.expr("(role = 'secret') != (other.role = 'secret')")
    return (
        _explode_to_bins(parts)
        .join(other_parts, same_bin & overlaps_url_password & is_complementary)
        .withColumn("distance", distance)
        .select(*parts.columns, "distance", F.col("other.start").alias("partner_start"))
    )


def _find_candidate_parts(docs: DataFrame) -> DataFrame:
    """Return the candidate credential parts, each with its role and scope index."""
    kind = F.col("kind")
    is_strong = kind.isin([detector.kind for detector in STRONG_DETECTORS])
    role = F.when(kind.isin(*_IDENTIFIER_KINDS), "identifier").when(
        kind.isin(*_ENDPOINT_KINDS), "endpoint"
    )
    running_window = Window.partitionBy("doc_id").orderBy("start")
    return (
        find_spans(docs, [*STRONG_DETECTORS, *WEAK_DETECTORS, _SCOPE_BOUNDARY_DETECTOR])
        .select(
            "doc_id",
            "kind",
            role.otherwise("secret").alias("role"),
            "start",
            "end",
            F.count_if(kind == _SCOPE_BOUNDARY_DETECTOR.kind)
            .over(running_window)
            .alias("scope"),
            is_strong.alias("strong"),
            F.max(F.when(is_strong, F.col("end")))
            .over(running_window)
            .alias("reported_to"),
        )
        .filter(
            (kind != _SCOPE_BOUNDARY_DETECTOR.kind)
            & F.expr("strong OR end > coalesce(reported_to, 0)")
        )
        .drop("reported_to")
    )


def _explode_to_bins(parts: DataFrame) -> DataFrame:
    """Explode each part into one row per bin that it spans.

    Parts of the same kind never overlap, so bins stay small even in documents with many matches.
    """
    bins_expr = f"sequence(start DIV {_BIN_WIDTH}, end DIV {_BIN_WIDTH})"
    return parts.withColumn("bin", F.explode(F.expr(bins_expr)))
