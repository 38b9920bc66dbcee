"""Split an analyst's SQL script into statements and extract report metadata from its comments.

Parsing is left to Spark. This module only splits on semicolons, and translates or rejects the few
constructs that Spark would silently interpret differently from standard SQL.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator, Sequence
from datetime import date
from itertools import groupby, pairwise, takewhile
from typing import NamedTuple

_TOKEN_PATTERN = re.compile(
    r"""
      (?P<comment> --[^\n]* | /\* )
    | (?P<blank> ^[ \t]*\\[^\n]* | \s )    # a client's backslash command counts as a blank
    | (?P<text> '(?:[^']|'')*' )
    | (?P<name> "(?:[^"]|"")*" )
    | (?P<numeric> ::\s*(?:numeric|decimal)\b(?!\s*\() | \bAS\s+(?:numeric|decimal)(?=\s*\)) )
    | (?P<today> \bcurrent_date\b (?:\s*\(\s*\))? )
    | (?P<end> ; )
    | (?P<other> `[^`]*` | \w+ | . )
    """,
    re.VERBOSE | re.MULTILINE | re.IGNORECASE,
)
_COMMENT_DELIMITER_PATTERN = re.compile(r"/\*|\*/")
_IGNORED_TOKEN_KINDS = ("comment", "blank")

# A label starts a comment line: a keyword, an optional number or bracketed text, and a colon.
_LABEL_PATTERN = re.compile(
    r"\W*+([^\W\d_]+)\s*+(\d{0,9})(?:\s*+[(\[][^)\]]*+[)\]])*+\s*+(:?)(.*)"
)
_LABEL_TO_FIELD = {"reporte": "titulo", "grain": "grain", "metrica": "metrica"}


class Statement(NamedTuple):
    """A statement's original `text`, its leading `comments` and its `sql` translated for Spark.

    If `fault` is set, the statement failed validation and must not be executed.
    """

    text: str
    comments: str
    sql: str
    fault: str | None


class ReportMetadata(NamedTuple):
    """A statement's report, its step within that report, and whether it is a validation check."""

    reporte: int | None = None
    paso: int = -1
    titulo: str | None = None
    grain: str | None = None
    metrica: str | None = None
    control: bool = False


def split_script(script: str, as_of: date | None = None) -> list[Statement]:
    """Split a script into statements and translate them to Spark SQL.

    Comments may nest, double quotes delimit identifiers, backslashes in strings are literal, and a
    cast to a bare NUMERIC keeps its decimals. Adjacent string literals, which Spark would
    concatenate, are flagged as a missing comma. If given, `as_of` replaces CURRENT_DATE.
    """
    statements = []
    for is_terminator, group in groupby(
        _tokenize(script), key=lambda token: token[0] == "end"
    ):
        tokens = list(group)
        kinds = [kind for kind, _ in tokens if kind not in _IGNORED_TOKEN_KINDS]
        if is_terminator or not kinds:
            continue
        leading_tokens = takewhile(
            lambda token: token[0] in _IGNORED_TOKEN_KINDS, tokens
        )
        has_adjacent_strings = ("text", "text") in pairwise(kinds)
        statements.append(
            Statement(
                text="".join(lexeme for _, lexeme in tokens).strip(),
                comments="\n".join(
                    lexeme for kind, lexeme in leading_tokens if kind == "comment"
                ),
                sql="".join(
                    _translate_token(*token, as_of) for token in tokens
                ).strip(),
                fault=(
                    "two strings follow each other; is a comma missing?"
                    if has_adjacent_strings
                    else None
                ),
            )
        )
    return statements


def parse_report_metadata(statements: Sequence[Statement]) -> list[ReportMetadata]:
    """Return each statement's report metadata, parsed from the comment labels that precede it.

    `REPORTE n: title` starts a report, `Grain: ...` and `Metrica: ...` describe it, and `VERIFY`
    starts its validation checks. Case, accents, a plural s and bracketed text are ignored.
    """
    metadata, current = [], ReportMetadata()
    for statement in statements:
        for line in unicodedata.normalize("NFC", statement.comments).splitlines():
            if not (match := _LABEL_PATTERN.match(line.strip().removesuffix("*/"))):
                continue
            label, number, colon, value = match.groups()
            label = (
                unicodedata.normalize("NFD", label)
                .encode("ascii", "ignore")
                .decode()
                .lower()
            )
            field = _LABEL_TO_FIELD.get(label.removesuffix("s")) if colon else None
            if field == "titulo" and number:
                current = ReportMetadata(int(number), titulo=value.strip())
            elif field in ("grain", "metrica") and current.paso < 0:
                current = current._replace(**{field: value.strip() or None})
            elif label == "verify":
                current = current._replace(control=True)
        current = current._replace(paso=current.paso + 1)
        metadata.append(current)
    return metadata


def _tokenize(script: str) -> Iterator[tuple[str, str]]:
    """Yield `(kind, lexeme)` for each token. Unterminated comments are passed through to Spark."""
    position = 0
    while match := _TOKEN_PATTERN.match(script, position):
        kind, end = match.lastgroup, match.end()
        if match[0] == "/*":
            kind, end, depth = "other", len(script), 0
            for delimiter in _COMMENT_DELIMITER_PATTERN.finditer(script, position):
                depth += 1 if delimiter[0] == "/*" else -1
                if not depth:
                    kind, end = "comment", delimiter.end()
                    break
        yield kind, script[position:end]
        position = end


def _translate_token(kind: str, lexeme: str, as_of: date | None) -> str:
    if kind in _IGNORED_TOKEN_KINDS:
        return lexeme if lexeme.isspace() else " "
    if kind == "text":
        return "'" + lexeme[1:-1].replace("\\", "\\\\").replace("''", "\\'") + "'"
    if kind == "name":
        return "`" + lexeme[1:-1].replace('""', '"').replace("`", "``") + "`"
    if kind == "numeric":
        return f"{lexeme}(38,12)"
    if kind == "today" and as_of:
        return f"DATE '{as_of}'"
    return lexeme
