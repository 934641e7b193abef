"""Severity level detection for log messages, as column expressions.

The cascade, first hit wins:

1. an existing non-empty level field, ASCII upper-cased, not trimmed;
2. the upper-case word after a leading ``d/d/d  h:m:s`` timestamp (JVM
   loggers);
3. the upper-case word after a ``{file:line}`` marker, followed by ``-`` or
   ``:`` (Python task loggers);
4. the most severe keyword found anywhere, case-sensitive, with no ASCII
   letter on either side (digits and ``_`` are boundaries, so ``\\b`` would be
   wrong);

then WARNING becomes WARN and FATAL and CRITICAL become ERROR.  Unknown words
found by steps 1-3 pass through.  No hit gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.maps import let

JVM_LEVEL = r"^\d+/\d+/\d+\s+\d+:\d+:\d+\s+([A-Z]+)\s"
PYTHON_LEVEL = r"\{[^{}]+:[^{}]+\}\s+([A-Z]+)\s*[-:]"
# Severity keywords, most severe first; the first one present wins.
KEYWORDS = ["CRITICAL", "FATAL", "ERROR", "WARNING", "WARN", "INFO", "DEBUG", "TRACE"]
# Level aliases folded into the canonical names: WARNING is WARN, FATAL and
# CRITICAL are ERROR (see normalize_level).

_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_upper(c: Column) -> Column:
    """Upper-case ASCII letters only; other characters stay as they are."""
    return F.translate(c, _LOWER, _UPPER)


def _captured(text: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def level_from_jvm_line(text: Column) -> Column:
    return _captured(text, JVM_LEVEL)


def level_from_python_line(text: Column) -> Column:
    return _captured(text, PYTHON_LEVEL)


def level_from_keywords(text: Column) -> Column:
    out = F.lit(None).cast("string")
    for word in reversed(KEYWORDS):
        out = F.when(text.rlike(f"(?<![A-Za-z]){word}(?![A-Za-z])"), F.lit(word)).otherwise(out)
    return out


def normalize_level(level: Column) -> Column:
    """ASCII upper-case, then fold the aliases.  Written as replacements on a
    single reference so the level expression is evaluated once per row."""
    up = ascii_upper(level)
    return F.regexp_replace(F.regexp_replace(up, "^WARNING$", "WARN"), "^(FATAL|CRITICAL)$", "ERROR")


def log_level(existing: Column, text: Column) -> Column:
    """The whole cascade over an existing level field and the message text.
    Each input is evaluated once per row."""

    def cascade(pair: Column) -> Column:
        given, body = pair["given"], pair["body"]
        found = F.coalesce(
            F.when(given.isNotNull() & (given != ""), given),
            level_from_jvm_line(body),
            level_from_python_line(body),
            level_from_keywords(body),
        )
        return normalize_level(found)

    return let(F.struct(existing.alias("given"), text.alias("body")), cascade)
