"""Text clean-up expressions for raw CRM, HR and plan exports.

All are built-in column expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, with empty or space-only values as NULL."""
    return F.nullif(F.trim(col_(c)), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL, empty or only spaces."""
    return F.coalesce(F.trim(col_(c)) == F.lit(""), F.lit(True))


def norm_email(c: Column | str) -> Column:
    """E-mail as a match key: trimmed and lower-cased."""
    return F.lower(F.trim(col_(c)))


def norm_label(c: Column | str) -> Column:
    """Label as a match key: trimmed and lower-cased."""
    return F.lower(F.trim(col_(c)))


def clean_text(c: Column | str) -> Column:
    """Text up to its last opening bracket, with only ASCII letters, digits, bars and inner spaces left."""
    before_bracket = F.regexp_replace(col_(c), r"\[[^\[]*$", "")
    return F.trim(F.regexp_replace(before_bracket, "[^0-9a-zA-Z| ]+", ""))


# Suffix some portals append to staff logins.
PORTAL_SUFFIX = ".portal"


def normalize_login(c: Column | str, suffix: str = PORTAL_SUFFIX) -> Column:
    """Login as a match key: trimmed, lower-cased, portal suffix removed."""
    pattern = "(" + suffix.replace(".", r"\.") + ")$"
    return F.regexp_replace(F.lower(F.trim(col_(c))), pattern, "")


# Spellings of "true" found in boolean-as-text CRM columns.
TRUE_WORDS = ("true", "yes", "t")


def text_is_true(c: Column | str) -> Column:
    """Boolean-as-text to a non-NULL boolean; anything not a yes-word is False."""
    return F.coalesce(norm_label(c).isin(*TRUE_WORDS), F.lit(False))


def not_true(c: Column | str) -> Column:
    """True when a boolean column is False or NULL."""
    return ~F.coalesce(col_(c), F.lit(False))


def split_items(c: Column | str, sep: str) -> Column:
    """Delimited text to an array of trimmed, non-empty items (NULL gives [])."""
    parts = F.split(F.coalesce(col_(c), F.lit("")), F.lit(sep), -1)
    trimmed = F.transform(parts, lambda x: F.trim(x))
    return F.filter(trimmed, lambda x: x != F.lit(""))


def first_letter_upper(c: Column | str) -> Column:
    """Trimmed text with the first letter upper-case and the rest lower-case."""
    t = F.trim(col_(c))
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))


def prefix_before(c: Column | str, sep: str) -> Column:
    """Text up to the first ``sep`` (the whole text when absent)."""
    return F.substring_index(col_(c), sep, 1)


def rule_label(value: Column, rules, default: str | None = None) -> Column:
    """First-match label from ordered rules.

    ``rules`` is a sequence of ``(kind, pattern, label)`` with kind 'equals',
    'prefix' or 'contains'; matching trims the value and ignores case. The
    first rule that matches wins; no match gives ``default``.
    """
    v = F.lower(F.trim(value))
    out = None
    for kind, pattern, label in rules:
        p = pattern.lower()
        cond = {"equals": v == p, "prefix": v.startswith(p), "contains": v.contains(p)}[kind]
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    fallback = F.lit(default) if default is not None else F.lit(None).cast("string")
    return fallback if out is None else out.otherwise(fallback)
