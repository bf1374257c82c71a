"""Text expressions: collated comparison, enum domains, sizes and id parsing.

The database compares strings ignoring case and accents, while the web layer
compares them exactly.  ``folded`` gives the database comparison; plain
``==`` gives the exact one.  Trailing blanks are significant in both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..sources.schema import DESCRIPTION_MAX_BYTES

CASE_ACCENT_INSENSITIVE = "UNICODE_CI_AI"

# Enum domains, in declared order; the stored spelling is this canonical one.
USER_ROLES = ("user", "admin")
USER_STATUSES = ("activo", "inactivo")
TASK_STATUSES = ("pendiente", "en progreso", "completada")
OPEN_TASK_STATUSES = ("pendiente", "en progreso")


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def folded(c) -> Column:
    """The value under the case- and accent-insensitive collation."""
    return F.collate(col(c), CASE_ACCENT_INSENSITIVE)


def same_text(a: Column, b: Column) -> Column:
    """``a`` equals ``b`` ignoring case and accents (NULL if either is NULL)."""
    return folded(a) == folded(b)


def equals_folded(c, value: str) -> Column:
    return folded(c) == F.lit(value)


def canonical(c, domain: tuple[str, ...]) -> Column:
    """The canonical spelling of an enum value, NULL when it is outside the domain."""
    out = None
    for v in domain:
        cond = equals_folded(c, v)
        out = F.when(cond, F.lit(v)) if out is None else out.when(cond, F.lit(v))
    return out


def canonical_or_stored(c, domain: tuple[str, ...]) -> Column:
    """Canonical spelling when the value matches the domain, else the value as stored."""
    return F.coalesce(canonical(c, domain), col(c))


def in_domain(c, domain: tuple[str, ...]) -> Column:
    """True when the (non-NULL) value matches the domain ignoring case and accents."""
    return canonical(c, domain).isNotNull()


def enum_ok(c, domain: tuple[str, ...]) -> Column:
    """NULL passes; any other value must match the domain."""
    return col(c).isNull() | in_domain(c, domain)


def code_points(c) -> Column:
    return F.char_length(col(c))


def utf8_bytes(c) -> Column:
    return F.octet_length(col(c))


def text_fits(c, max_chars: int) -> Column:
    return code_points(c) <= max_chars


def description_fits(c) -> Column:
    return col(c).isNull() | (utf8_bytes(c) <= DESCRIPTION_MAX_BYTES)


def signed_integer_id(text) -> Column:
    """An id written as an optional minus sign and decimal digits, else NULL."""
    t = col(text)
    return F.when(t.rlike(r"^-?[0-9]+\z"), t.try_cast("bigint"))


def blank_or_null(c) -> Column:
    return col(c).isNull() | (col(c) == F.lit(""))
