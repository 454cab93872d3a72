"""Column expressions that type the portal's text, all built from JVM-side functions.

Each returns a ``Column`` so it fuses into whole-stage code generation; none raises under
ANSI mode: text that does not parse becomes null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import preset


def strip_text(col: Column, chars: str = preset.WHITESPACE) -> Column:
    """Strip Unicode white space from both ends; null stays null, blank becomes ''."""
    return F.btrim(col, F.lit(chars))


def flag_value(
    col: Column,
    true_tokens: Sequence[str] = preset.FLAG_TRUE_TOKENS,
    false_tokens: Sequence[str] = preset.FLAG_FALSE_TOKENS,
    stripped: bool = False,
) -> Column:
    """Yes/no text to a nullable boolean: stripped and upper-cased, then an explicit map.

    Anything that is not a known token (``yes``, ``1``, blank, ``DESCONOCIDO``) becomes null.
    ``stripped`` says the text has been stripped already.
    """
    norm = F.upper(col) if stripped else normalized_flag(col)
    return F.when(norm.isin(*true_tokens), F.lit(True)).when(norm.isin(*false_tokens), F.lit(False)).otherwise(
        F.lit(None).cast("boolean")
    )


def normalized_flag(col: Column) -> Column:
    """The form a flag is compared in: stripped and upper-cased."""
    return F.upper(strip_text(col))


def parse_amount(col: Column, stripped: bool = False) -> Column:
    """A double when the stripped text is a plain number or an infinity; else null.

    The pattern keeps out forms a bare cast would accept (``1d``, ``0x1p3``, ``NaN``) and
    forms with separators or symbols (``1,234.50``, ``RD$ 10``).
    """
    text = col if stripped else strip_text(col)
    is_inf = text.rlike(preset.INFINITY_PATTERN)
    negative = F.startswith(text, F.lit("-"))
    return (
        F.when(is_inf & negative, F.lit(float("-inf")))
        .when(is_inf, F.lit(float("inf")))
        .when(text.rlike(preset.AMOUNT_PATTERN), text.try_cast("double"))
    )


def parse_date(col: Column, stripped: bool = False) -> Column:
    """A valid calendar date written yyyy-MM-dd, optionally with a time; else null."""
    text = col if stripped else strip_text(col)
    return F.when(text.rlike(preset.DATE_PATTERN), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def parse_int_code(col: Column, stripped: bool = False) -> Column:
    """An int when the stripped text is an integral number (``7`` and ``7.0`` alike); else null."""
    text = col if stripped else strip_text(col)
    value = F.when(text.rlike(preset.AMOUNT_PATTERN) & ~text.rlike(preset.INFINITY_PATTERN), text.try_cast("double"))
    return F.when((value == F.floor(value)) & (F.abs(value) <= 2147483647), value.cast("int"))


def blank_to_null(col: Column) -> Column:
    """'' becomes null, as a round trip through CSV does before staging."""
    return F.when(col != F.lit(""), col)


def removal_reason(amount: Column, ceiling: float = preset.AMOUNT_CEILING) -> Column:
    """Why a parsed amount is removed: the first of null, negative and extreme; null when kept."""
    return (
        F.when(amount.isNull(), F.lit(preset.REASON_NULL))
        .when(amount < 0, F.lit(preset.REASON_NEGATIVE))
        .when(amount >= F.lit(float(ceiling)), F.lit(preset.REASON_EXTREME))
    )


def is_valid_amount(amount: Column, ceiling: float = preset.AMOUNT_CEILING) -> Column:
    """0 <= amount < ceiling; zero is valid, null is not."""
    return F.coalesce((amount >= 0) & (amount < F.lit(float(ceiling))), F.lit(False))


def to_cents(amount: Column) -> Column:
    """A double amount as decimal(18,2), rounded half away from zero."""
    return F.round(amount, 2).cast("decimal(18,2)")
