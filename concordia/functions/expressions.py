"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from concordia.config import DEFAULT_POLICY, Policy

# A decimal number with optional sign, fraction and exponent, padded by white space. Java's
# double parser behind Spark's cast also takes forms such as '1d' or '0x1p3'; this pattern
# keeps the reading to plain decimal text.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Empty text or white space only.
BLANK_TEXT = r"^\s*$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_live(status: str | Column = "company_status", policy: Policy = DEFAULT_POLICY) -> Column:
    """Status is exactly one of the live values."""
    return col(status).isin(*policy.live_statuses)


def is_home(country: str | Column = "company_country", policy: Policy = DEFAULT_POLICY) -> Column:
    return col(country) == F.lit(policy.home_country)


def is_foreign(country: str | Column = "company_country", policy: Policy = DEFAULT_POLICY) -> Column:
    """A known country other than the home country; a blank or lower-case form is foreign."""
    c = col(country)
    return c.isNotNull() & (c != F.lit(policy.home_country))


def is_blank(text: str | Column) -> Column:
    """Empty or white space only; NULL stays NULL."""
    return col(text).rlike(BLANK_TEXT)


def is_manager(level: str | Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Seniority at manager level or above; NULL and unknown codes are false."""
    return F.coalesce(col(level).isin(*policy.manager_levels), F.lit(False))


def contact_country(policy: Policy = DEFAULT_POLICY) -> Column:
    """Work country, else private country, else the home country; a blank does not fall through."""
    return F.coalesce(F.col("primaryCountry"), F.col("personalCountry"), F.lit(policy.home_country))


def contact_counts(policy: Policy = DEFAULT_POLICY) -> Column:
    """Neither suspended nor deleted: both flags must equal the text '0'; NULL fails."""
    ok = F.lit(policy.flag_ok)
    return F.coalesce((F.col("isSuspended") == ok) & (F.col("isDeleted") == ok), F.lit(False))


def revenue_value(text: str | Column) -> Column:
    """Revenue in millions as a double; unparsable, blank, non-finite or zero text gives NULL."""
    t = col(text).cast("string")
    v = F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
    finite = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    return F.when(finite & (v != F.lit(0.0)), v)


def scale_revenue(value: str | Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Millions to whole units, rounded half away from zero; NULL when it does not fit a bigint.

    Decimal arithmetic on the number as written keeps exact halves exact.
    """
    exact = col(value).cast("string").try_cast("decimal(30,12)")
    return F.round(exact * F.lit(int(policy.revenue_multiplier)).cast("decimal(7,0)"), 0).try_cast("bigint")


def revenue_problem(text: str | Column) -> Column:
    """'blank' or 'unparsable' for present revenue text that does not read as a finite number."""
    t = col(text)
    v = F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
    readable = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    return (
        F.when(t.isNull(), F.lit(None))
        .when(t.rlike(BLANK_TEXT), F.lit("blank"))
        .when(~readable, F.lit("unparsable"))
    )


def is_logo_placeholder(url: str | Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """The address contains the placeholder marker in any letter case."""
    return F.lower(col(url)).contains(policy.logo_placeholder.lower())


def joined_codes(codes: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Distinct codes of a group, sorted as text (byte order) and joined by the separator.

    `codes` is the per-row code expression; NULLs are skipped, so a group of NULLs gives ''.
    """
    return F.array_join(F.array_sort(F.collect_set(codes)), policy.code_separator)


def normalize_revenue(text: str | Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Revenue text in millions as whole units: parsed, zero read as unknown, scaled and rounded."""
    return scale_revenue(revenue_value(text), policy)
