"""Native column expressions for defensive typing, parsing and labelling.

Every function returns a ``Column`` built from Spark built-ins, so the work stays
inside whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from mercurio.schemas import MONEY, PRICE

# Signed number: optional sign, digits, then at most one '.' or ',' group.
SIGNED_NUMBER = r"[-+]?\d+(?:[.,]\d+)?"
# Unsigned number, as read from scraped price cells.
UNSIGNED_NUMBER = r"\d+(?:[.,]\d+)?"
# "Name (Category)": the last parenthesised group is the category.
NAME_CATEGORY = r"^(.*)\s\(([^()]+)\)$"

# Accepted shapes before a cast; Spark's casts are lenient ('2025' is a date).
ISO_DATE = r"^\d{4}-\d{1,2}-\d{1,2}$"
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?(Z|[+-]\d{2}(:?\d{2})?)?$"
ITEM_DATETIME = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?)?$"
DAY_FIRST_DATE = r"^\d{1,2}/\d{1,2}/\d{4}$"

# Label used by the reporting layer for missing values.
NOT_PROVIDED = "Não informado"

RETRYABLE_STATUS = (429, 500, 502, 503, 504)
ACCEPTED_ORDER_STATUS = ("pago", "pendente", "cancelado", "reembolsado")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def first_number(col, pattern: str = SIGNED_NUMBER) -> Column:
    """First match of ``pattern`` in the text, NULL when there is none."""
    return F.regexp_substr(_c(col), F.lit(pattern))


def parse_amount_text(col) -> Column:
    """Amount text as double: first signed number, comma read as decimal point."""
    return F.translate(first_number(col), ",", ".").try_cast("double")


def parse_amount(col) -> Column:
    """An amount that may arrive as a number or as text, as double.

    Numeric columns pass through; text yields its first signed number with a
    comma read as decimal point, NULL without one. For JSON values, where a
    number and a text must be told apart per row, see
    :func:`mercurio.sources.api_pages.json_amount`.
    """
    c = _c(col)
    kind = F.typeof(c)
    numeric = kind.isin("tinyint", "smallint", "int", "bigint", "float", "double") \
        | kind.startswith("decimal")
    return F.when(numeric, c.try_cast("double")).otherwise(parse_amount_text(c.cast("string")))


_SHAPES = {"date": ISO_DATE, "timestamp": ISO_DATETIME, "timestamp_ntz": ITEM_DATETIME}


def safe_cast(col, type_name: str) -> Column:
    """NULL instead of an error for values that do not have the type's shape.

    Dates and timestamps are checked against their text shape first, because
    Spark's casts accept partial text ('2025' as a date); numbers use
    ``try_cast``.
    """
    c = _c(col)
    shape = _SHAPES.get(type_name)
    if shape is None:
        return c.try_cast(type_name)
    return F.when(c.cast("string").rlike(shape), c.try_cast(type_name))


def parse_price(col) -> Column:
    """Scraped price text as double: first unsigned number, comma read as point."""
    return F.translate(first_number(col, UNSIGNED_NUMBER), ",", ".").try_cast("double")


def parse_list_price(col) -> Column:
    """List price text as decimal(24,9): first signed number read strictly.

    A match holding a comma is not a valid decimal and fails the job, as the
    catalog rules demand, rather than silently becoming NULL.
    """
    match = first_number(col)
    return (F.when(match.contains(","),
                   F.raise_error(F.concat(F.lit("invalid list price: "), match)))
            .otherwise(match.try_cast(PRICE)).cast(PRICE))


def normalize_boolean(col) -> Column:
    """'1'/'S' true, '0'/'N' false, anything else NULL (no trimming or folding)."""
    c = _c(col)
    return (F.when(c.isin("1", "S"), F.lit(True))
            .when(c.isin("0", "N"), F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


def parse_iso_timestamp(col) -> Column:
    """ISO-8601 date or date-time; no zone means UTC; anything else NULL."""
    c = _c(col)
    return F.when(c.rlike(ISO_DATETIME), c.try_cast("timestamp"))


def parse_timestamp_multi(col) -> Column:
    """ISO-8601 first, then day-first d/M/yyyy at midnight UTC, else NULL."""
    c = _c(col)
    day_first = F.when(c.rlike(DAY_FIRST_DATE), F.try_to_timestamp(c, F.lit("d/M/yyyy")))
    return F.coalesce(parse_iso_timestamp(c), day_first)


def parse_item_timestamp(col) -> Column:
    """``YYYY-MM-DD`` optionally followed by space or T and ``HH:MM:SS[.f]``."""
    c = _c(col)
    return F.when(c.rlike(ITEM_DATETIME), c.try_cast("timestamp"))


def parse_strict_date(col) -> Column:
    """A date only for ``YYYY-M(M)-D(D)`` text naming a real day, else NULL."""
    c = _c(col)
    return F.when(c.rlike(ISO_DATE), c.try_cast("date"))


def exact_money(col) -> Column:
    """Double price to decimal(24,9), rounded half-up, before any arithmetic."""
    return _c(col).try_cast(PRICE)


def line_revenue(qty, price) -> Column:
    """``coalesce(qty, 0) * price`` exactly as decimal(38,9); NULL price gives NULL."""
    q = F.coalesce(_c(qty), F.lit(0)).cast("decimal(13,0)")
    return (_c(price).cast(PRICE) * q).cast(MONEY)


def quantity_valid(col) -> Column:
    """A quantity is valid when present; zero and negatives are valid."""
    return _c(col).isNotNull()


def completeness(*cols) -> Column:
    """Number of non-NULL values among ``cols``; empty strings count as present."""
    total = F.lit(0)
    for c in cols:
        total = total + _c(c).isNotNull().cast("int")
    return total


def default_label(col, label: str = NOT_PROVIDED) -> Column:
    """Replace NULL by a display label."""
    return F.coalesce(_c(col), F.lit(label))


def status_label(col) -> Column:
    """true 'Ativo', false 'Inativo', NULL 'Não informado'."""
    c = _c(col)
    return (F.when(c, F.lit("Ativo")).when(~c, F.lit("Inativo"))
            .otherwise(F.lit(NOT_PROVIDED)))


def fallback_flag(col) -> Column:
    """True for rows found only by the generic fallback parser."""
    return _c(col) == F.lit("fallback")


def business_day(col) -> Column:
    """Timestamp to its calendar day in the session time zone (UTC)."""
    return F.to_date(_c(col))


def strip_space(col) -> Column:
    """Text without leading and trailing white space of any kind, tabs and no-break spaces included."""
    return F.regexp_replace(_c(col), r"(?U)^\s+|\s+$", "")


def split_name_category(col) -> Column:
    """Struct (name, category) split at the last ``(...)``; no match: (trimmed, NULL)."""
    c = _c(col)
    matched = c.rlike(NAME_CATEGORY)
    name = F.when(matched, strip_space(F.regexp_extract(c, NAME_CATEGORY, 1))).otherwise(strip_space(c))
    cat = F.when(matched, strip_space(F.regexp_extract(c, NAME_CATEGORY, 2)))
    return F.struct(name.alias("name"), cat.alias("category"))


def pct_half_up(part, whole) -> Column:
    """``100 * part / whole`` rounded half-up to 2 decimals, as double.

    Integer division keeps ties exact: floor((20000*part + whole) / (2*whole))
    hundredths. NULL when ``whole`` is 0 or NULL.
    """
    p = _c(part).cast("long")
    w = _c(whole).cast("long")
    hundredths = F.call_function("div", p * F.lit(20000) + w, w * F.lit(2))
    return F.when(w > 0, hundredths.cast("double") / F.lit(100.0))
