"""Scalar ``Column -> Column`` functions.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation. Strict parsers fail the job on malformed text through
``raise_error``, independently of the session's ANSI setting; lenient ones
return NULL. None depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from restock.config import DEFAULT_POPULARITY, JITTER_HIGH, JITTER_LOW, SAFETY_FACTOR

MONEY = "decimal(10,2)"
REVENUE = "decimal(20,2)"
_SECONDS_PER_DAY = 86400
# \z, unlike $, does not match before a final line break.
_WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"
_ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# What a decimal number leaves when its digits are taken away.
_DECIMAL_MARKS = ("", ".", "-", "-.", "+", "+.")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strict(parsed: Column, raw: Column, what: str) -> Column:
    """``parsed``, but fail the job when ``raw`` is set and did not parse."""
    message = F.concat(F.lit(f"malformed {what}: '"), raw, F.lit("'"))
    # coalesce evaluates ``parsed`` once and reaches the error only when it is NULL.
    return F.coalesce(parsed, F.when(raw.isNotNull(), F.raise_error(message)))


def sentence_case(c: Column | str) -> Column:
    """Trim U+0020 spaces, upper-case the first character and lower-case the rest.

    ``'  ŒUF sac XL 3 '`` gives ``'Œuf sac xl 3'``. Unlike ``initcap`` only the
    first character of the whole text is capitalised. NULL stays NULL.
    """
    t = F.trim(_col(c))
    return F.concat(F.upper(F.left(t, F.lit(1))), F.lower(F.substring(t, 2, 1 << 30)))


def strict_cast(c: Column | str, type_: str, what: str = "value") -> Column:
    """Text (surrounding spaces ignored) cast to ``type_``; text that does not parse fails the job."""
    raw = _col(c)
    return _strict(F.trim(raw).try_cast(type_), raw, what)


def strict_decimal(c: Column | str, type_: str = MONEY, what: str = "decimal") -> Column:
    """Decimal text (surrounding spaces ignored) rounded half away from zero; malformed text fails."""
    return strict_cast(c, type_, what)


def lenient_amount(c: Column | str) -> Column:
    """Sale amount as decimal(10,2), NULL when empty, malformed or too large.

    An amount is an optional sign and digits 0-9 with at most one dot; only U+0020
    spaces may stand around it. A decimal comma (``'33,44'``), an exponent
    (``'1e3'``), a tab or line break, other digits or ``'N/A'`` are malformed. Rounds
    half away from zero, so ``'0.005'`` gives 0.01 and ``'0.004'`` gives 0.00.
    """
    text = F.trim(_col(c))
    return F.when(F.translate(text, "0123456789", "").isin(*_DECIMAL_MARKS), text.try_cast(MONEY))


def strict_timestamp(c: Column | str, what: str = "timestamp", separators: str = "T ") -> Column:
    """Zoneless timestamp from ``YYYY-MM-DD<sep>HH:MM:SS[.f up to 6 digits]`` text; other text fails.

    ``separators`` lists the characters allowed between date and time. The cast
    reads other layouts too, so punctuation is checked in its fixed places, and
    digits only where the cast would also take a space or a time zone. This costs
    a fraction of looking at every character.
    """
    raw = _col(c)
    n = F.length(raw)

    def at(pos: int) -> Column:
        return F.substring(raw, pos, 1)

    fraction = (n <= 26) & (at(20) == ".") & (F.translate(F.substring(raw, 21, 6), "0123456789", "") == "")
    layout = ((at(11).isin(*separators)) & at(19).between("0", "9") & ((n == 19) | (n >= 21) & fraction)
              & (at(5) == "-") & (at(8) == "-") & (at(14) == ":") & (at(17) == ":"))
    return _strict(F.when(layout, raw.try_cast("timestamp_ntz")), raw, what)


def collection_form(c: Column | str) -> Column:
    """``'epoch'`` when the text is a whole number (optional sign), else ``'iso'``."""
    return F.when(_col(c).rlike(_WHOLE_NUMBER), F.lit("epoch")).when(_col(c).isNotNull(), F.lit("iso"))


def mixed_date(c: Column | str) -> Column:
    """Resolve a collection field that is either epoch seconds or an ISO date.

    A whole number is seconds since 1970-01-01 UTC and gives the UTC calendar day,
    rounding toward earlier instants (so ``'20250304'`` is 1970-08-23). Other text
    must be ``YYYY-MM-DD`` or the job fails. Integer arithmetic keeps the result
    independent of the session time zone.
    """
    raw = _col(c)
    seconds = raw.try_cast("long")
    whole_days = ((seconds - F.pmod(seconds, F.lit(_SECONDS_PER_DAY))) / _SECONDS_PER_DAY).cast("int")
    iso = F.when(raw.rlike(_ISO_DATE), raw.try_cast("date"))
    resolved = F.when(raw.rlike(_WHOLE_NUMBER), F.date_from_unix_date(whole_days)).otherwise(iso)
    return _strict(resolved, raw, "collection date")


def event_day(c: Column | str) -> Column:
    """Calendar day of a zoneless timestamp."""
    return F.to_date(_col(c))


def fill_count(c: Column | str) -> Column:
    """A missing count or unit total becomes 0."""
    return F.coalesce(_col(c), F.lit(0).cast("long"))


def fill_revenue(c: Column | str) -> Column:
    """A missing revenue becomes a decimal zero (a double zero would turn the column into a double)."""
    return F.coalesce(_col(c), F.lit(0).cast(REVENUE))


def fill_popularity(c: Column | str, default: int = DEFAULT_POPULARITY) -> Column:
    """A missing or NULL trend popularity becomes the default."""
    return F.coalesce(_col(c), F.lit(default).cast("int"))


def horizon_day(day: Column | str, offset: Column | str | int) -> Column:
    """The day ``offset`` days after ``day``."""
    off = F.lit(offset) if isinstance(offset, int) else _col(offset)
    return F.date_add(_col(day), off)


def whole_units(prediction: Column | str) -> Column:
    """Round a predicted demand up to whole units, never below 0."""
    return F.greatest(F.lit(0).cast("long"), F.ceil(_col(prediction)).cast("long"))


def target_stock(demand: Column | str, factor: float = SAFETY_FACTOR) -> Column:
    """Safety stock for one day: ``ceil(factor x demand)``, from the already rounded demand."""
    return F.ceil(_col(demand) * F.lit(float(factor))).cast("long")


def jitter_factor(seed: int, product_id: Column | str, offset: Column | str, feature_index: int,
                  low: float = JITTER_LOW, high: float = JITTER_HIGH) -> Column:
    """Deterministic uniform factor in [low, high) per product, offset and feature.

    The first 8 hex digits of MD5 over ``'seed|product_id|offset|k'`` read as an
    unsigned integer h give ``low + (high - low) x h / 2^32``. Being a pure function
    of its inputs, it does not depend on partitioning or on the run.
    """
    text = F.concat_ws("|", F.lit(str(seed)), _col(product_id), _col(offset).cast("string"),
                       F.lit(str(feature_index)))
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double")
    width = round(high - low, 12)  # 0.30 exactly, not 1.15 - 0.85 in binary floating point
    return F.lit(low) + F.lit(width) * h / F.lit(float(1 << 32))
