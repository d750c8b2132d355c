"""Column -> Column helpers.

Every helper returns a built-in Spark expression, so the work stays in the JVM
and inside whole-stage code generation; nothing here calls back into Python.
ANSI mode may be on in the caller's session, so casts that could fail are
guarded by a pattern test or written with ``try_*`` functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as text: optional sign, digits with an optional fraction,
# optional exponent. Excludes NaN, Infinity and Java's 'd'/'f' suffixes.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Leading or trailing Unicode white space.
OUTER_SPACE_PATTERN = r"(?U)^\s+|\s+$"

# ISO 8601 calendar date, optionally with a time, fraction and zone designator.
ISO_DATE_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$"
)
COMPACT_DATE_PATTERN = r"^[0-9]{8}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def trim_ws(c) -> Column:
    """Strip leading and trailing Unicode white space (spaces, tabs, breaks, NBSP)."""
    return F.regexp_replace(_col(c), OUTER_SPACE_PATTERN, "")


def blank_to_null(c) -> Column:
    """NULL when the text is NULL or only white space, else the text unchanged."""
    c = _col(c)
    return F.when(F.length(trim_ws(c)) > 0, c)


def missing_to_null(c) -> Column:
    """Turn a floating-point NaN into SQL NULL; other values pass unchanged."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def finite(c) -> Column:
    """True when a double is neither NULL, NaN nor infinite."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def decimal_text(c) -> Column:
    """True when the trimmed text is a decimal number."""
    return trim_ws(_col(c).cast("string")).rlike(DECIMAL_PATTERN)


def parse_decimal(c) -> Column:
    """Text (or number) -> double; NULL when missing or not a decimal number.

    Numbers pass through; text is trimmed and must match DECIMAL_PATTERN, so
    'NaN', 'inf' and words give NULL instead of a special value.
    """
    c = _col(c)
    return once(trim_ws(c.cast("string")), lambda text: F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double")))


def strict_or_null(value: Column, bad: Column, message: str, strict: bool) -> Column:
    """Return ``value``; where ``bad`` holds, fail the job (strict) or give NULL."""
    if strict:
        return F.when(bad, F.raise_error(F.lit(message))).otherwise(value)
    return F.when(~bad | bad.isNull(), value)


def round_half_even_long(c) -> Column:
    """Round a double half to even (2.5 -> 2, 3.5 -> 4) and store it as bigint."""
    return F.bround(_col(c).cast("double"), 0).cast("long")


def truncate_long(c) -> Column:
    """Decimal text or number -> bigint, truncated toward zero; NULL when unparsable."""
    d = parse_decimal(c)
    return F.when(finite(d), d.cast("long"))


POINT_METADATA = {"crs": "EPSG:4326", "axis_order": "x=longitude,y=latitude"}


def point_from_text(lon, lat) -> Column:
    """WGS 84 point struct(x=longitude, y=latitude) from coordinate text.

    NULL when either coordinate is missing, not a decimal number or not finite.
    """
    both = F.struct(parse_decimal(lon).alias("x"), parse_decimal(lat).alias("y"))
    return once(both, lambda p: F.when(finite(p["x"]) & finite(p["y"]), p))


def located(lon, lat) -> Column:
    """Generator of columns x and y, dropping rows without a valid point on the globe."""
    return F.inline(F.filter(F.array(point_from_text(lon, lat)), lambda p: (F.abs(p["y"]) <= 90) & (F.abs(p["x"]) <= 180)))


def crs_point(point: Column, name: str = "point") -> Column:
    """Alias a point column, recording its coordinate reference system in the field metadata."""
    return point.alias(name, metadata=POINT_METADATA)


def title_case(c) -> Column:
    """Title-case text: each maximal run of letters gets an upper-case first
    character and lower-case rest; runs of non-letters are kept as they are.

    'AS_NEW' -> 'As_New', "BRAINE-L'ALLEUD" -> "Braine-L'Alleud". Unlike
    ``initcap``, a word restarts after every non-letter, not only after spaces.
    """
    c = _col(c)
    pieces = F.regexp_extract_all(c, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))
    )
    return F.when(c.isNotNull(), F.array_join(cased, ""))


def repair_text(c) -> Column:
    """Replace every U+FFFD replacement character with the letter 'e'."""
    return F.translate(_col(c), "�", "e")


def prefix_before(c, sep: str = "_") -> Column:
    """The part of the text before the first ``sep`` (the whole text if absent)."""
    return F.substring_index(_col(c), sep, 1)


def day_written(c) -> Column:
    """Calendar date written at the start of the text: 'yyyy-MM-dd…' or 'yyyyMMdd'.

    The day is taken as written, never shifted by an offset or time zone.
    Any other text (or an impossible date) gives NULL.
    """
    c = _col(c)
    head = F.regexp_extract(c, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    compact = F.regexp_extract(c, r"^([0-9]{8})$", 1)
    return F.coalesce(
        F.when(head != "", F.try_to_date(head, "yyyy-MM-dd")),
        F.when(compact != "", F.try_to_date(compact, "yyyyMMdd")),
    )


def iso_date(c, strict: bool = True) -> Column:
    """Strict ISO 8601 text -> date, keeping the day as written.

    Accepts 'yyyy-MM-dd' optionally followed by 'T', a time, a fraction and 'Z'
    or '+hh:mm', and 'yyyyMMdd'. Other non-null text fails the job when
    ``strict`` and gives NULL otherwise.
    """
    c = _col(c)
    well_formed = c.rlike(ISO_DATE_PATTERN) | c.rlike(COMPACT_DATE_PATTERN)
    day = F.when(well_formed, day_written(c))
    if not strict:
        return day  # NULL already where the text is no date
    bad = c.isNotNull() & day.isNull()
    return strict_or_null(day, bad, "unparsable ISO 8601 date", strict=True)


def _accent_table() -> tuple[str, str]:
    """Precomposed Latin letters and the base letter their canonical
    decomposition starts with, derived from the Unicode database."""
    import unicodedata

    src, dst = [], []
    for block in (range(0xC0, 0x250), range(0x1E00, 0x1F00)):
        for code in block:
            ch = chr(code)
            parts = unicodedata.normalize("NFD", ch)
            if len(parts) > 1 and all(unicodedata.combining(m) for m in parts[1:]):
                src.append(ch)
                dst.append(parts[0])
    return "".join(src), "".join(dst)


_ACCENTED, _BASE = _accent_table()


def strip_accents(c) -> Column:
    """Remove accents: precomposed letters become their base letter and
    combining marks are dropped (Unicode decomposition with marks removed)."""
    return F.regexp_replace(F.translate(_col(c), _ACCENTED, _BASE), r"\p{M}+", "")


def normalize_name(c) -> Column:
    """Comparison form of a place name: trimmed, lower case, accents removed,
    U+FFFD read as 'e'."""
    return F.lower(strip_accents(repair_text(trim_ws(_col(c)))))
