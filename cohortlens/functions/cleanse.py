"""Column expressions that clean raw assessment text.

Each function takes a ``Column`` (or a column name) and returns a ``Column`` built only from
native Spark SQL functions, so it runs inside whole-stage code generation on the executors and
applies equally to batch and streaming DataFrames.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens import config

ColumnOrName = Column | str

# A plain decimal: optional sign, digits with an optional fraction or a fraction alone, and an
# optional exponent. Java's `$` would also match before a final line break, so `\z` ends it.
NUMERIC_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
US_LONG_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
US_SHORT_DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: ColumnOrName, chars: str = config.STRIP_CHARS) -> Column:
    """Remove leading and trailing spaces and no-break spaces; tabs and inner text stay."""
    return F.btrim(_col(c), F.lit(chars))


def normalize_code(c: ColumnOrName) -> Column:
    """Join key of a code such as a session ID: stripped and upper-cased, nothing else repaired."""
    return F.upper(strip_text(c))


def clean_entity_id(c: ColumnOrName) -> Column:
    """An entity ID stripped, upper-cased and cleared of hyphens (the input of ``canonical_entity_id``)."""
    return F.replace(F.upper(strip_text(c)), F.lit("-"), F.lit(""))


def canonical_entity_id(
    cleaned: ColumnOrName,
    prefix: str = config.LEARNER_ID_PREFIX,
    width: int = config.LEARNER_ID_WIDTH,
) -> Column:
    """Canonical ID from a cleaned ID: bare digits, or ``prefix`` and digits, become ``prefix``
    plus the number without leading zeros, left-padded to at least ``width`` digits and never
    cut; any other text is returned as it is."""
    return assemble_entity_id(cleaned, entity_number(cleaned, prefix), prefix, width)


def entity_number(cleaned: ColumnOrName, prefix: str = config.LEARNER_ID_PREFIX) -> Column:
    """The number of a cleaned numeric ID without leading zeros ('0' for all zeros); '' when the
    ID is not bare digits or ``prefix`` and digits."""
    return F.regexp_extract(_col(cleaned), rf"^(?:{prefix})?0*([0-9]+)\z", 1)


def assemble_entity_id(
    cleaned: ColumnOrName,
    number: ColumnOrName,
    prefix: str = config.LEARNER_ID_PREFIX,
    width: int = config.LEARNER_ID_WIDTH,
) -> Column:
    """``prefix`` and ``number`` padded to ``width`` when there is a number, else the cleaned ID."""
    cleaned, number = _col(cleaned), _col(number)
    padded = F.lpad(number, F.greatest(F.length(number), F.lit(width)), "0")
    return F.when(number != "", F.concat(F.lit(prefix), padded)).otherwise(cleaned)


def normalize_entity_id(
    c: ColumnOrName,
    prefix: str = config.LEARNER_ID_PREFIX,
    width: int = config.LEARNER_ID_WIDTH,
) -> Column:
    """Canonical entity ID: ``prefix`` plus the number, zero-padded to ``width`` but never cut.

    The text is stripped, upper-cased and cleared of hyphens. Bare digits, or the prefix followed by
    digits, become the prefix and the number without leading zeros, padded to at least ``width``
    digits ('7', 'vu7', 'VU-0007', '000007' give 'VU0007'; '12345' gives 'VU12345'). Any other text
    is returned cleaned. NULL stays NULL. Staging computes ``clean_entity_id`` once as a column and
    applies ``canonical_entity_id`` to it, so the cleaning runs once per row.
    """
    return canonical_entity_id(clean_entity_id(c), prefix, width)


def extract_year(c: ColumnOrName) -> Column:
    """First run of '20' and two digits anywhere in a label, as text; NULL when there is none."""
    return F.nullif(F.regexp_extract(_col(c), "(20[0-9]{2})", 1), F.lit(""))


def lenient_int(c: ColumnOrName) -> Column:
    """Stripped text read as a 32-bit integer when it is an optional sign and digits, else NULL."""
    s = strip_text(c)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("int"))


def sentinel_quality(
    c: ColumnOrName,
    sentinels: dict[str, str] = config.MATRICULATION_SENTINELS,
) -> Column:
    """Quality label of a numeric text: missing, one of the sentinel labels, or provided."""
    raw = _col(c)
    label = F.when(raw.isNull() | (strip_text(raw) == ""), F.lit("missing"))
    for text, name in sentinels.items():
        label = label.when(raw == text, F.lit(name))
    return label.otherwise(F.lit("provided"))


def parse_date_strict(c: ColumnOrName) -> Column:
    """ISO ``yyyy-mm-dd`` text to a date. NULL passes; any other text that is not a real calendar
    date fails the job when the column is computed, whatever the session's ANSI setting."""
    raw = _col(c)
    parsed = F.when(raw.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(raw, "yyyy-MM-dd"))
    return (
        F.when(raw.isNull(), F.lit(None).cast("date"))
        .when(parsed.isNotNull(), parsed)
        .otherwise(F.raise_error(F.concat(F.lit("malformed ISO date: "), raw)).cast("date"))
    )


def canonicalize_label(
    c: ColumnOrName,
    aliases: dict[str, str] = config.COMPETENCY_ALIASES,
) -> Column:
    """Canonical label by case-insensitive alias lookup; unknown labels are stripped, case kept."""
    stripped = strip_text(c)
    key = F.upper(stripped)
    lookup = F.create_map(*[F.lit(x) for pair in aliases.items() for x in pair])
    return F.coalesce(F.try_element_at(lookup, key), stripped)


def _iso_text(year: Column, month: Column, day: Column) -> Column:
    return F.concat_ws("-", year, month, day)


def date_candidates(stripped: ColumnOrName, pivot: int = config.TWO_DIGIT_YEAR_PIVOT) -> tuple[Column, Column, Column]:
    """The date a stripped text names under each of the three formats (NULL where it does not
    match the whole text or names no real calendar date), in the order they are tried.

    Each format is recognised by its pattern, rewritten as ``yyyy-m-d`` and read by a date cast,
    which rejects impossible dates such as February 30 without a formatter per row.
    """
    s = _col(stripped)
    iso = F.when(s.rlike(ISO_DATE_PATTERN), s.try_cast("date"))
    parts = F.split(s, "/")
    month, day, year = parts.getItem(0), parts.getItem(1), parts.getItem(2)
    us_long = F.when(s.rlike(US_LONG_DATE_PATTERN), _iso_text(year, month, day).try_cast("date"))
    yy = year.try_cast("int")
    full_year = F.when(yy + 2000 >= pivot, yy + 1900).otherwise(yy + 2000).cast("string")
    us_short = F.when(s.rlike(US_SHORT_DATE_PATTERN), _iso_text(full_year, month, day).try_cast("date"))
    return iso, us_long, us_short


def parse_mixed_date(c: ColumnOrName, pivot: int = config.TWO_DIGIT_YEAR_PIVOT) -> Column:
    """Date read by the first of ISO, month/day/4-digit year and month/day/2-digit year that
    matches the whole stripped text and names a real calendar date; NULL otherwise. A two-digit
    year yy is 20yy, or 19yy when 20yy would reach ``pivot``."""
    return F.coalesce(*date_candidates(strip_text(c), pivot))


def date_format_label(c: ColumnOrName, pivot: int = config.TWO_DIGIT_YEAR_PIVOT) -> Column:
    """Label of the format that ``parse_mixed_date`` used, or 'unparsed'."""
    iso, us_long, us_short = date_candidates(strip_text(c), pivot)
    return (
        F.when(iso.isNotNull(), F.lit(config.DATE_FORMAT_ISO))
        .when(us_long.isNotNull(), F.lit(config.DATE_FORMAT_US_LONG))
        .when(us_short.isNotNull(), F.lit(config.DATE_FORMAT_US_SHORT))
        .otherwise(F.lit(config.DATE_UNPARSED))
    )


def date_window_quality(
    c: ColumnOrName,
    lo: _dt.date = config.WINDOW_START,
    hi: _dt.date = config.WINDOW_END,
) -> Column:
    """'unparsed' for a NULL date, else whether it lies inside [lo, hi] (both bounds inside)."""
    d = _col(c)
    return (
        F.when(d.isNull(), F.lit(config.DATE_UNPARSED))
        .when((d < F.lit(lo)) | (d > F.lit(hi)), F.lit(config.DATE_OUTSIDE_WINDOW))
        .otherwise(F.lit(config.DATE_IN_WINDOW))
    )


def number_from_stripped(s: ColumnOrName) -> Column:
    """A stripped text as a double when it is a plain decimal, else NULL."""
    s = _col(s)
    return F.when(s.rlike(NUMERIC_PATTERN), s.try_cast("double"))


def parse_number(c: ColumnOrName) -> Column:
    """Stripped text as a double when it is a plain decimal; NaN, INF, '5F' and '' give NULL."""
    return number_from_stripped(strip_text(c))


def score_ratio(score: Column, max_score: Column) -> Column:
    """Uncapped score fraction: score / max when both are numbers and max is above zero."""
    return F.when(score.isNotNull() & (max_score > 0), score / max_score)


def score_text(score_raw: ColumnOrName) -> Column:
    """The score as the classifier reads it: stripped, upper-cased, NULL as ''."""
    return F.upper(F.coalesce(strip_text(score_raw), F.lit("")))


def max_text(max_raw: ColumnOrName) -> Column:
    """The maximum as the classifier reads it: stripped, NULL as ''."""
    return F.coalesce(strip_text(max_raw), F.lit(""))


def classify_parsed_score(
    s: ColumnOrName,
    m: ColumnOrName,
    s_num: ColumnOrName,
    m_num: ColumnOrName,
    pass_fail: tuple[str, ...] = config.PASS_FAIL_SCORES,
) -> Column:
    """Nine-way score class from the read texts (``score_text``, ``max_text``) and their numbers."""
    s, m, s_num, m_num = _col(s), _col(m), _col(s_num), _col(m_num)
    return (
        F.when(s.isin(*pass_fail), F.lit("pass_fail"))
        .when(s == "", F.lit("missing_score"))
        .when(s_num.isNull(), F.lit("other_non_numeric_score"))
        .when(m == "", F.lit("numeric_score_missing_max"))
        .when(m_num.isNull(), F.lit("non_numeric_max_score"))
        .when(m_num <= 0, F.lit("non_positive_max_score"))
        .when(s_num < 0, F.lit("negative_score"))
        .when(s_num > m_num, F.lit("above_max_score"))
        .otherwise(F.lit(config.VALID_SCORE))
    )


def classify_score(
    score_raw: ColumnOrName,
    max_raw: ColumnOrName,
    pass_fail: tuple[str, ...] = config.PASS_FAIL_SCORES,
) -> Column:
    """Nine-way score quality class; the first matching rule wins."""
    s, m = score_text(score_raw), max_text(max_raw)
    return classify_parsed_score(s, m, number_from_stripped(s), number_from_stripped(m), pass_fail)
