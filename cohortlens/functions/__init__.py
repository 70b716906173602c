"""Native column expressions for cleansing and formatting assessment data."""

from cohortlens.functions.cleanse import (
    assemble_entity_id,
    canonical_entity_id,
    canonicalize_label,
    classify_parsed_score,
    classify_score,
    clean_entity_id,
    date_candidates,
    date_format_label,
    date_window_quality,
    entity_number,
    extract_year,
    lenient_int,
    max_text,
    normalize_code,
    normalize_entity_id,
    parse_date_strict,
    parse_mixed_date,
    parse_number,
    number_from_stripped,
    score_ratio,
    score_text,
    sentinel_quality,
    strip_text,
)
from cohortlens.functions.format import (
    percent_text,
    signed_points_text,
    thousands,
)

__all__ = [
    "assemble_entity_id",
    "entity_number",
    "canonical_entity_id",
    "classify_parsed_score",
    "clean_entity_id",
    "date_candidates",
    "max_text",
    "number_from_stripped",
    "score_text",
    "canonicalize_label",
    "classify_score",
    "date_format_label",
    "date_window_quality",
    "extract_year",
    "lenient_int",
    "normalize_code",
    "normalize_entity_id",
    "parse_date_strict",
    "parse_mixed_date",
    "parse_number",
    "percent_text",
    "score_ratio",
    "sentinel_quality",
    "signed_points_text",
    "strip_text",
    "thousands",
]
