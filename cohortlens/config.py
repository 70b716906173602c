"""Default rules of the assessment model: labels, windows, thresholds and source schemas.

Every operator takes these as keyword defaults, so a different programme can pass its own.
"""

from __future__ import annotations

import datetime as _dt

# Characters stripped from both ends of every text key: the plain space and the no-break space.
STRIP_CHARS = " \u00a0"

# Learner IDs: canonical prefix and the minimum number of digits after it.
LEARNER_ID_PREFIX = "VU"
LEARNER_ID_WIDTH = 4

# Competency labels. Keys are upper-cased, stripped labels; values are the seven canonical names.
COMPETENCY_ALIASES: dict[str, str] = {
    "KP": "Knowledge for Practice",
    "PC": "Patient Care",
    "IPC": "Interprofessional Collaboration",
    "PROFESSIONALISM": "Professionalism",
    "PATIENT CARE": "Patient Care",
    "INTERPERSONAL AND COMMUNICATION SKILLS": "Interpersonal and Communication Skills",
    "INTERPROFESSIONAL COLLABORATION": "Interprofessional Collaboration",
    "KNOWLEDGE FOR PRACTICE": "Knowledge for Practice",
    "SYSTEMS-BASED PRACTICE": "Systems-Based Practice",
    "PRACTICE-BASED LEARNING AND IMPROVEMENT": "Practice-Based Learning and Improvement",
}

# Matriculation-year texts that are flagged but kept as numbers.
MATRICULATION_SENTINELS: dict[str, str] = {
    "9999": "likely_null_sentinel",
    "1900": "suspicious_value",
}

# Academic-year window for assessment dates; both bounds are inside.
WINDOW_START = _dt.date(2024, 8, 1)
WINDOW_END = _dt.date(2025, 6, 30)

# A two-digit year yy is 20yy, or 19yy when 20yy would reach this year.
TWO_DIGIT_YEAR_PIVOT = 2069

# Score texts that mean pass or fail (compared after strip and upper-case).
PASS_FAIL_SCORES = ("P", "F")

# Roster status that makes a learner eligible (exact text).
ACTIVE_STATUS = "Active"

# Benchmark rules.
MIN_BENCHMARK_EVENTS = 2
MIN_PEERS = 3
GAP_THRESHOLD = 0.10
GAP_ROUND_DIGITS = 9

# Monitor statuses in display order, with their reader labels.
STATUS_DISPLAY_ORDER = (
    "strength",
    "on_track",
    "monitor",
    "limited_evidence",
    "not_scored",
    "limited_benchmark",
)
STATUS_LABELS: dict[str, str] = {
    "strength": "Strength",
    "on_track": "On track",
    "monitor": "Review suggested",
    "limited_evidence": "Limited evidence",
    "not_scored": "Not scored",
    "limited_benchmark": "Limited benchmark",
}

# Score quality classes, in the order their rules are tried.
SCORE_CLASSES = (
    "pass_fail",
    "missing_score",
    "other_non_numeric_score",
    "numeric_score_missing_max",
    "non_numeric_max_score",
    "non_positive_max_score",
    "negative_score",
    "above_max_score",
    "valid_numeric_in_range",
)
VALID_SCORE = "valid_numeric_in_range"

DATE_IN_WINDOW = "in_expected_window"
DATE_OUTSIDE_WINDOW = "outside_expected_window"
DATE_UNPARSED = "unparsed"

# Labels of the three accepted assessment-date formats, in the order they are tried.
DATE_FORMAT_ISO = "%Y-%m-%d"
DATE_FORMAT_US_LONG = "%m/%d/%Y"
DATE_FORMAT_US_SHORT = "%m/%d/%y"

# Source columns the model reads, per raw table.
LEARNER_COLUMNS = (
    "learner_id",
    "first_name",
    "last_name",
    "cohort",
    "matriculation_year",
    "email",
    "status",
)
SESSION_COLUMNS = ("session_id", "session_title", "block", "delivery_date", "modality")
CROSSWALK_COLUMNS = ("session_id", "competency_domain")
EVENT_COLUMNS = (
    "event_id",
    "learner_id",
    "session_id",
    "instrument",
    "score",
    "max_score",
    "assessment_date",
)

SOURCES: dict[str, tuple[str, ...]] = {
    "learners": LEARNER_COLUMNS,
    "curricular_experiences": SESSION_COLUMNS,
    "competency_crosswalk": CROSSWALK_COLUMNS,
    "assessment_events": EVENT_COLUMNS,
}

# Separator of the raw-variant lists in the dimensions.
VARIANT_SEPARATOR = "; "
