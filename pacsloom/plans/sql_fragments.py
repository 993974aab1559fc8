"""SQL text shared by the statements of expected results that check the jobs.

Each such statement is plain SQL over views named after the tables. These
fragments spell out, once, the usable-study filter and the DICOM date and
time parsing that several of them need.
"""

USABLE_STUDIES_CTE = """usable AS (
    SELECT * FROM study_responses
    WHERE NumberOfStudyRelatedInstances > 0
      AND StudyInstanceUID IS NOT NULL AND StudyInstanceUID <> ''
      AND PatientID IS NOT NULL AND PatientID <> ''
)"""


def study_date_sql(col: str = "StudyDate") -> str:
    """Eight-digit real date, else null."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '[0-9]{{8}}') "
        f"THEN CAST(try_strptime({col}, '%Y%m%d') AS DATE) END)"
    )


def study_datetime_sql(date_sql: str, col: str = "StudyTime") -> str:
    """Date plus HH[MM[SS[.f]]] time, null when the time is malformed."""
    pattern = "[0-9]{2}([0-9]{2}([0-9]{2}([.][0-9]{1,6})?)?)?"
    hh = f"CAST(substr({col}, 1, 2) AS BIGINT)"
    mm = f"(CASE WHEN length({col}) >= 4 THEN CAST(substr({col}, 3, 2) AS BIGINT) ELSE 0 END)"
    ss = f"(CASE WHEN length({col}) >= 6 THEN CAST(substr({col}, 5, 2) AS BIGINT) ELSE 0 END)"
    frac = f"(CASE WHEN length({col}) > 7 THEN CAST(rpad(substr({col}, 8), 6, '0') AS BIGINT) ELSE 0 END)"
    micros = f"((({hh} * 60 + {mm}) * 60 + {ss}) * 1000000 + {frac})"
    return (
        f"(CASE WHEN {date_sql} IS NOT NULL AND regexp_full_match({col}, '{pattern}') "
        f"AND {hh} < 24 AND {mm} < 60 AND {ss} < 60 "
        f"THEN CAST({date_sql} AS TIMESTAMP) + to_microseconds({micros}) END)"
    )


def modality_key_sql(col: str = "ModalitiesInStudy") -> str:
    """Modality set as the modality map writes it."""
    return (
        f"(CASE WHEN len({col}) = 1 THEN {col}[1] "
        f"ELSE '[' || array_to_string(list_transform({col}, lambda x: coalesce('''' || x || '''', 'None')), ', ') || ']' END)"
    )


# Characters Python's str.strip() removes, as an RE2 class.
_WS = "[\\t\\n\\x0b\\x0c\\r\\x1c-\\x20\\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def clean_text_sql(expr: str) -> str:
    """Remove NUL, strip blanks, cut text over 256 characters to 253 plus '...'."""
    stripped = strip_sql(f"replace({expr}, chr(0), '')")
    return f"(CASE WHEN length({stripped}) > 256 THEN substr({stripped}, 1, 253) || '...' ELSE {stripped} END)"
