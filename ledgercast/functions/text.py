"""Parsers for raw strings. Malformed input never fails the job: each parser returns a sentinel value instead.

Nearly all input is clean, so the parsers try the raw value first and only trim it if that fails.
"""

from collections.abc import Sequence

from ledgercast.functions.sql import case_when, literal, sql_literals

# The code points with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))
# Strings that represent a missing value in the exports, after trimming.
NULL_PLACEHOLDERS = ("", "?")
# A birth number is a YYMMDD date, with this offset added to the month for women.
FEMALE_MONTH_OFFSET = 50


def matches(text: str, pattern: str) -> str:
    """Check whether the entire string matches the regular expression."""
    return rf"({text} RLIKE r'\A{pattern}\z')"


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"btrim({text}, {literal(WHITESPACE)})"


def is_missing(text: str) -> str:
    """Check whether the string is null, blank or a null placeholder."""
    return f"({text} IS NULL OR {trim_whitespace(text)} IN ({sql_literals(NULL_PLACEHOLDERS)}))"


def blank_to_null(text: str) -> str:
    """Trim the string and convert missing values to null."""
    return f"IF({is_missing(text)}, NULL, {trim_whitespace(text)})"


def code_index(text: str, codes: Sequence[str]) -> str:
    """Return the trimmed string's 1-based index in ``codes`` (no commas allowed): null if missing, 0 if unknown."""
    code_list = literal(",".join([*codes, *NULL_PLACEHOLDERS]))
    raw_index, trimmed_index = (
        f"find_in_set({expr}, {code_list})" for expr in (text, trim_whitespace(text))
    )
    return f"get(sequence(0, {len(codes)}), IF({raw_index} > 0, {raw_index}, {trimmed_index}))"


def to_number(text: str, whole: bool = False) -> str:
    """Parse a signed decimal with up to 12 integer digits. If ``whole`` is set, any fractional digits must be zero.

    Returns a double: null if the string is missing and NaN if it is malformed.
    """
    pattern = r"[+-]?[0-9]{1,12}" + (r"(?:\.0+)?" if whole else r"(?:\.[0-9]+)?")
    valid_cases = [
        (matches(expr, pattern), f"double({expr})")
        for expr in (text, trim_whitespace(text))
    ]
    return case_when([*valid_cases, (f"NOT {is_missing(text)}", "double('NaN')")])


def _parse_date(text: str, month: str) -> str:
    iso_date = (
        f"concat('19', substr({text}, 1, 2), '-', {month}, '-', substr({text}, 5, 2))"
    )
    return rf"IF({text} RLIKE r'\A[0-9]{{6}}', try_cast({iso_date} AS date), NULL)"


def to_date(text: str) -> str:
    """Parse the first six characters as a YYMMDD date in the 1900s, ignoring any trailing time."""
    return _parse_date(text, f"substr({text}, 3, 2)")


def _birth_month(birth_number: str) -> str:
    return f"try_cast(substr({birth_number}, 3, 2) AS int)"


def birth_date(birth_number: str) -> str:
    """Extract the date of birth from a birth number."""
    month = _birth_month(birth_number)
    return _parse_date(
        birth_number,
        f"string({month} - IF({month} > {FEMALE_MONTH_OFFSET}, {FEMALE_MONTH_OFFSET}, 0))",
    )


def gender(birth_number: str) -> str:
    """Derive the gender (``F`` or ``M``) from a birth number."""
    return f"IF({_birth_month(birth_number)} > {FEMALE_MONTH_OFFSET}, 'F', 'M')"
