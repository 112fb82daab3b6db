"""Parse raw strings into typed values. Malformed input returns null instead of raising an error."""

from collections.abc import Sequence

# Patterns for the string formats in the source extracts. Here \d matches ASCII digits only.
PLAIN_DECIMAL = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+) *\z"
WITH_WHOLE_PART = r"\A *[+-]?\d+(?:\.\d*)? *\z"
SCIENTIFIC_OR_NAN = r"\A *(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN) *\z"
WHOLE_NUMBER = r"\A[+-]?\d+\z"
DIGITS_AND_MINUS_SIGNS = r"\A[0-9-]*+\z"
ISO_DATE = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
MONTH_START = r"\A(?!0000)\d{4}-(?:0[1-9]|1[0-2])-01\z"
NUMBER_PLACEHOLDER = r"\A__[^\n]*__\z"
EMBEDDED_DIGITS = r"\d+"
EMBEDDED_INTEGER = r"-?\d+"
EMBEDDED_DECIMAL = r"-?\d+\.?\d*"
LIST_SEPARATOR = r",\s*(?:and\s+)?|\s+and\s+"
YEARS = r"(\d+) Years"
MONTHS = r"and (\d+) Months"


def matches(text: str, pattern: str) -> str:
    """Check whether the regular expression matches anywhere in the text."""
    return f"({text} RLIKE r'{pattern}')"


def blank_to_null(text: str) -> str:
    """Replace empty strings with null, leaving other values unchanged."""
    return f"IF({text} = '', NULL, {text})"


def null_if_infinite(number: str) -> str:
    """Replace infinity, the result of parsing a number that overflows, with null.

    Modulo infinity leaves finite values unchanged and turns infinite ones into NaN. Unlike a comparison,
    it references the expression only once, so the string is parsed only once.
    """
    return f"nanvl(({number}) % double('inf'), NULL)"


def null_if_out_of_range(number: str, low: float, high: float) -> str:
    """Return the number if it is within the inclusive range, else null."""
    return f"IF({number} BETWEEN {low} AND {high}, {number}, NULL)"


def plain_double(text: str) -> str:
    """Parse digits with an optional sign and decimal point as a double, ignoring surrounding spaces."""
    return null_if_infinite(
        f"IF({matches(text, PLAIN_DECIMAL)}, try_cast({text} AS double), NULL)"
    )


def plain_int(text: str) -> str:
    """Parse a plain decimal as an int, truncating the fraction. Return null on 32-bit overflow.

    The string itself is truncated, because casting via double would round 0.99999999999999999 to 1.
    Single digits skip the regex.
    """
    return f"""
        CASE WHEN octet_length({text}) = 1 AND {text} >= '0' AND {text} <= '9' THEN try_cast({text} AS int)
             WHEN {matches(text, WITH_WHOLE_PART)} THEN try_cast(substring_index({text}, '.', 1) AS int)
             WHEN {matches(text, PLAIN_DECIMAL)} THEN 0 END"""


def all_bare_ints(texts: Sequence[str]) -> str:
    """Check that the strings contain only digits and minus signs, so a direct cast is equivalent to ``plain_int``."""
    return matches(f"concat_ws('', {', '.join(texts)})", DIGITS_AND_MINUS_SIGNS)


def parse_bare_number(text: str, data_type: str) -> str:
    """Cast a number with no surrounding characters to ``'int'`` or ``'double'``. Empty strings return null."""
    number = f"try_cast({blank_to_null(text)} AS {data_type})"
    return number if data_type == "int" else null_if_infinite(number)


def iso_date(text: str) -> str:
    """Parse a valid date in ``yyyy-MM-dd`` format."""
    return f"IF({matches(text, ISO_DATE)}, try_cast({text} AS date), NULL)"


def is_month_start(text: str) -> str:
    """Check whether the text is exactly ``yyyy-MM-01`` with a valid month. Null input returns null."""
    return matches(text, MONTH_START)


def _extract(text: str, pattern: str, data_type: str, group: int = 0) -> str:
    """Extract and cast a regex group. A non-match yields '', which is nulled first as failed casts are very slow."""
    return f"try_cast(nullif(regexp_extract({text}, r'{pattern}', {group}), '') AS {data_type})"


def extract_digits(text: str) -> str:
    """Extract the first run of digits, ignoring any sign: ``41_`` gives 41 and ``-35`` gives 35."""
    return _extract(text, EMBEDDED_DIGITS, "int")


def is_number_placeholder(text: str) -> str:
    """Check whether the text is wrapped in double underscores, the feed's marker for a placeholder number."""
    return f"(startswith({text}, '__') AND {matches(text, NUMBER_PLACEHOLDER)})"


def extract_number_text(text: str, data_type: str) -> str:
    """Extract the first signed ``'int'`` or ``'double'`` as a string: empty if none, null for a placeholder."""
    pattern = EMBEDDED_INTEGER if data_type == "int" else EMBEDDED_DECIMAL
    return f"regexp_extract(IF({is_number_placeholder(text)}, NULL, {text}), r'{pattern}', 0)"


def parse_dirty_number(text: str, data_type: str) -> str:
    """Parse the first signed number in the text as ``'int'`` or ``'double'``. Placeholders return null."""
    return parse_bare_number(extract_number_text(text, data_type), data_type)


def count_list_items(text: str) -> str:
    """Count the items in a list delimited by commas and "and". Null or blank text returns 0."""
    return f"IF(trim({text}) != '', regexp_count({text}, r'{LIST_SEPARATOR}') + 1, 0)"


def parse_years_and_months(text: str) -> str:
    """``10 Years and 6 Months`` gives 10.5; null if either part is missing."""
    return null_if_infinite(
        f"{_extract(text, YEARS, 'double', 1)} + {_extract(text, MONTHS, 'double', 1)} / 12"
    )


def replace_placeholder(text: str, pattern: str) -> str:
    """Replace values matching the pattern with ``'Unknown'``, leaving other values and nulls unchanged."""
    return f"IF({matches(text, pattern)}, 'Unknown', {text})"


def safe_cast(text: str, data_type: str) -> str:
    """Cast text to ``'string'``, ``'int'``, ``'double'`` or ``'date'``. Empty or malformed input returns null."""
    return {
        "string": blank_to_null,
        "int": plain_int,
        "double": plain_double,
        "date": iso_date,
    }[data_type](text)
