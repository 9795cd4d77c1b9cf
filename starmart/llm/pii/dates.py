"""Format-preserving pseudonymization of numeric dates and dates with English month names.

All formats share one permutation of the dates from 1900 to 2099. If the result doesn't fit the
format, such as a day above 9 in a one-digit field, the permutation is reapplied until it does
(cycle walking). This preserves field widths and is reversible, with two caveats: formats that can
represent any date agree on a pseudonym but narrower ones may differ, and a full month name leaks
its length.
"""

import re
from collections.abc import Callable
from datetime import date

from starmart.llm.pii.feistel import FeistelPermutation

DATE_ORDINAL_RANGE = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
# English month names. The first three letters of each form its abbreviation.
MONTHS = "january february march april may june july august september october november december".split()
# Ordinal suffixes for the days that don't use "th".
ORDINAL_SUFFIXES = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}

_MONTH_ABBREVIATIONS = [name[:3] for name in MONTHS]
_MONTH_PATTERN = f"(?i:{'|'.join(MONTHS + _MONTH_ABBREVIATIONS)})"
_DAY_PATTERN = r"\d\d?(?:st|nd|rd|th)?"

NUMERIC_DATE_PATTERN = (
    r"\d{4}(?:-\d\d-|/\d\d?/)\d\d?|\d\d-\d\d-\d{4}|\d\d?(?:/\d\d?/|\.\d\d?\.)\d{4}"
)
TEXTUAL_DATE_PATTERN = (
    rf"{_DAY_PATTERN}\.? (?:of )?{_MONTH_PATTERN}\.?,? \d{{4}}"
    rf"|\d\d?-{_MONTH_PATTERN}-\d{{4}}"
    rf"|{_MONTH_PATTERN}\.? {_DAY_PATTERN},? \d{{4}}"
)


def numeric_date(text: str, permute: FeistelPermutation) -> str | None:
    """Pseudonymize a numeric date, preserving its field order and separator.

    Year-last dates are parsed day-first, unless they use slashes and the first field is at most 12.
    A day-first date with slashes maps to another day above 12 so it parses back in the same order.
    """
    separator = re.search(r"\D", text)[0]
    parts = text.split(separator)
    requires_unambiguous_day = False
    if len(parts[0]) == 4:
        field_order = ("year", "month", "day")
    elif separator == "/" and int(parts[0]) <= 12:
        field_order = ("month", "day", "year")
    else:
        field_order, requires_unambiguous_day = (
            "day",
            "month",
            "year",
        ), separator == "/"

    def format_date(day: date) -> str | None:
        if requires_unambiguous_day and day.day <= 12:
            return None
        return separator.join(
            f"{getattr(day, field):0{len(part)}}"
            for field, part in zip(field_order, parts)
        )

    return _permute_date(
        text, permute, format_date, **dict(zip(field_order, map(int, parts)))
    )


def worded_date(text: str, permute: FeistelPermutation) -> str | None:
    """Pseudonymize a date that contains a month name.

    The month keeps its case and abbreviated or full form. Any ordinal suffix matches the new day.
    """
    day_digits, suffix, year = re.search(r"(\d+)([a-z]*)\D+(\d{4})", text).groups()
    month_name = re.search(_MONTH_PATTERN, text)[0]
    month_names = _MONTH_ABBREVIATIONS if len(month_name) == 3 else MONTHS
    apply_case = (
        str.upper
        if month_name.isupper()
        else str.lower if month_name.islower() else str.title
    )
    template = (
        text.removesuffix(year)
        .replace(day_digits + suffix, "{day}")
        .replace(month_name, "{month}")
    )

    def format_date(day: date) -> str:
        ordinal = f"{day.day}{ORDINAL_SUFFIXES.get(day.day, 'th')}"
        day_text = ordinal if suffix else f"{day.day:0{len(day_digits)}}"
        return template.format(
            day=day_text, month=apply_case(month_names[day.month - 1])
        ) + str(day.year)

    return _permute_date(
        text,
        permute,
        format_date,
        int(year),
        month_names.index(month_name.lower()) + 1,
        int(day_digits),
    )


def _permute_date(
    text: str,
    permute: FeistelPermutation,
    format_date: Callable[[date], str | None],
    year: int,
    month: int,
    day: int,
) -> str | None:
    """Cycle-walk to the first date whose formatted field widths match those of ``text``.

    Return None if the input date is invalid, out of range or doesn't format back to ``text``.
    """
    try:
        current = date(year, month, day)
    except ValueError:
        return None
    if current.toordinal() not in DATE_ORDINAL_RANGE or format_date(current) != text:
        return None
    while True:
        current = date.fromordinal(
            *permute.fields([current.toordinal()], [DATE_ORDINAL_RANGE], "date")
        )
        if (formatted := format_date(current)) and _widths(formatted) == _widths(text):
            return formatted


def _widths(text: str) -> list[int]:
    return [len(field) for field in re.findall(r"\w+", text)]
