"""Pure Python reference parsers for integers, dates and timestamps. Malformed text raises ValueError."""

import re
from datetime import date, datetime


def to_integer(text: str | None) -> int | None:
    if text is None:
        return None
    number = _extract_integers(r"(-?\d+)(?:\.0)?", text)[0]
    if not -(2**63) <= number < 2**63:
        raise ValueError(text)
    return number


def to_date(text: str | None) -> date | None:
    if text in (None, "0000"):
        return None
    return date(*_extract_integers(r"(\d{4})(?:-(\d\d)(?:-(\d\d))?)?", text))


def to_time(text: str | None) -> datetime | None:
    if text is None:
        return None
    return datetime(
        *_extract_integers(
            r"(\d{4})-(\d\d)-(\d\d)[T ](\d\d):(\d\d):(\d\d)(?:Z|\+00:00)?", text
        )
    )


def parse_path_timestamp(path: str) -> datetime:
    return datetime(
        *_extract_integers(r".*(\d{4})-(\d\d)-(\d\d)_(\d\d)-(\d\d)-(\d\d)\.csv", path)
    )


def _extract_integers(pattern: str, text: str) -> list[int]:
    match = re.fullmatch(pattern, text, re.ASCII | re.DOTALL)
    if not match:
        raise ValueError(text)
    return [int(group) for group in match.groups(default="1")]
