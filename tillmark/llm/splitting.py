"""Split long texts into chunks so that an operator's working memory does not grow with text length."""

import re
from collections.abc import Iterator

# No word or byte-level split pattern match crosses the start of whitespace or looks ahead past it.
_SAFE_BOUNDARY = re.compile(r"(?<=\S)[ \t\r\n]")


def split_at_safe_boundaries(text: str, chunk_chars: int) -> Iterator[str]:
    """Split the full text at the first safe boundary after every `chunk_chars` characters. Yields at least one chunk."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + chunk_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]
