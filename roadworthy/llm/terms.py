"""Terms of long texts, a bounded stretch at a time."""

from __future__ import annotations

from collections.abc import Iterator

# Terms of about this many bytes of text are held at once.
STRETCH_BYTES = 1 << 20
ENGLISH_LETTERS = b"abcdefghijklmnopqrstuvwxyz"
SPACES = b" \t\n\x0b\x0c\r"


def splitter(separators: bytes) -> bytes:
    """A translation table that turns the separators into spaces and A-Z into a-z."""
    table = bytearray(range(256))
    table[ord("A") : ord("Z") + 1] = ENGLISH_LETTERS
    for byte in separators:
        table[byte] = ord(" ")
    return bytes(table)


def ascii_except(kept: bytes) -> bytes:
    """All ASCII characters but ``kept``, with letters kept in either case."""
    return bytes(b for b in range(128) if bytes([b]).lower() not in kept)


def terms_of(text: str, table: bytes) -> Iterator[list[bytes]]:
    """The terms between separators, in order, as one list for each stretch of the text."""
    data, start = text.encode().translate(table), 0
    while start < len(data):
        end = data.find(b" ", start + STRETCH_BYTES)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end
