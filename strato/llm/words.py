"""Words of whole texts as bytes."""

#: A-Z to a-z; letters, digits and all non-ASCII bytes stay, any other byte ends a word.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or 48 <= c <= 57 or c > 127 else 32 for c in range(256))


def words(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters, digits and non-ASCII characters."""
    return (text or "").encode().translate(WORD_BYTES).split()
