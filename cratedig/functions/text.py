"""Text normalization as Spark column expressions.

Spark has no Unicode normalization function, so folding is derived from
Python's `unicodedata` for every code point: `translate` where the
decomposition, minus marks, is one character; a lookup in two literals where it
is several (ligatures, fractions, squared words); arithmetic for Hangul
syllables; and a regex that removes marks already present in decomposed form.
Everything stays in the JVM.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hangul syllables are numbered by their leading consonant, vowel and trailing consonant.
_HANGUL = range(0xAC00, 0xD7A4)
_LEADS, _VOWELS, _TRAILS = ("".join(map(chr, r)) for r in (range(0x1100, 0x1113), range(0x1161, 0x1176), range(0x11A8, 0x11C3)))


def _is_mark(form: str, ch: str) -> bool:
    # Canonical folding drops category Mn; compatibility folding drops every
    # character with a non-zero combining class.
    if form == "NFD":
        return unicodedata.category(ch) == "Mn"
    return unicodedata.combining(ch) != 0


def _ranges_class(codepoints: list[int]) -> str:
    parts = []
    start = prev = None
    for cp in codepoints:
        if prev is not None and cp == prev + 1:
            prev = cp
            continue
        if start is not None:
            parts.append((start, prev))
        start = prev = cp
    if start is not None:
        parts.append((start, prev))
    body = "".join(
        f"\\x{{{a:X}}}" if a == b else f"\\x{{{a:X}}}-\\x{{{b:X}}}" for a, b in parts
    )
    return f"[{body}]"


@functools.lru_cache(maxsize=None)
def _fold_tables(form: str) -> tuple[str, str, tuple[tuple[str, str], ...], str]:
    src, dst, multi = [], [], []
    marks = []
    for cp in range(0x80, 0x110000):
        if 0xD800 <= cp < 0xE000:
            continue
        ch = chr(cp)
        if _is_mark(form, ch):
            marks.append(cp)
            continue
        if cp in _HANGUL:
            continue
        folded = "".join(c for c in unicodedata.normalize(form, ch) if not _is_mark(form, c))
        if folded == ch:
            continue
        if len(folded) == 1:
            src.append(ch)
            dst.append(folded)
        else:
            multi.append((ch, folded))
    return "".join(src), "".join(dst), tuple(multi), _ranges_class(marks)


def _hangul_parts(char: Column) -> Column:
    """The letters of one Hangul syllable."""
    number = F.conv(F.hex(F.encode(char, "UTF-16BE")), 16, 10).cast("int") - _HANGUL.start
    part = lambda letters, at: F.substr(F.lit(letters), at, F.lit(1))
    trail = number % 28
    return F.concat(part(_LEADS, F.floor(number / 588).cast("int") + 1), part(_VOWELS, F.floor(number % 588 / 28).cast("int") + 1),
                    F.when(trail > 0, part(_TRAILS, trail)).otherwise(""))


def fold_accents(col: Column, form: str = "NFD") -> Column:
    """Decompose (NFD, or NFKD for compatibility forms) and drop the marks.

    NFD drops category Mn; NFKD drops characters with a combining class.
    One-to-one foldings are a single `translate`. Characters that expand to
    several are looked up one by one, only in strings that hold one. Text that
    is plain ASCII, at once or after `translate`, skips the steps left: their
    patterns test each character against hundreds of ranges.
    """
    src, dst, multi, marks = _fold_tables(form)
    out = F.translate(col, src, dst)
    keys = "".join(ch for ch, _ in multi)
    expansions = F.split(F.lit("\n".join(folded for _, folded in multi)), "\n")

    def expand(char: Column) -> Column:
        place = F.position(char, F.lit(keys))
        return (F.when(char.between(chr(_HANGUL.start), chr(_HANGUL[-1])), _hangul_parts(char))
                .when(place > 0, F.element_at(expansions, place)).otherwise(char))

    several = _ranges_class(sorted([*map(ord, keys), *_HANGUL]))
    expanded = F.array_join(F.transform(F.split(out, ""), expand), "")
    rest = F.regexp_replace(F.when(out.rlike(several), expanded).otherwise(out), marks, "")
    ascii_only = lambda text: F.octet_length(text) == F.length(text)
    return F.when(ascii_only(col), col).when(ascii_only(out), out).otherwise(rest)


# Portuguese articles and prepositions removed from identity text, in the
# order they are removed.
CANONICAL_STOP_WORDS = ("da", "de", "do", "das", "dos", "d", "e", "a", "o", "as", "os")


def canonical_text(col: Column) -> Column:
    """Identity text for matching names: lower-case, unaccented, no stop words.

    Steps: null to ''; lower-case; NFD fold; every character other than a
    letter, digit, '_' or whitespace becomes a space; each stop word between
    two spaces is replaced by one space (left to right, without overlap, in
    the listed order); runs of three or more equal characters become one;
    whitespace squeezed and trimmed.
    """
    s = fold_accents(F.lower(F.coalesce(col, F.lit(""))), "NFD")
    s = F.regexp_replace(s, r"(?U)[^\p{L}\p{N}_\s]", " ")
    for word in CANONICAL_STOP_WORDS:
        s = F.replace(s, F.lit(f" {word} "), F.lit(" "))
    s = F.regexp_replace(s, r"(.)\1{2,}", "$1")
    return squeeze(s)


def squeeze(col: Column) -> Column:
    """Collapse whitespace runs to one space and trim whitespace at both ends."""
    return F.regexp_replace(F.regexp_replace(col, r"(?U)\s+", " "), r"^ | $", "")


def normalize_title(col: Column) -> Column:
    """Compatibility-fold, lower-case; anything outside a-z0-9 becomes a space."""
    s = F.lower(fold_accents(F.coalesce(col, F.lit("")), "NFKD"))
    s = F.regexp_replace(s, r"[^a-z0-9 ]+", " ")
    return squeeze(s)


def normalize_name(col: Column) -> Column:
    """Compatibility-fold, lower-case; anything outside a-z0-9 and space is deleted."""
    s = F.lower(fold_accents(F.coalesce(col, F.lit("")), "NFKD"))
    s = F.regexp_replace(s, r"[^a-z0-9 ]+", "")
    return squeeze(s)


# Edition words removed from release titles (whole words, any case).
EDITION_WORDS = (
    "deluxe", "deluxo", "expanded", "expandido", "expandida", "remaster",
    "remasterizado", "remasterizada", "edicao especial", "special edition",
    "clean", "explicit", "acoustic", "ao vivo", "live", "anniversary",
    "versao", "version",
)


def strip_edition(col: Column) -> Column:
    """Fold accents, drop brackets, punctuation runs and edition words; keep case."""
    s = fold_accents(F.coalesce(col, F.lit("")), "NFKD")
    s = F.regexp_replace(s, r"[()\[\]{}\-–—_:;!?.]+", " ")
    words = "|".join(EDITION_WORDS)
    s = F.regexp_replace(s, rf"(?iU)\b(?:{words})\b", " ")
    return squeeze(s)


def partition_slug(col: Column) -> Column:
    """Each run of characters outside A-Za-z0-9._- becomes '_'."""
    return F.regexp_replace(col, r"[^A-Za-z0-9._-]+", "_")


def trim_all(col: Column) -> Column:
    """Trim whitespace (tabs, carriage returns, Unicode spaces) at both ends."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def word_hit(padded: Column, words) -> Column:
    """True when the space-padded text holds ' w ' for any of the words."""
    pattern = "|".join(_quote(w) for w in words)
    return padded.rlike(f" (?:{pattern}) ")


def _quote(word: str) -> str:
    return "".join("\\" + c if not c.isalnum() else c for c in word)
