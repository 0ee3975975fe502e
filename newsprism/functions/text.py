"""Article text cleaning as Column expressions.

Everything except Unicode NFC composition is a chain of JVM built-ins
(``regexp_replace`` / ``replace``) inside whole-stage codegen; NFC, which Spark
lacks, is one Arrow UDF.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsprism.functions.batches import in_slices
from newsprism.functions.tokens import WHITESPACE_RUN

# Boilerplate removed first, in this order: bracketed and braced asides, photo
# and source credits (shortest match within one line), then "read more" tails.
BOILERPLATE_PATTERNS = [
    r"\[.*?\]",
    r"\{.*?\}",
    r"\(Ảnh:.*?\)",
    r"\(Nguồn:.*?\)",
    r">>.*",
    r"Xem thêm:.*",
]

# HTML entities decoded after tags are stripped, in this order (&nbsp; first,
# &amp; second, so a double-escaped "&amp;lt;" ends up as "<").
ENTITY_REPLACEMENTS = [
    ("&nbsp;", " "),
    ("&amp;", "&"),
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&#39;", "'"),
    ("&apos;", "'"),
    ("&#x27;", "'"),
    ("&ndash;", "–"),
    ("&mdash;", "—"),
    ("&hellip;", "..."),
    ("&rsquo;", "'"),
    ("&lsquo;", "'"),
    ("&rdquo;", '"'),
    ("&ldquo;", '"'),
]

# Common mojibake of Vietnamese letters (UTF-8 read as Windows-1252), repaired last.
MOJIBAKE_REPLACEMENTS = [
    ("Ä'", "đ"),
    ("Ä", "đ"),
    ("Æ°", "ư"),
    ("Æ¡", "ơ"),
]

# Control characters except tab and newline, DEL, zero-width space/joiners and BOM.
INVISIBLE_CHARS = "[\\x00-\\x08\\x0B-\\x1F\\x7F\\u200B-\\u200D\\uFEFF]"

# Precomposed lowercase Vietnamese letters with diacritics (French é matches too).
VIETNAMESE_LETTERS = "àáảãạăằắẳẵặâầấẩẫậèéẻẽẹêềếểễệìíỉĩịòóỏõọôồốổỗộơờớởỡợùúủũụưừứửữựỳýỷỹỵđ"


def compose(texts: pa.Array) -> pa.Array:
    """Unicode NFC composition; nulls stay null."""
    return pa.array([None if t is None else unicodedata.normalize("NFC", t) for t in texts.to_pylist()], pa.string())


# Spark evaluates an expression once for a filter and once more for the result, unless it may differ each time.
nfc = F.arrow_udf(in_slices(compose, pa.string()), T.StringType()).asNondeterministic()


def java_trim(col: Column) -> Column:
    """Strip leading and trailing characters up to U+0020, like Java's ``trim``."""
    return F.regexp_replace(col, "^[\\x00-\\x20]+|[\\x00-\\x20]+$", "")


def strip_boilerplate(col: Column) -> Column:
    for pattern in BOILERPLATE_PATTERNS:
        col = F.regexp_replace(col, pattern, "")
    return java_trim(col)


def strip_tags(col: Column) -> Column:
    return F.regexp_replace(col, "<[^>]+>", " ")


def _replace_all(col: Column, pairs: list[tuple[str, str]]) -> Column:
    for old, new in pairs:
        col = F.replace(col, F.lit(old), F.lit(new))
    return col


def decode_entities(col: Column) -> Column:
    return _replace_all(col, ENTITY_REPLACEMENTS)


def repair_mojibake(col: Column) -> Column:
    return _replace_all(col, MOJIBAKE_REPLACEMENTS)


def remove_invisible(col: Column) -> Column:
    return F.regexp_replace(col, INVISIBLE_CHARS, "")


def collapse_whitespace(col: Column) -> Column:
    return F.trim(F.regexp_replace(col, WHITESPACE_RUN, " "))


def clean_text(col: Column | str, normalize: bool = True, repair: bool = True) -> Column:
    """Full cleaning: boilerplate, tags, entities, NFC, invisibles, whitespace, mojibake.

    ``repair=False`` skips the mojibake step, which also turns a German ``Ä``
    into ``đ``. Null stays null.
    """
    col = F.col(col) if isinstance(col, str) else col
    out = decode_entities(strip_tags(strip_boilerplate(col)))
    if normalize:
        out = nfc(out)
    out = collapse_whitespace(remove_invisible(out))
    return repair_mojibake(out) if repair else out


def split_sentences(col: Column | str, min_length: int = 11) -> Column:
    """Pieces between runs of ``.``, ``!`` or ``?``, trimmed, at least ``min_length`` code points."""
    col = F.col(col) if isinstance(col, str) else col
    pieces = F.transform(F.split(F.coalesce(col, F.lit("")), "[.!?]+"), java_trim)
    return F.filter(pieces, lambda p: F.length(p) >= min_length)


def has_vietnamese_chars(col: Column | str) -> Column:
    """Whether the lowercased text holds a precomposed Vietnamese letter; null gives false."""
    col = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.lower(col).rlike(f"[{VIETNAMESE_LETTERS}]"), F.lit(False))


def word_count(col: Column | str) -> Column:
    """Number of maximal runs of non-whitespace characters."""
    col = F.col(col) if isinstance(col, str) else col
    return F.size(F.filter(F.split(col, WHITESPACE_RUN), lambda t: F.length(t) > 0))


def embedding_input(title: str = "title", description: str = "description", content: str = "content",
                    max_content: int = 2000) -> Column:
    """Encoder input: title, description if non-empty, and the first ``max_content`` code points of content."""
    desc = F.when(F.col(description) != "", F.col(description))
    return F.concat_ws(" ", F.col(title), desc, F.substring(F.col(content), 1, max_content))
