"""Column expressions for text processing, and helpers for merging results back into documents."""

from __future__ import annotations

import codecs
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgetide.operators.skew import HotKeys

TEXT_KEY = "text_key"

# Words are delimited by ASCII whitespace (SPACED) or by any non-alphanumeric ASCII character (PLAIN). The latter are
# listed individually because Java's regex engine matches such a class in one lookup but tests ranges sequentially.
SPACED_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
PLAIN_WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)


def text_or_empty(col_name: str = "text") -> Column:
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def text_key() -> Column:
    """Return the SHA-256 digest of the text, used as a key in place of the full text in shuffles."""
    return F.unhex(F.sha2(text_or_empty(), 256)).alias(TEXT_KEY)


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda it would otherwise run once per element."""
    return F.transform(F.array(value), lambda evaluated: func(evaluated))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running aggregate of an array. Doubling the stride is O(n log n); appending would be O(n^2)."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        powers = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )
        return F.aggregate(
            F.transform(powers, lambda power: F.pow(2, power).cast("int")),
            array,
            scan_step,
        )

    return once(values, scan)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each region of ``text`` covered by ``spans`` with ``replacement``.

    Spans must be sorted by ``start`` and may overlap. Offsets are zero-based code points, and ``end`` is exclusive.
    """

    def extract_gaps(utf32: Column, max_ends: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            # The decoder strips a leading byte order mark, so prepend one to preserve any that belongs to the text.
            with_bom = F.concat(
                F.lit(codecs.BOM_UTF32_BE),
                utf32.substr(4 * start + 1, 4 * (end - start)),
            )
            # Overlapping spans produce a null gap, which array_join skips.
            return F.when(start <= end, F.decode(with_bom, "UTF-32"))

        return F.zip_with(
            F.array_prepend(max_ends, 0),
            F.array_append(spans["start"], F.length(text)),
            decode_slice,
        )

    # UTF-32 is fixed-width, so slicing does not need to scan the preceding text.
    gaps = once(
        F.encode(text, "UTF-32"),
        lambda utf32: extract_gaps(utf32, prefix_scan(spans["end"], F.greatest)),
    )
    return F.when(F.size(spans) > 0, F.array_join(gaps, replacement)).otherwise(text)


def with_text(df: DataFrame, text: Column) -> DataFrame:
    """Flatten the ``document`` struct and replace its text. Update ``n_chars``, if present, where the text changed."""
    edited = F.col("edited")
    fields = {
        name: F.col("document")[name] for name in df.schema["document"].dataType.names
    }
    if "n_chars" in fields:
        fields["n_chars"] = F.when(
            edited != fields["text"], F.length(edited)
        ).otherwise(fields["n_chars"])
    columns = [value.alias(name) for name, value in {**fields, "text": edited}.items()]
    return df.select("document", text.alias("edited")).select(*columns)


def join_text_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join ``results``, which must have at most one row per text key, onto ``docs``. Hot keys are salted."""
    result_cols = [name for name in results.columns if name != TEXT_KEY]
    keyed = docs.drop(*result_cols).select(F.struct("*").alias("document"), text_key())
    hot_keys = HotKeys.of(keyed, TEXT_KEY)
    return hot_keys.join_spread(
        hot_keys.spread(keyed, "document.doc_id"), results, "left"
    ).select("document.*", *result_cols)
