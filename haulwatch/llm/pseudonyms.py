"""Replace PII with format-preserving pseudonyms, using only built-in Spark functions.

For a given secret the mapping is deterministic and one-to-one, so records remain linkable across
documents and runs. No lookup table or shuffle is required.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from haulwatch.llm.documents import let
from haulwatch.llm.feistel import permute
from haulwatch.llm.formats import FORMATS, Format

# Do not match inside a longer word or number, but allow a time to follow a date.
BEFORE = r"(?<![A-Za-z\d])"
AFTER = r"(?:(?![A-Za-z\d])|(?=T\d\d:))"


def pseudonymise(
    docs: DataFrame, secret: str, formats: Sequence[Format] = FORMATS
) -> DataFrame:
    """Return `doc_id`, pseudonymised `text` and each `replaced` value's `kind` and `pseudonym`.

    A pseudonym has the same length and format as the original value and passes the same validation.
    Matches that fail validation, such as 30 February, are left unchanged. As with any permutation,
    a value may map to itself by chance. A key derived from `secret` appears in the query plan, so
    treat plans and event logs as being as sensitive as the secret.

    Texts are scanned in full, in linear time. Null and empty texts are returned unchanged with no
    replacements. Rows are processed independently, so ids may be null or duplicated. Other columns
    are ignored, and empty input yields empty output.
    """
    if not secret:
        raise ValueError("pseudonyms made without a secret can be undone by anyone")
    key = hashlib.sha256(secret.encode()).hexdigest()
    pattern = (
        f"{BEFORE}(?:{'|'.join(dict.fromkeys(fmt.pattern for fmt in formats))}){AFTER}"
    )

    def build_replacement(value: Column) -> Column:
        return let(
            _find_format_index(value, formats),
            lambda index: _pseudonymise_value(value, index, formats, key),
        )

    matches = coalesce(regexp_extract_all("text", lit(pattern), 0), array())
    scanned_docs = docs.select(
        "doc_id", "text", transform(matches, build_replacement).alias("found")
    )
    segments = zip_with(
        split("text", pattern),
        "found.pseudonym",
        lambda prefix, pseudonym: concat_ws("", prefix, pseudonym),
    )
    text = when(size("found") > 0, array_join(segments, "")).otherwise(col("text"))
    replacements = F.filter("found", lambda match: match["kind"].isNotNull())
    return scanned_docs.select(
        "doc_id", text.alias("text"), replacements.alias("replaced")
    )


def _find_format_index(value: Column, formats: Sequence[Format]) -> Column:
    """Return the index of the first format that `value` is valid for, or null if there is none."""
    return coalesce(
        *(
            when(value.rlike(f"^(?:{fmt.pattern})$"), when(fmt.is_valid(value), index))
            for index, fmt in enumerate(formats)
        )
    )


def _pseudonymise_value(
    value: Column, format_index: Column, formats: Sequence[Format], key: str
) -> Column:
    """Return a `kind` and `pseudonym` struct, passing `value` through if `format_index` is null."""

    def dispatch_on_format(build_expr: Callable[[Format], Column]) -> Column:
        case_expr = when(format_index == 0, build_expr(formats[0]))
        for index, fmt in enumerate(formats[1:], start=1):
            case_expr = case_expr.when(format_index == index, build_expr(fmt))
        return case_expr

    kind = dispatch_on_format(lambda fmt: lit(fmt.kind))
    parsed = dispatch_on_format(
        lambda fmt: array(*fmt.parse(value)).cast("array<array<int>>")
    )
    permuted_symbols = let(
        parsed, lambda parts: permute(parts[0], parts[1], concat(lit(key), kind))
    )
    rendered = let(
        permuted_symbols,
        lambda symbols: dispatch_on_format(lambda fmt: fmt.render(value, symbols)),
    )
    pseudonym = when(format_index.isNotNull(), rendered).otherwise(value)
    return struct(kind.alias("kind"), pseudonym.alias("pseudonym"))
