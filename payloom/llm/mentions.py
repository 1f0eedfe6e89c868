"""Detect PII and identifier-like spans in text using only built-in Spark SQL functions."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    desc,
    ifnull,
    left,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    transform,
    when,
)

IDENTIFIER = "identifier"

_CONTEXT_CHARACTERS = 80
_TOKEN_CHAR_CLASS = "A-Za-z0-9._/+@-"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return value.rlike(rf"^{octet}(?:\.{octet}){{3}}$")


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        scaled = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return when(scaled > 9, scaled - 9).otherwise(scaled)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return when(
        length(_extract_digits(value)).between(12, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


@dataclass(frozen=True)
class PiiType:
    """A PII type, detected as leftmost, non-overlapping ``pattern`` matches that pass ``check``.

    The patterns use possessive quantifiers and only match from the start of a character run,
    which keeps matching time linear and stack depth constant on runs of any length.
    """

    name: str
    pattern: str
    check: Callable[[Column], Column] = lambda _: lit(True)


# This order breaks ties between spans with the same start offset.
PII_TYPES = (
    PiiType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    PiiType("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address),
    PiiType("card", r"[0-9](?:[ -]?[0-9]){11,}+", _is_card_number),
    PiiType("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number),
    # Grouped digits, or a token of six or more characters with a digit or an at sign.
    PiiType(
        IDENTIFIER,
        rf"(?<![{_TOKEN_CHAR_CLASS}])(?:\(?[0-9][0-9 ().-]{{4,}}[0-9](?![._/+@-]?[A-Za-z0-9])"
        rf"|(?=[A-Za-z._/+-]*+[0-9@])[A-Za-z0-9][{_TOKEN_CHAR_CLASS}]{{4,}}[A-Za-z0-9])",
    ),
)
SEED_PII_TYPES = tuple(
    pii_type.name for pii_type in PII_TYPES if pii_type.name != IDENTIFIER
)


def extract_cue_words(text: Column) -> Column:
    """Extract the lowercased runs of letters used as context words."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def find_mentions(texts: DataFrame) -> DataFrame:
    """Find all ``PII_TYPES`` matches in ``texts``, except identifiers overlapping another type.

    Columns: ``doc_id``, ``kind`` and its ``rank``, ``value``, ``start`` and ``end`` in code
    points, ``byte_start`` and ``byte_end``, and the cue words ``before`` (nearest first) and
    ``after``. Offsets are running sums of the lengths of the matches and the gaps between them.
    """
    matches_by_type = array(
        *(
            regexp_extract_all("text", lit(pii_type.pattern), 0)
            for pii_type in PII_TYPES
        )
    )
    matched_texts = (
        texts.where(col("text").rlike("[0-9@]"))
        .select("doc_id", "text", posexplode(matches_by_type).alias("rank", "values"))
        .where(size("values") > 0)
        .withColumn(
            "gaps", _case_by_pii_type(lambda pii_type: split("text", pii_type.pattern))
        )
    )
    count = size("values")
    value = col("value")
    gap = col("gap")
    zipped = arrays_zip("values", F.slice("gaps", 1, count), F.slice("gaps", 2, count))
    matches = matched_texts.select(
        "doc_id",
        "rank",
        posexplode(
            zipped.cast("array<struct<value: string, gap: string, next: string>>")
        ),
    ).select("doc_id", "rank", "pos", "col.*")
    context_chars = lit(_CONTEXT_CHARACTERS)
    with_lengths = matches.select(
        "doc_id",
        "rank",
        "pos",
        "value",
        (length(gap) + length(value)).alias("characters"),
        (octet_length(gap) + octet_length(value)).alias("bytes"),
        F.slice(reverse(extract_cue_words(right(gap, context_chars))), 1, 2).alias(
            "before"
        ),
        F.slice(extract_cue_words(left("next", context_chars)), 1, 1).alias("after"),
    ).repartition("doc_id")

    running_window = Window.partitionBy("doc_id", "rank").orderBy("pos")
    end = F.sum("characters").over(running_window)
    byte_end = F.sum("bytes").over(running_window)
    spans = with_lengths.select(
        "doc_id",
        _case_by_pii_type(lambda pii_type: lit(pii_type.name)).alias("kind"),
        "rank",
        "value",
        (end - length(value)).alias("start"),
        end.alias("end"),
        (byte_end - octet_length(value)).alias("byte_start"),
        byte_end.alias("byte_end"),
        "before",
        "after",
    )
    return _drop_overlapping_identifiers(
        spans.where(_case_by_pii_type(lambda pii_type: pii_type.check(value)))
    )


def _case_by_pii_type(build_expr: Callable[[PiiType], Column]) -> Column:
    cases = (
        when(col("rank") == rank, build_expr(pii_type))
        for rank, pii_type in enumerate(PII_TYPES)
    )
    return coalesce(*cases)


def _drop_overlapping_identifiers(mentions: DataFrame) -> DataFrame:
    is_seed = col("kind") != IDENTIFIER
    doc_window = Window.partitionBy("doc_id")
    max_seed_end = F.max(when(is_seed, col("end"))).over(doc_window.orderBy("start"))
    next_seed_start = F.min(when(is_seed, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps = (max_seed_end > col("start")) | (next_seed_start < col("end"))
    flagged = mentions.withColumn("shadowed", ifnull(overlaps, lit(False)))
    return flagged.where(is_seed | ~col("shadowed")).drop("shadowed")
