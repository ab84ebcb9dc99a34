"""Finding and masking personal data, in built-in functions alone and without a shuffle.

A regular expression proposes spans, a validator confirms them, and the words nearby raise or lower
their score. The patterns are possessive and look behind, which gives the matches of their plain
forms in linear time and without recursion, however long a run of digits or letters is.
"""

import codecs
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    encode,
    flatten,
    forall,
    get,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

from eventlens.llm.documents import sanitise_text
from eventlens.llm.expressions import let, running_totals

SPANS_SCHEMA = "array<struct<kind:string,start:int,end:int,score:double>>"

THRESHOLD = 0.5
CONTEXT_CHARACTERS = 40
SUPPORT, DOUBT = 0.35, 0.2

# Words near a number that suggest it is a reference to a thing, not to a person.
NEGATIVE_CONTEXT_WORDS = (
    "order",
    "invoice",
    "serial",
    "version",
    "isbn",
    "sku",
    "tracking",
)


def _extract_digits(candidate: Column) -> Column:
    return regexp_replace(candidate, "[^0-9]", "")


def passes_luhn(candidate: Column) -> Column:
    """Whether the text has 13 to 19 digits whose Luhn checksum is right."""

    def weighted(digit: Column, place: Column) -> Column:
        value = digit.cast("int") * (place % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    terms = transform(split(reverse(_extract_digits(candidate)), ""), weighted)
    is_right = aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0
    return when(length(_extract_digits(candidate)).between(13, 19), is_right).otherwise(
        False
    )


def passes_mod_97(candidate: Column) -> Column:
    """Whether capitals, digits and spaces form an account number with right ISO 7064 checks."""

    def extend(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    compact = replace(candidate, lit(" "))
    rotated = concat(substr(compact, lit(5)), left(compact, lit(4)))
    remainder = aggregate(split(rotated, ""), lit(0), extend)
    return length(compact).between(15, 34) & (remainder == 1)


def _is_ip_address(candidate: Column) -> Column:
    return forall(split(candidate, r"\."), lambda part: part.try_cast("int") <= 255)


def _is_phone_length(candidate: Column) -> Column:
    return length(_extract_digits(candidate)).between(9, 15)


def _is_valid_ssn(candidate: Column) -> Column:
    return ~candidate.rlike("^(000|666|9)|-00-|-0000")


@dataclass(frozen=True)
class Recogniser:
    """One kind of personal data. A match that passes `validate` starts with `score`."""

    kind: str
    pattern: str
    score: float
    context_words: tuple[str, ...]
    validate: Callable[[Column], Column] = lambda _: lit(True)
    # Contents of a character class of which every match holds a character.
    telltale: str = "0-9"


PHONE_CONTEXT_WORDS = (
    "phone",
    "tel",
    "telephone",
    "mobile",
    "call",
    "fax",
    "telefon",
    "teléfono",
)

EMAIL = Recogniser(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    0.9,
    ("mail", "email", "contact", "correo", "courriel"),
    telltale="@",
)
IP = Recogniser(
    "ip",
    r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    0.75,
    ("ip", "address", "host", "client", "login"),
    _is_ip_address,
)
CARD = Recogniser(
    "card",
    r"[0-9](?:[\x20-]?[0-9])++",
    0.8,
    ("card", "credit", "debit", "visa", "mastercard", "karte", "carte", "tarjeta"),
    passes_luhn,
)
PHONE = Recogniser(
    "phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.75, PHONE_CONTEXT_WORDS, _is_phone_length
)
IBAN = Recogniser(
    "iban",
    r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[0-9][A-Z0-9]{0,2}|[A-Z0-9]{1,3})?\b",
    0.9,
    ("iban", "account", "bank", "konto", "compte", "cuenta"),
    passes_mod_97,
)
SSN = Recogniser(
    "ssn",
    r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
    0.3,
    ("ssn", "social security"),
    _is_valid_ssn,
)
LOCAL_PHONE = Recogniser(
    "local_phone",
    r"(?<![0-9+(])(?<![0-9][\x20.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])"
    r"[0-9]{3}[\x20.-][0-9]{4}(?![\x20.-]?[0-9])",
    0.3,
    PHONE_CONTEXT_WORDS,
)

# The first five count whatever their context; the last two only with a supporting word.
RECOGNISERS = (EMAIL, IP, CARD, PHONE, IBAN, SSN, LOCAL_PHONE)


def _contains_any_word(context: Column, words: Sequence[str]) -> Column:
    any_word = "|".join(map(re.escape, words)) or "(?!)"
    return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{any_word})(?!\p{{L}})").cast("int")


def _spans_of_kind(text: Column, recogniser: Recogniser) -> Column:
    """The scored spans of all matches. A match that fails validation has a null score."""

    def spans(matches: Column, gaps: Column, ends: Column) -> Column:
        def span(match: Column, index: Column) -> Column:
            reach = lit(CONTEXT_CHARACTERS)
            context = concat_ws(
                " ", right(gaps[index], reach), left(gaps[index + 1], reach)
            )
            score = recogniser.score + SUPPORT * _contains_any_word(
                context, recogniser.context_words
            )
            score = least(
                score - DOUBT * _contains_any_word(context, NEGATIVE_CONTEXT_WORDS),
                lit(1.0),
            )
            return struct(
                lit(recogniser.kind).alias("kind"),
                (ends[index] - length(match)).alias("start"),
                ends[index].alias("end"),
                when(recogniser.validate(match), F.round(score, 6)).alias("score"),
            )

        return transform(matches, span)

    def locate(matches: Column, gaps: Column) -> Column:
        steps = transform(
            matches, lambda match, index: length(gaps[index]) + length(match)
        )
        return let(running_totals(steps), lambda ends: spans(matches, gaps, ends))

    def if_any(matches: Column) -> Column:
        located = let(
            split(text, recogniser.pattern), lambda gaps: locate(matches, gaps)
        )
        return when(size(matches) > 0, located).otherwise(array().cast(SPANS_SCHEMA))

    return let(regexp_extract_all(text, lit(recogniser.pattern), 0), if_any)


def find_pii_spans(
    text: Column,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    threshold: float = THRESHOLD,
) -> Column:
    """The spans (kind, start, end, score) that reach the threshold, by recogniser and then start.

    Positions count code points from 0, and `end` is exclusive. Each kind takes its leftmost matches
    that do not overlap, and a match that fails validation is not tried again in part. Spans of
    different kinds may overlap. A null or empty text has none.
    """
    telltales = "".join(sorted({recogniser.telltale for recogniser in recognisers}))

    def search(text: Column) -> Column:
        proposed = concat(
            *(_spans_of_kind(text, recogniser) for recogniser in recognisers)
        )
        accepted = F.filter(proposed, lambda span: span["score"] >= threshold)
        return when(text.rlike(f"[{telltales}]"), accepted).otherwise(
            array().cast(SPANS_SCHEMA)
        )

    return let(sanitise_text(text), search)


def _merged_span_boundaries(spans: Column) -> Column:
    """Where stretches covered by spans open and close, in turn, as (place, step, _, kind)."""

    def borders(span: Column) -> Column:
        rest = (-span["end"]).alias("longest_first"), span["kind"].alias("kind")
        opening = struct(span["start"].alias("place"), lit(1).alias("step"), *rest)
        closing = struct(span["end"].alias("place"), lit(-1).alias("step"), *rest)
        return array(opening, closing)

    def outermost(ordered: Column, depths: Column) -> Column:
        return F.filter(
            ordered, lambda border, at: depths[at] == (border["step"] > 0).cast("int")
        )

    return let(
        sort_array(flatten(transform(spans, borders))),
        lambda ordered: let(
            running_totals(ordered["step"]), lambda sums: outermost(ordered, sums)
        ),
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """The text with a tag such as `<EMAIL>` in place of each span.

    Overlapping spans become one tag, that of the first and then the longest. A text without spans,
    null included, stays as it is.
    """

    def masked(wide: Column, borders: Column) -> Column:
        def part(index: Column) -> Column:
            start = coalesce(get(borders, index - 1)["place"], lit(0)) * 4
            end = coalesce(get(borders, index)["place"] * 4, length(wide))
            # The decoder takes a first U+FEFF for a byte-order mark, so it is given one.
            kept = concat(
                lit(codecs.BOM_UTF32_BE), substring(wide, start + 1, end - start)
            )
            tag = concat(lit("<"), upper(get(borders, index)["kind"]), lit(">"))
            return concat_ws("", decode(kept, "UTF-32"), tag)

        return array_join(transform(sequence(lit(0), size(borders), lit(2)), part), "")

    def if_any(spans: Column) -> Column:
        # With four bytes to a character, a part is cut out without reading the text before it.
        wide = encode(sanitise_text(text), "UTF-32")
        result = let(
            wide,
            lambda wide: let(
                _merged_span_boundaries(spans), lambda at: masked(wide, at)
            ),
        )
        return when(size(spans) > 0, result).otherwise(text)

    return let(spans, if_any)


def detect_pii(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """`doc_id`, `spans` as `personal_spans` finds them, and `masked`, the text without them.

    Every row gives one row, also if its id is null or repeated.
    """
    spans = find_pii_spans(col("text"), recognisers, threshold).alias("spans")
    masked = mask_spans(col("text"), col("spans")).alias("masked")
    return docs.select("doc_id", "text", spans).select("doc_id", "spans", masked)
