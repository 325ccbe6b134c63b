"""PII entity types: the regex that finds candidate spans for each, and the labeling functions that vote on them.

A labeler takes a match from :func:`~clickloom.llm.spans.find_matches` and returns 1 (PII), -1 (not PII) or 0 (abstain).
The patterns use possessive quantifiers and anchor at the start of a run, so they take linear time on adversarial input.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickloom.llm.expressions import let
from clickloom.llm.word_lists import FAMILY_NAMES, GIVEN_NAMES, STOP_WORDS

Test = Callable[[Column], Column]

_CONTEXT_CHARS = 40


@dataclass(frozen=True)
class EntityType:
    """A PII type. ``pattern`` finds candidates; those passing ``validator`` are accepted, and ``labelers`` vote on the rest.

    ``needs_any`` is a prefilter: a text containing none of its strings cannot match and is skipped.
    """

    name: str
    pattern: str
    labelers: Mapping[str, Test]
    validator: Test | None = None
    needs_any: Collection[str] = ()


def make_labeler(
    speaks_for: Test | None = None, speaks_against: Test | None = None
) -> Test:
    """Build a labeler from a positive and a negative predicate. It abstains if both are true."""

    def indicator(predicate: Test | None, match: Column) -> Column:
        return F.when(predicate(match), 1).otherwise(0) if predicate else F.lit(0)

    return lambda match: indicator(speaks_for, match) - indicator(speaks_against, match)


def matches_pattern(pattern: str) -> Test:
    """Return a predicate that checks whether the entire matched text matches ``pattern``."""
    return lambda match: match["text"].rlike(rf"\A(?:{pattern})\z")


def preceded_by(keywords: str, slack: int = 16) -> Test:
    """Return a predicate that checks for a ``|``-separated keyword ending within ``slack`` characters before the match."""
    pattern = rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}}).{{0,{slack}}}\z"
    return lambda match: F.right(match["before"], F.lit(_CONTEXT_CHARS)).rlike(pattern)


def contains_name(words: Collection[str]) -> Test:
    """Return a predicate that checks whether any space-separated word of the match is one of ``words``, capitalised."""
    capitalized = sorted(word.capitalize() for word in words)
    return lambda match: F.exists(
        F.split(match["text"], " "), lambda word: word.isin(capitalized)
    )


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match["text"], "[^0-9]", "")


def _has_valid_octets(match: Column) -> Column:
    return F.forall(
        F.split(match["text"], r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _has_phone_length(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def _passes_luhn(match: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (position % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    def is_valid(digits: Column) -> Column:
        terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
        checksum = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)
        return F.when(F.length(digits).between(13, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(match), is_valid)


def _negate(predicate: Test) -> Test:
    return lambda match: ~predicate(match)


_DIGITS = "0123456789"
_CARD_LAYOUT = matches_pattern(
    "[0-9]{15,16}|[0-9]{4}([ -])[0-9]{4}\\1[0-9]{4}\\1[0-9]{4}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}"
)
_REFERENCE_CUES = preceded_by(
    "order|invoice|isbn|serial|tracking|sku|ref|rechnung|commande|pedido"
)
_PHONE_CUES = preceded_by("phone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono")

EMAIL = EntityType(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    {
        "regex": make_labeler(
            matches_pattern(r".{1,254}\.[A-Za-z]{2,24}"), matches_pattern(r".*\.[0-9]+")
        ),
        "gazetteer": make_labeler(
            matches_pattern(r"(?i).*\.(com|org|net|edu|gov|uk|de|fr|es)"),
            matches_pattern(r"(?i).*\.(png|jpg|js|css)"),
        ),
        "context": make_labeler(
            preceded_by("e-?mail|mailto|contact|write|kontakt|courriel|correo")
        ),
    },
    validator=lambda match: F.lit(True),
    needs_any="@",
)

IP = EntityType(
    "ip",
    r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    {
        "regex": make_labeler(_has_valid_octets, _negate(_has_valid_octets)),
        "gazetteer": make_labeler(speaks_against=matches_pattern(r"(0|127|255)\..*")),
        "context": make_labeler(
            preceded_by("ip|host|client|server|address"),
            preceded_by("version|release|build|section|chapter"),
        ),
    },
    validator=_has_valid_octets,
    needs_any=_DIGITS,
)

CARD = EntityType(
    "card",
    r"[0-9](?:[\x20-]?[0-9]){12,}+",
    {
        "checksum": make_labeler(_passes_luhn),
        "regex": make_labeler(
            _CARD_LAYOUT, lambda match: F.length(_extract_digits(match)) > 19
        ),
        # Issuer (IIN) prefixes of the major card networks.
        "gazetteer": make_labeler(
            matches_pattern("(4[0-9]|5[1-5]|2[2-7]|3[47]|6[025])[0-9 -]{13,17}")
        ),
        "context": make_labeler(
            preceded_by("card|visa|mastercard|amex|karte|carte|tarjeta"),
            _REFERENCE_CUES,
        ),
    },
    validator=_passes_luhn,
    needs_any=_DIGITS,
)

# A card number adjacent to another number, where the combined digit sequence is too long for CARD.
ADJOINING_CARD = EntityType(
    "adjoining_card",
    r"[0-9](?<![0-9].)(?:(?<=[0-9][ -].)[0-9]{12,18}+(?![0-9])|[0-9]{12,18}+(?=[ -][0-9]))",
    CARD.labelers,
    needs_any=_DIGITS,
)

PHONE = EntityType(
    "phone",
    r"\+[0-9][\x20().0-9-]+[0-9]",
    {
        "regex": make_labeler(
            _has_phone_length, lambda match: F.length(_extract_digits(match)) < 9
        ),
        # Calling codes of populous countries, followed by at least a subscriber number.
        "gazetteer": make_labeler(
            matches_pattern(r"\+(1|7|33|34|39|44|49|52|55|61|81|86|91)[ (.-].{7,}")
        ),
        "context": make_labeler(_PHONE_CUES, preceded_by("utc|gmt|offset|change")),
    },
    validator=_has_phone_length,
    needs_any="+",
)

LOCAL_PHONE = EntityType(
    "local_phone",
    r"(?=[(0-9])(?<![\w+.-])(?<![0-9] )(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{3,4}(?![ .-]?[0-9])",
    {
        "regex": make_labeler(
            matches_pattern(r"(\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}")
        ),
        "context": make_labeler(_PHONE_CUES, _REFERENCE_CUES),
    },
    needs_any=_DIGITS,
)

NATIONAL_ID = EntityType(
    "national_id",
    r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
    {
        # A valid SSN never starts with 000, 666 or 9, and has no all-zero group.
        "regex": make_labeler(
            matches_pattern("(?!000|666|9)...-(?!00)..-(?!0000)....")
        ),
        "context": make_labeler(
            preceded_by("ssn|social security|tax id"), _REFERENCE_CUES
        ),
    },
    needs_any="-",
)

NAME = EntityType(
    "name",
    r"\p{Lu}(?<![\p{L}0-9].)\p{Ll}++(?: \p{Lu}\p{Ll}++){1,3}+(?![\p{L}0-9])",
    {
        "regex": make_labeler(
            matches_pattern("(Mr|Mrs|Ms|Dr|Herr|Frau|Monsieur|Madame|Señora?) .*"),
            matches_pattern(r"(\S+) \1( .*)?"),
        ),
        "given_names": make_labeler(contains_name(GIVEN_NAMES)),
        "family_names": make_labeler(contains_name(FAMILY_NAMES)),
        "stop_words": make_labeler(speaks_against=contains_name(STOP_WORDS)),
        "context": make_labeler(
            preceded_by("mr|mrs|ms|dr|prof|dear|name|name is|signed", slack=2)
        ),
    },
)

ENTITY_TYPES = (EMAIL, IP, CARD, PHONE, ADJOINING_CARD, LOCAL_PHONE, NATIONAL_ID, NAME)
