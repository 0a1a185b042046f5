"""Generate candidate PII spans and extract their features using native Spark expressions.

Every pattern uses possessive or bounded quantifiers and starts only where a match can begin. This prevents quadratic
matching time and regex stack overflows on arbitrarily long runs of letters or digits.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.llm.expressions import let, prefix_scan

_MATCHES_SCHEMA = "array<struct<start: int, stop: int, kind: string, value: string, before: string, after: string>>"
_CONTEXT_CHARS = 40


class CandidateGenerator(NamedTuple):
    """Defines candidates as the leftmost non-overlapping matches of ``pattern``; ``needs`` is a prefilter regex."""

    kind: str
    needs: str
    pattern: str


_DIGIT, _AT_SIGN = "[0-9]", "@"
_DOT = r"(?:\.| ?[\[({]dot[\])}] ?| dot )"

# Formats that are redacted whenever they pass ``is_valid``.
STRICT_GENERATORS = (
    CandidateGenerator(
        "email",
        _AT_SIGN,
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator("ip", _DIGIT, r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    CandidateGenerator("card", _DIGIT, r"[0-9](?:[\x20-]?[0-9])++"),
    CandidateGenerator("phone", _DIGIT, r"\+[0-9][\x20().0-9-]+[0-9]"),
)

# Loose formats that overlap and produce many false positives. The model filters their matches.
LOOSE_GENERATORS = (
    CandidateGenerator(
        "email",
        _AT_SIGN,
        r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++ ?@ ?[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    ),
    CandidateGenerator(
        "email",
        r"[\[({](?i:at|dot)| dot | DOT ",
        rf"(?i)(?<![\w.%+-])[\w.%+-]++(?: ?[\[({{]at[\])}}] ?| at |@)[\w-]++(?:{_DOT}[\w-]++)++",
    ),
    CandidateGenerator(
        "ip", ":", r"(?i)(?<![\w:])[0-9a-f]{0,4}+(?::[0-9a-f]{0,4}+){2,7}+(?![\w:])"
    ),
    CandidateGenerator("card", _DIGIT, r"(?<!\w)[0-9]{4}(?:[ ./-]?[0-9]){9,15}+(?!\w)"),
    CandidateGenerator(
        "card",
        _DIGIT,
        r"(?<!\w)(?:[0-9]{13,19}+|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?!\w)",
    ),
    CandidateGenerator(
        "phone", _DIGIT, r"(?<![\w+(])[+(]?[0-9](?:[ ()./-]{0,2}+[0-9]){6,14}(?!\w)"
    ),
    CandidateGenerator(
        "national_id", _DIGIT, r"(?<![\w-])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])"
    ),
    CandidateGenerator(
        "iban",
        _DIGIT,
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        "birth_date",
        _DIGIT,
        r"(?<![\w./-])[0-9]{1,4}+([./-])[0-9]{1,2}+\1[0-9]{2,4}+(?!\w|[./-][0-9])",
    ),
    CandidateGenerator(
        "secret",
        "[=:]",
        r"""(?<=[=:]|[=:][ "']|[=:] ["'])[^\s"',;]{8,200}+(?![^\s"',;])""",
    ),
    CandidateGenerator(
        "secret",
        "[0-9]|AKIA",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9]|AKIA)[\w-]{20,200}+(?![\w-])",
    ),
)


def generate_candidates(
    text: Column, generators: Sequence[CandidateGenerator]
) -> Column:
    """Return all matches with their PII type, half-open code-point offsets and context up to the adjacent matches."""
    empty_matches = F.array().cast(_MATCHES_SCHEMA)

    def find_with_prefilter(prefilter: str) -> Column:
        matches = (
            _find_matches(text, generator)
            for generator in generators
            if generator.needs == prefilter
        )
        return F.when(text.rlike(prefilter), F.concat(*matches)).otherwise(
            empty_matches
        )

    return F.concat(
        *map(
            find_with_prefilter,
            dict.fromkeys(generator.needs for generator in generators),
        )
    )


def _find_matches(text: Column, generator: CandidateGenerator) -> Column:
    """Find a generator's matches, deriving offsets from the cumulative lengths of the matches and the gaps between."""

    def build_matches(values: Column, gaps: Column) -> Column:
        def build_match_struct(stop: Column, i: Column) -> Column:
            return F.struct(
                (stop - F.length(values[i])).alias("start"),
                stop.alias("stop"),
                F.lit(generator.kind).alias("kind"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            )

        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(prefix_scan(segment_lengths, add), build_match_struct)

    def locate_matches(values: Column) -> Column:
        matches = let(
            F.split(text, generator.pattern), lambda gaps: build_matches(values, gaps)
        )
        return F.when(F.size(values) > 0, matches).otherwise(
            F.array().cast(_MATCHES_SCHEMA)
        )

    return let(F.regexp_extract_all(text, F.lit(generator.pattern), 0), locate_matches)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def luhn_remainder(value: Column) -> Column:
    """Return the Luhn sum of the value's digits modulo 10, which is 0 for a valid card number."""

    def weight_digit(digit: Column, position: Column) -> Column:
        return F.when(position % 2 == 0, digit).otherwise(
            F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])[digit]
        )

    digits = F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0).cast(
        "array<int>"
    )
    return (
        F.aggregate(F.transform(digits, weight_digit), F.lit(0), lambda acc, x: acc + x)
        % 10
    )


def iban_remainder(value: Column) -> Column:
    """Return the mod-97 checksum, which is 1 for a valid IBAN. Letters map to the values 10 to 35."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        char_value = F.conv(char, 36, 10).cast("int")
        return (
            remainder * F.when(char_value < 10, 10).otherwise(100) + char_value
        ) % 97

    rotated = F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4)))
    return F.aggregate(
        F.regexp_extract_all(rotated, F.lit("[0-9A-Z]"), 0), F.lit(0), update_remainder
    )


def is_valid(match: Column) -> Column:
    """Check whether a match from ``STRICT_GENERATORS`` passes validation for its PII type."""
    pii_type, value = match["kind"], match["value"]
    num_digits = F.length(_digits(value))
    return (
        F.when(
            pii_type == "ip",
            F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255),
        )
        .when(
            pii_type == "card",
            num_digits.between(12, 19) & (luhn_remainder(value) == 0),
        )
        .when(pii_type == "phone", num_digits.between(9, 15))
        .otherwise(True)
    )


# Keywords that typically precede each PII type. Those under "harmless" precede non-PII numbers and codes.
CONTEXT_KEYWORDS = {
    "email": (
        "contact",
        "correo",
        "courriel",
        "e-mail",
        "email",
        "mail",
        "reach",
        "write",
    ),
    "ip": ("address", "client", "host", "ip", "ipv6", "login"),
    "card": (
        "amex",
        "card",
        "carte",
        "credit",
        "debit",
        "kreditkarte",
        "mastercard",
        "tarjeta",
        "visa",
    ),
    "phone": (
        *("call", "cell", "fax", "handy", "mobile", "phone"),
        *("tel", "telefon", "telephone", "teléfono", "téléphone"),
    ),
    "national_id": ("social security", "ssn", "tax id", "taxpayer"),
    "iban": ("account", "bank", "compte", "cuenta", "iban", "konto", "transfer"),
    "birth_date": (
        "birth",
        "birthday",
        "born",
        "dob",
        "geboren",
        "nacimiento",
        "naissance",
    ),
    "secret": (
        "api_key",
        "apikey",
        "bearer",
        "contraseña",
        "key",
        "passwd",
        "password",
        "passwort",
        "secret",
        "token",
    ),
    "harmless": (
        *(
            "build",
            "checksum",
            "commit",
            "file",
            "invoice",
            "isbn",
            "item",
            "md5",
            "order",
            "page",
            "price",
        ),
        *(
            "published",
            "ref",
            "release",
            "serial",
            "sha",
            "sku",
            "ticket",
            "total",
            "tracking",
            "updated",
            "version",
        ),
    ),
}
PII_TYPES = tuple(category for category in CONTEXT_KEYWORDS if category != "harmless")

# Regex features describing the format of the matched value.
_FORMATS = {
    "only_digits": r"^[0-9]+$",
    "has_digit": "[0-9]",
    "has_lower_case": "[a-z]",
    "has_capital": "[A-Z]",
    "has_space": " ",
    "has_slash": "/",
    "has_bracket": r"[\[({]",
    "hexadecimal": r"(?i)^[0-9a-f-]+$",
    "area_code_3_3_4": r"^(1[ .-])?\(?[0-9]{3}[) .-]{1,2}[0-9]{3}[ .-][0-9]{4}$",
    "groups_3_2_4": r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$",
    "groups_of_4": r"^[0-9]{4}([ ./-][0-9]{4}){3}$",
    "groups_of_thousands": r"^[0-9]{1,3}([ .][0-9]{3}){2,5}$",
    "decimal": r"^[0-9]+\.[0-9]+$",
    "dotted": r"^[0-9]+(\.[0-9]+){2,5}$",
    "has_year": r"(?<![0-9])(19|20)[0-9]{2}(?![0-9])",
    "country_code": r"^\+",
    "trunk_prefix": r"^\(?0",
    "issuer_prefix": r"^(4|5[1-5]|3[47]|6011)",
    "key_prefix": r"^(AKIA|ghp_|sk[-_]|xox[bp]-)",
    "spelled_dot": r"(?i)\bdot\b",
    "bare_at": r"(?i) at ",
    "common_domain": r"(?i)\W(com|de|edu|es|fr|gov|io|net|org|uk)$",
    "eight_groups": r"^([^:]*:){7}|^[0-9a-fA-F]{4}:.*::|^[0-9a-fA-F]{4}::",
}


def _build_context_pattern(category: str) -> str:
    """Build a regex matching text that ends with a ``category`` keyword followed by at most two short words."""
    return rf"(?iu)(?<!\p{{L}})({'|'.join(CONTEXT_KEYWORDS[category])})(\P{{L}}{{1,4}}\p{{L}}{{1,6}}){{0,2}}\P{{L}}{{0,5}}$"


def _has_format(pattern: str) -> Callable[[Column], Column]:
    return lambda match: match["value"].rlike(pattern)


def _has_matching_context(match: Column) -> Column:
    return F.coalesce(
        *(
            F.when(
                match["kind"] == pii_type,
                match["before"].rlike(_build_context_pattern(pii_type)),
            )
            for pii_type in PII_TYPES
        )
    )


FEATURES: Mapping[str, Callable[[Column], Column]] = {
    **{
        f"is_{pii_type}": lambda match, pii_type=pii_type: match["kind"] == pii_type
        for pii_type in PII_TYPES
    },
    **{name: _has_format(pattern) for name, pattern in _FORMATS.items()},
    **{
        f"{min_digits}_digits": _has_format(f"^([^0-9]*+[0-9]){{{min_digits}}}")
        for min_digits in (9, 10, 12, 15, 17)
    },
    "passes_luhn": lambda match: (match["kind"] == "card")
    & (luhn_remainder(match["value"]) == 0),
    "passes_mod_97": lambda match: (match["kind"] == "iban")
    & (iban_remainder(match["value"]) == 1),
    "own_cue": _has_matching_context,
    "harmless_cue": lambda match: match["before"].rlike(
        _build_context_pattern("harmless")
    ),
    "assigned": lambda match: match["before"].rlike(r"""[=:] ?["']?$"""),
    "attached": lambda match: match["before"].rlike(r"[\w/#.$€£-]$")
    | match["after"].rlike(r"^(/|[.-]\w)"),
    "unit_follows": lambda match: match["after"].rlike(
        r"(?i)^ ?([%€$£]|(bytes|eur|kg|km|ms|usd)\b)"
    ),
}


def extract_features(match: Column) -> Column:
    return F.array(*(feature(match) for feature in FEATURES.values()))
