"""Personal data (PII) patterns: rule-based formats, candidate generators and synthetic training examples.

Quantifiers are possessive and matches start only at the beginning of a character run, which prevents
catastrophic backtracking and stack overflows on text of any length.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.llm.spans import count_matches
from ebbwatch.llm.templates import TemplateFamily, generate_examples, choose_by_hash


class RuleBasedFormat(NamedTuple):
    """A strict pattern whose matches are always treated as PII if they pass validation."""

    kind: str
    pattern: str
    passes: Callable[[Column], Column]


class CandidateGenerator(NamedTuple):
    """A loose pattern that generates candidate spans, with cue words that often precede true positives."""

    kind: str
    pattern: str
    cues: tuple[str, ...]


def luhn_remainder(value: Column) -> Column:
    """Return the Luhn checksum of the value's digits modulo 10, which is 0 for a valid card number."""

    def weight_digit(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (1 + position % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    digits = F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0))
    return F.aggregate(
        F.transform(digits, weight_digit), F.lit(0), lambda acc, x: (acc + x) % 10
    )


RULE_BASED_FORMATS = (
    RuleBasedFormat(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    RuleBasedFormat(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: F.forall(
            F.split(value, r"\."), lambda octet: octet.cast("double") <= 255
        ),
    ),
    RuleBasedFormat(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        lambda value: count_matches(value, "[0-9]").between(16, 19)
        & (luhn_remainder(value) == 0),
    ),
    RuleBasedFormat(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: count_matches(value, "[0-9]").between(8, 15),
    ),
)

_AT = r"(?: ?[\[({](?i:at)[\])}] ?| (?:at|AT|@) )"
_DOT = r"(?: ?[\[({](?i:dot)[\])}] ?| (?:dot|DOT) |\.)"

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "spelled_email",
        rf"(?<![\w.+-])[\w.+-]{{1,64}}+{_AT}(?:[\w-]{{1,63}}+{_DOT}){{1,4}}[a-z]{{2,6}}\b",
        ("mail", "email", "write", "contact", "reach"),
    ),
    CandidateGenerator(
        "local_phone",
        r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?)?(?:\d{2,4}(?:[ .-]\d{2,4}){1,4}|\d{7,11})(?!\w)",
        (
            "phone",
            "telephone",
            "tel",
            "mobile",
            "cell",
            "fax",
            "call",
            "contact",
            "reach",
        ),
    ),
    CandidateGenerator(
        "other_card",
        r"(?<!\w)(?:\d{13,19}|\d{4}(?:[ .-]\d{4}){3}|\d{4}[ .-]\d{6}[ .-]\d{4,5})(?!\w)",
        ("card", "credit", "debit", "visa", "mastercard", "amex"),
    ),
    CandidateGenerator(
        "national_id",
        r"(?<![\w-])\d{3}[ -]?\d{2}[ -]?\d{4}(?![\w-])",
        ("ssn", "social security", "passport"),
    ),
    CandidateGenerator(
        "iban",
        r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?\b",
        ("iban", "account", "bank"),
    ),
    CandidateGenerator(
        "ipv6",
        r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}(?!\w)",
        ("ip", "address", "client"),
    ),
    CandidateGenerator(
        "birth_date",
        r"(?<![\w.])\d{1,4}[./-]\d{1,2}[./-]\d{2,4}(?!\w)",
        ("born", "birth", "birthday", "dob"),
    ),
)

# Cue words that precede non-personal numbers.
NON_PII_CUES = (
    *(
        "order",
        "invoice",
        "ticket",
        "tracking",
        "reference",
        "serial",
        "part",
        "item",
        "sku",
        "isbn",
    ),
    *(
        "version",
        "build",
        "released",
        "published",
        "updated",
        "timestamp",
        "total",
        "visit",
    ),
)

_NEUTRAL_PREFIXES = (
    "",
    "~~~~ ~~ ~~~~~~ ",
    "~~~~~.\n",
    "it was ",
    "~~~~ | ",
    "~~~~~, ",
    "%%%%!! ",
    "see (",
)
_NON_PII_PREFIXES = tuple(
    prefix.format(cue)
    for cue in NON_PII_CUES
    for prefix in ("{} ", "~~~ {}: ", "{} no. ")
)

# Per kind: templates for unambiguous values, then for values that need a cue. A trailing ! is a check digit.
_VALUE_TEMPLATES = {
    "spelled_email": (
        (
            "~~~~~ [at] ~~~~~~ [dot] com",
            "~~~.~~~~(at)~~~~.org",
            "~~~~ at ~~~~~~~ dot net",
            "~~~~## @ ~~~~~.de",
        ),
        ("~~~~ at ~~~~~~.com", "~~~~~~~~ at ~~~.~~~~~.org"),
    ),
    "local_phone": (
        (
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "+# (###) ###-####",
            "+## ## #### ####",
        ),
        (
            "##########",
            "0##########",
            "### ### ####",
            "###-####",
            "0## #### ####",
            "0# ## ## ## ##",
        ),
    ),
    "other_card": (
        (
            "37############!",
            "37## ###### ####!",
            "4##############!",
            "5###.####.####.###!",
            "###############!",
        ),
        (
            "################",
            "#### #### #### ####",
            "#############",
            "1###########!",
            "##################",
        ),
    ),
    "national_id": (("###-##-####",), ("#########", "### ## ####")),
    "iban": (
        (
            "DE## #### #### #### #### ##",
            "GB##%%%%##############",
            "FR#########################",
        ),
        (),
    ),
    "ipv6": (
        (
            "2^^^:^^^:^^^^:^:^^:^^^^:^^^:^^^^",
            "2^^^:^^^::^^^^:^^^:^^^^",
            "fe80::^^^:^^^^:^^^^:^^^^",
        ),
        (),
    ),
    "birth_date": ((), ("19##-0#-1#", "1#/0#/19##", "2#.0#.19##", "#/1#/20##")),
}

# Times, ranges, amounts, versions and codes: never PII, regardless of the preceding context.
_HARD_NEGATIVE_TEMPLATES = (
    *(
        "1#:2#:3#",
        "#:0#:5#",
        "19##-20##",
        "1#-2#",
        "## ###",
        "##.##",
        "###.##",
        "####.##",
        "19## 20##",
    ),
    *(
        "#.##.###",
        "##.##.###.###",
        "3##.4##.5##.6##",
        "%%##%%%%#%%%%%#%%%",
        "^^:^^:^^:^^:^^:^^",
    ),
)


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 12_000
) -> DataFrame:
    """Generate synthetic `text` with its `truth` spans, for use until real annotated data is available."""
    families, all_cue_prefixes = [], []
    for kind, _, cues in CANDIDATE_GENERATORS:
        unambiguous, ambiguous = _VALUE_TEMPLATES[kind]
        cue_prefixes = [
            prefix.format(cue)
            for cue in cues
            for prefix in ("{}: ", "my {} is ", "~~~~ {} ", "{} number ")
        ]
        all_cue_prefixes += cue_prefixes
        families += [
            TemplateFamily(True, unambiguous + ambiguous, cue_prefixes),
            TemplateFamily(True, unambiguous, _NEUTRAL_PREFIXES),
        ]
        families += [
            TemplateFamily(False, ambiguous, _NEUTRAL_PREFIXES),
            TemplateFamily(False, ambiguous, _NON_PII_PREFIXES),
        ]
    families.append(
        TemplateFamily(
            False,
            _VALUE_TEMPLATES["local_phone"][0][1:3]
            + _VALUE_TEMPLATES["national_id"][0],
            _NON_PII_PREFIXES,
        )
    )
    families += [
        TemplateFamily(False, _HARD_NEGATIVE_TEMPLATES, prefixes)
        for prefixes in (_NEUTRAL_PREFIXES, _NON_PII_PREFIXES, all_cue_prefixes)
    ]

    check_digit = (10 - luhn_remainder(F.translate("value", "!", "0"))) % 10
    start = F.length("before")
    span = F.struct(start.alias("start"), (start + F.length("value")).alias("end"))
    suffix = choose_by_hash(("", ".", " and so on", ", thanks", "\nNext", ")"), "after")
    return generate_examples(
        spark, [family for family in families if family.values], n_examples
    ).select(
        F.concat(
            "before", F.replace("value", F.lit("!"), check_digit.cast("string")), suffix
        ).alias("text"),
        F.when(F.col("label"), F.array(span)).otherwise(F.array()).alias("truth"),
    )
