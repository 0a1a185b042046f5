"""Generate synthetic sentences with labelled PII spans, for training when no annotated data is available.

Values are generated randomly from templates. Non-PII look-alikes appear in similar sentences as hard negatives.
"""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.draws import KeyedRandom
from footfall.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    PII_TYPES,
    iban_remainder,
    luhn_remainder,
)

# Each template placeholder is replaced by one character from its alphabet. A trailing "?" is a Luhn check digit.
_ALPHABETS = {
    "#": string.digits,
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase + "234567",
    "%": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}

_VALUE_TEMPLATES = {
    "email": (
        *(
            "~~~~~ [at] ~~~~~~ [dot] com",
            "~~~.~~~~(at)~~~~~.org",
            "~~~~## at ~~~~~ dot net",
            "~~~~{at}~~~~{dot}de",
        ),
        *(
            "~~~~~ @ ~~~~~~.com",
            "~~é~~@~~~~~.fr",
            "~~~~@~~ü~~~.de",
            "~~~~ AT ~~~~~ DOT org",
            "~~~~[at]~~~~.~~",
        ),
    ),
    "ip": (
        "2001:%%%:%%%%:%%%%:%%%%:%%%%:%%%:%%%%",
        "2a0#:%%%%::%%%%:%%",
        "fe80::%%%%:%%%%:%%%%:%%%%",
    ),
    "card": (
        *(
            "4###.####.####.###?",
            "4### #### #### ####",
            "52##-####-####-###?",
            "37## ###### #####",
        ),
        *("4##############?", "54#############?"),
    ),
    "phone": (
        *(
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "### ### ####",
            "1-###-###-####",
            "0## ########",
        ),
        *("0# ## ## ## ##", "0### ######", "0###/#######", "00## ## ### ####"),
        *("+1 (###) ###-####", "+## ## #### ####", "+#-###-###-####", "+###########"),
    ),
    "national_id": ("###-##-####",),
    "iban": (
        "DE00 #### #### #### #### ##",
        "GB00^^^^##############",
        "ES00 #### #### #### #### ####",
    ),
    "birth_date": (),
    "secret": (
        "AKIA" + "^" * 16,
        "ghp_" + "*" * 36,
        "sk-" + "*" * 32,
        "xoxb-############-" + "*" * 24,
    ),
    "harmless": (
        *(
            "#######",
            "##########",
            "############",
            "#" * 16,
            "#########",
            "978-#-###-#####-#",
            "####-####",
        ),
        *(
            "20##-0#-1#",
            "1#/0#/19##",
            "2#.0#.20##",
            "19##-19##",
            "20##-0#-1# 1#:3#:0#",
            "1#:2#:4#",
            "#.##.####",
        ),
        *(
            "# ### ###",
            "##.###.###",
            "####.####",
            "0.########",
            "#.#.##.####",
            "## ## ## ##",
            "### ### ### ###",
        ),
        *("%" * 32, "%" * 40, "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%"),
        *("~~~~-~~~~~~-~~~-~~~~~-20##", "~~~~_~~~~~_v#_~~~~~~~~"),
        *(
            "~~~~~~~~~~",
            "https://~~~~~.org/~~~~/#######",
            "~~~~ at ~~~~~~.com",
            "~~~~~@#.#.#",
            "~~~~@2x.png",
        ),
        *(
            "^^## #### #### ####",
            "SN##############",
            "%%:%%:%%",
            "~~~::~~~~",
            "3##.4##.5##.###",
            "#" * 20,
        ),
    ),
}

# Templates that count as PII only when preceded by a context keyword.
_CONTEXT_DEPENDENT_TEMPLATES = {
    "email": ("~~~~~ at ~~~~~~.com",),
    "card": ("4" + "#" * 15, "53" + "#" * 14),
    "phone": ("##########", "###-####", "6## ### ###", "0##########"),
    "national_id": ("#########", "### ## ####"),
    "birth_date": ("19##-0#-1#", "1#/0#/19##", "2#.0#.19##", "#/#/##", "200#-1#-0#"),
    "secret": ("%" * 18, "%" * 32, "%" * 40, "*" * 12, "*" * 32, "~~~~~~##!", "^" * 40),
}

_PREFIXES = (
    "",
    "",
    "see the ",
    "and then ",
    "Notes.\n",
    "my ",
    "die ",
    "voici le ",
    "su ",
    "we got it, ",
)
_CONNECTORS = (" ", " ", ": ", ": ", " is ", " number ", " on ", " me at ")
_ASSIGNMENTS = ("=", " = ", ": ", '="', ' = "', '": "', " ")
_SUFFIXES = (
    "",
    ".",
    ", thanks",
    " and more",
    "\nNext",
    " und so",
    " por favor",
    '"',
    " for now",
)
_ADJACENT_VALUES = (" 900000000000000000001", " 10.20.30.40", " 192.168.1.1")
_UNITS = (" EUR", " km", "%", " bytes", "/index", ".html")


def generate_synthetic_examples(
    spark: SparkSession, num_rows: int = 8_000, seed: int = 0
) -> DataFrame:
    """Generate ``num_rows`` rows of ``text`` with labelled PII ``spans``. About half the rows have no spans."""
    rng = KeyedRandom(seed, "id")
    category = F.col("kind")
    is_negative = category == "harmless"

    def choose_by_category(salt: str, options: Mapping[str, Sequence[str]]) -> Column:
        choices = (
            F.when(category == name, rng.choice(salt, values))
            for name, values in options.items()
            if values
        )
        return F.coalesce(*choices)

    def fill_placeholder(char: Column, position: Column) -> Column:
        alphabet = F.coalesce(
            *(
                F.when(char == placeholder, chars)
                for placeholder, chars in _ALPHABETS.items()
            ),
            char,
        )
        return F.substr(
            alphabet,
            KeyedRandom(seed, "id", position).integer(
                "character", 1, F.length(alphabet)
            ),
            F.lit(1),
        )

    random_category = F.when(rng.chance("harmless", 0.5), "harmless").otherwise(
        rng.choice("kind", PII_TYPES)
    )
    has_keyword = rng.chance("announced", 0.5) | (category == "birth_date")
    all_templates = {
        name: templates + _CONTEXT_DEPENDENT_TEMPLATES.get(name, ())
        for name, templates in _VALUE_TEMPLATES.items()
    }
    template = F.when(
        has_keyword, choose_by_category("shape", all_templates)
    ).otherwise(choose_by_category("shape", _VALUE_TEMPLATES))
    is_assignment = (category == "secret") | is_negative & rng.chance("assigned", 0.4)
    connector = F.when(is_assignment, rng.choice("link", _ASSIGNMENTS)).otherwise(
        rng.choice("link", _CONNECTORS)
    )
    left_context = F.concat(
        F.when(has_keyword, choose_by_category("cue", CONTEXT_KEYWORDS)).when(
            rng.chance("named", 0.3), "it"
        ),
        connector,
    )
    suffix = F.when(
        is_negative & rng.chance("unit", 0.15), rng.choice("ending", _UNITS)
    )
    suffix = suffix.when(
        rng.chance("neighbour", 0.15), rng.choice("ending", _ADJACENT_VALUES)
    )

    parts_df = (
        spark.range(num_rows)
        .withColumn("kind", random_category)
        .select(
            "kind",
            F.concat_ws("", rng.choice("opening", _PREFIXES), left_context).alias(
                "before"
            ),
            F.array_join(
                F.transform(F.split(template, ""), fill_placeholder), ""
            ).alias("value"),
            F.coalesce(suffix, rng.choice("ending", _SUFFIXES)).alias("after"),
        )
    )
    iban_check_digits = F.lpad(
        (98 - iban_remainder(F.col("value"))).cast("string"), 2, "0"
    )
    luhn_digit = F.pmod(-luhn_remainder(F.translate("value", "?", "0")), 10).cast(
        "string"
    )
    value = F.when(category == "iban", F.overlay("value", iban_check_digits, 3))
    value = value.otherwise(F.replace("value", F.lit("?"), luhn_digit))
    start = F.length("before")
    span = F.struct(
        category, start.alias("start"), (start + F.length("value")).alias("stop")
    )
    spans = F.array_compact(F.array(F.when(~is_negative, span)))
    return parts_df.select(
        F.concat("before", value, "after").alias("text"), spans.alias("spans")
    )
