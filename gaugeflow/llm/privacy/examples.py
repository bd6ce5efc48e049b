"""Synthetic training examples for the span model, for use when no annotated data is available.

Each example embeds one PII or lookalike value in random text. No real personal data is used.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.privacy.candidates import CONTEXT_KEYWORDS, NON_PII_KEYWORDS, UNITS

# Format placeholders: each is replaced with a random character from its alphabet.
_ALPHABETS = {
    "#": string.digits,
    "!": "123456789",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "%": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}

# Formats that are PII unless preceded by a keyword such as "invoice".
_LIKELY_PII_FORMATS = {
    "card": [
        "!###############",
        "!### #### #### ####",
        "!###-####-####-####",
        "3### ###### #####",
    ],
    "phone": [
        "!##-###-####",
        "!##.###.####",
        "0! ## ## ## ##",
        "0!# #### ####",
        "0!#/#######",
    ],
    "ssn": ["!##-##-####"],
}

# Formats that are PII in any context.
_UNAMBIGUOUS_FORMATS = {
    "email": [
        "~~~~~ [at] ~~~~~~ [dot] ~~~",
        "~~~.~~~~(at)~~~~~.~~",
        "~~~~## at ~~~~ dot ~~~",
    ],
    "ip": ["2###:%%%:%%%%:%%%%:%%%%:%%%%:%%%:%%%%", "2###:%%%::%%%%:%%%%"],
    "phone": [
        "(###) ###-####",
        "+! (###) ###-####",
        "+!# ### ### ####",
        "+!# !# #### ####",
    ],
    "iban": ["^^## #### #### #### #### ##", "^^##^^^^##############"],
    "secret": ["sk-**#*****************************", "ghp_***#********************"],
}

# Formats that are PII only when preceded by a context keyword for their kind.
_AMBIGUOUS_FORMATS = {
    "email": ["~~~~~ at ~~~~~~.~~~"],
    "card": ["!############", "!##################"],
    "phone": ["!#########", "!## ### ####"],
    "ssn": ["!########", "!## ## ####"],
    "secret": [
        "#" + rest for rest in ("%" * 31, "%" * 39, "%" * 63, "*" * 23, "*" * 42 + "=")
    ],
    "birthdate": ["19##-0!-1#", "1#/0!/19##", "2!.0!.200#"],
}

_NON_PII_FORMATS = [
    "1#:3#:0#",
    "0.################",
    "!#########.##",
    "0!.0!.202#-###",
    "~~~~/~~~~~~/20##/~~~~~-~~~~-~~~~~",
    "~~~~~~_~~~~~~~_~~~~~~_v#",
    *(
        f"!{'#' * digits} {unit}"
        for digits, unit in zip((8, 9, 12, 15) * 3, UNITS.split())
    ),
]

_PREFIXES = [
    "",
    "~~~~ ~~ ",
    "^~~~~~ ~~~, ~~~~~~~ ~~~~ ~~ ",
    "~~~~~.\n",
    "## ~~~ ",
    "~~~ | ",
    "!## ",
]
_SEPARATORS = [" ", ": ", ' = "', " ~~ ", " ~~~~~~: ", "="]
_SUFFIXES = ["", ".", " ~~~ ~~~~~", ", ~~~~~~", ".\n^~~~", '" ~~~~', "; ~~"]


def generate_synthetic_examples(
    spark: SparkSession, num_rows: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate ``num_rows`` rows of ``text`` with labelled PII ``spans`` (kind, start and end)."""

    def random_element(options: Column, *salts: Column) -> Column:
        hash_value = F.xxhash64("id", F.lit(seed), *salts)
        return options[F.pmod(hash_value, F.size(options)).cast("int")]

    def random_choice(options: list[str], salt: str) -> Column:
        return random_element(F.split(F.lit("\t".join(options)), "\t"), F.lit(salt))

    alphabets = F.create_map(
        *(F.lit(text) for pair in _ALPHABETS.items() for text in pair)
    )

    def fill_placeholders(pattern: Column, salt: str) -> Column:
        def replace_char(char: Column, index: Column) -> Column:
            alphabet = F.coalesce(F.try_element_at(alphabets, char), char)
            return random_element(F.split(alphabet, ""), F.lit(salt), index)

        return F.array_join(F.transform(F.split(pattern, ""), replace_char), "")

    template = F.split(
        random_choice([";".join(fields) for fields in _build_templates()], "recipe"),
        ";",
    )
    kind, keywords, value_format = (F.col("recipe")[index] for index in range(3))
    context = F.concat(
        random_element(F.split(keywords, " ")),
        fill_placeholders(random_choice(_SEPARATORS, "link"), "link"),
    )
    prefix = fill_placeholders(random_choice(_PREFIXES, "opening"), "opening")
    start = F.length("before")
    end = F.length("before") + F.length("value")
    span = F.struct(kind.alias("kind"), start.alias("start"), end.alias("end"))
    return (
        spark.range(num_rows)
        .withColumn("recipe", template)
        .withColumns(
            {
                "before": F.concat(
                    prefix, F.when(keywords != "", context).otherwise("")
                ),
                "value": fill_placeholders(value_format, "value"),
                "after": fill_placeholders(
                    random_choice(_SUFFIXES, "closing"), "closing"
                ),
            }
        )
        .select(
            F.concat("before", "value", "after").alias("text"),
            F.when(kind != "", F.array(span)).otherwise(F.array()).alias("spans"),
        )
    )


def _build_templates() -> list[tuple[str, str, str]]:
    """Return (kind, keywords, format) for each format and context; kind is empty for non-PII."""
    templates = [("", "", value_format) for value_format in _NON_PII_FORMATS]
    for formats_by_kind, num_pii_contexts in (
        (_UNAMBIGUOUS_FORMATS, 3),
        (_LIKELY_PII_FORMATS, 2),
        (_AMBIGUOUS_FORMATS, 1),
    ):
        templates += [
            (kind if rank < num_pii_contexts else "", keywords, value_format)
            for kind, formats in formats_by_kind.items()
            for value_format in formats
            for rank, keywords in enumerate(
                (CONTEXT_KEYWORDS[kind], "", NON_PII_KEYWORDS)
            )
        ]
    return templates
