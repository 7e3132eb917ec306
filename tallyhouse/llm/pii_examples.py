"""Synthetic labelled sentences for training the PII model until real examples are available.

In a format, ``#`` is a digit, ``?`` a lowercase letter, ``^`` an uppercase letter, ``%`` a hex
digit, and ``!`` the Luhn check digit. In a sentence template, ``{}`` is the value placeholder.
"""

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.frames import create_literal_df
from tallyhouse.llm.pii_candidates import extract_digits, luhn_remainder


class Topic(NamedTuple):
    """Value formats and their matching sentence templates, each a ``|``-delimited list."""

    personal: bool
    formats: str
    sentences: str


_NEUTRAL_TEMPLATES = (
    "and then {} was noted|{}|see {} for that|it was {}.|({})|he wrote: {} and left"
)
_CARD_FORMATS = (
    "4##############!|5### #### #### ###!|4###-####-####-###!|4###.####.####.###!"
)
_MISTYPED_CARD_FORMATS = "################|#### #### #### ####|####-####-####-####"
_PHONE_FORMATS = "(###) ###-####|###-###-####|###.###.####|0## #### ####|+## ### ### ####|+# (###) ###-####"
_IP_FORMATS = (
    "1#.##.1##.##|##.1##.#.2#|2001:%%%:%%%%::%%%%|%%%%:%%%%:%%%%:%%:%%%%:%%%:%%%%:%%%%"
)
_IBAN_FORMATS = "^^## #### #### #### #### ##|^^##^^^^##############"
_OBFUSCATED_EMAIL_FORMATS = (
    "????.??? (at) ?????? (dot) org|?????[at]?????[dot]com|?????## at ????? dot net"
)
_HEX_FORMATS = f"{'%' * 32}|{'%' * 40}|{'%' * 64}"
_NUMBER_FORMATS = (
    "########|#########|##########|############|#############|##################"
)

TOPICS = (
    Topic(
        True,
        _CARD_FORMATS,
        "paid by card {} today|Visa: {}|my credit card number is {}, thanks",
    ),
    Topic(
        True,
        f"{_MISTYPED_CARD_FORMATS}|3### ###### #####",
        "card {} was declined|debit card: {}",
    ),
    Topic(True, f"{_CARD_FORMATS}|{_MISTYPED_CARD_FORMATS}", _NEUTRAL_TEMPLATES),
    Topic(
        True,
        f"{_PHONE_FORMATS}|##########",
        "call me on {} tonight|Tel: {}|mobile {}|phone = '{}'",
    ),
    Topic(True, _PHONE_FORMATS, _NEUTRAL_TEMPLATES),
    Topic(
        True,
        "###-##-####|### ## ####|#########",
        "SSN {}|social security no. {}|passport: {}",
    ),
    Topic(True, f"###-##-####|{_IBAN_FORMATS}", _NEUTRAL_TEMPLATES),
    Topic(True, _IBAN_FORMATS, "IBAN {} at the bank|transfer it to account {}."),
    Topic(True, _IP_FORMATS, f"client {{}} signed in|ip={{}}|{_NEUTRAL_TEMPLATES}"),
    Topic(
        True,
        f"{_OBFUSCATED_EMAIL_FORMATS}|????? @ ??????.com",
        f"write to {{}} soon|contact: {{}}|{_NEUTRAL_TEMPLATES}",
    ),
    Topic(
        True,
        f"{_HEX_FORMATS}|??_^?#^^??#?^^#??^?#^??^#?^|^^^^#^^#^^^^##^^^^^#",
        'token = "{}"|api_key: {}|Bearer {}|password={}|the secret is {} for now',
    ),
    Topic(
        False,
        f"{_MISTYPED_CARD_FORMATS}|{_NUMBER_FORMATS}",
        "order {} has shipped|tracking no. {}|serial: {}",
    ),
    Topic(
        False,
        "978##########|1############|###-###-####",
        "ISBN {}|timestamp={}|part {} is out",
    ),
    Topic(
        False,
        f"{_NUMBER_FORMATS}|### ### ###|##.###.###",
        "about {} bytes|{} people|a total of {}",
    ),
    Topic(
        False, f"{_NUMBER_FORMATS}|### ### ###|##.###.###|19##-20##", _NEUTRAL_TEMPLATES
    ),
    Topic(
        False,
        "#.################|##.##########|0000000000000000|0000 0000 0000 0000",
        _NEUTRAL_TEMPLATES,
    ),
    Topic(False, "#.#.#.##|1#.#.##.1##", "version {} is out|build {}|see section {}."),
    Topic(False, "1#:##:##|0#:##:##|3##.###.9##.###|#.#.#.#.#.##", _NEUTRAL_TEMPLATES),
    Topic(
        False,
        f"###-##-####|{_IBAN_FORMATS}",
        "invoice {}|SKU: {}|batch {} was recalled",
    ),
    Topic(
        False,
        _HEX_FORMATS,
        f'commit {{}}|checksum: {{}}|hash = "{{}}"|{_NEUTRAL_TEMPLATES}',
    ),
    Topic(
        False,
        "????-??????-????-20##-?????|???????_?????_#_????????|?????????????#???????",
        _NEUTRAL_TEMPLATES,
    ),
)

_ALPHABETS = {
    "#": string.digits,
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "%": "0123456789abcdef",
}


def generate_synthetic_examples(
    spark: SparkSession, per_topic: int = 240, seed: int = 0
) -> DataFrame:
    """Generate ``text`` rows with their ``personal`` spans. About half the topics contain no PII."""
    topics = [topic._asdict() for topic in TOPICS]
    df = create_literal_df(
        spark, topics, "personal boolean, formats string, sentences string"
    )
    df = df.withColumn("number", F.explode(F.sequence(F.lit(1), F.lit(per_topic))))
    df = df.withColumn(
        "dice", F.xxhash64(F.lit(seed), "formats", "sentences", "number")
    )

    def choose_by_hash(choices: Column, salt: Column) -> Column:
        return F.get(
            choices, F.pmod(F.xxhash64("dice", salt), F.size(choices)).cast("int")
        )

    def fill_symbol(symbol: Column, position: Column) -> Column:
        alphabets = (
            F.when(symbol == wildcard, chars) for wildcard, chars in _ALPHABETS.items()
        )
        return choose_by_hash(F.split(F.coalesce(*alphabets, symbol), ""), position)

    chosen_format = choose_by_hash(F.split("formats", r"\|"), F.lit("format"))
    components_df = df.select(
        "personal",
        F.array_join(F.transform(F.split(chosen_format, ""), fill_symbol), "").alias(
            "value"
        ),
        F.split(
            choose_by_hash(F.split("sentences", r"\|"), F.lit("sentence")), r"\{\}"
        ).alias("around"),
    )
    check_digit = (
        10 - luhn_remainder(F.concat(extract_digits(F.col("value")), F.lit("0")))
    ) % 10
    value = F.replace(F.col("value"), F.lit("!"), check_digit.cast("string"))
    start = F.length(F.col("around")[0])
    span = F.struct(start.alias("start"), (start + F.length("value")).alias("end"))
    return components_df.select(
        F.concat(F.col("around")[0], value, F.col("around")[1]).alias("text"),
        F.when(F.col("personal"), F.array(span)).otherwise(F.array()).alias("personal"),
    )
