"""Regex generators for candidate PII spans, and the features used to classify those spans.

The patterns never backtrack over long runs, so matching time is linear in the text length.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import let, running_sum

_CONTEXT_CHARS = 32
_DIGIT = "[0-9]"


class CandidateGenerator(NamedTuple):
    """Generates candidates from ``pattern`` in texts that match the cheap ``trigger`` prefilter.

    A *base* generator has a validation rule, ``certain``, that accepts or rejects each match
    outright. Spans from the other generators are scored by the model.
    """

    kind: str
    trigger: str
    pattern: str
    certain: Callable[[Column], Column] | None = None


def extract_digits(value: Column) -> Column:
    """Remove all non-digit characters from ``value``."""
    return F.regexp_replace(value, "[^0-9]+", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn sum modulo 10, which is 0 if ``digits`` ends in a valid check digit."""

    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = (F.ascii(digit) - ord("0")) * (1 + position % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10


def _is_card(value: Column) -> Column:
    return F.length(extract_digits(value)).between(14, 19) & (
        luhn_remainder(extract_digits(value)) == 0
    )


def _is_phone(value: Column) -> Column:
    return F.length(extract_digits(value)).between(10, 15)


def _has_valid_octets(value: Column) -> Column:
    in_range = F.forall(
        F.split(value, r"\."), lambda octet: octet.try_cast("double") <= 255
    )
    return F.coalesce(in_range, F.lit(False))


def _with_boundaries(pattern: str) -> str:
    return f"(?<![0-9A-Za-z])(?:{pattern})(?![0-9A-Za-z])"


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_OBFUSCATED_AT = r" ?[(\[](?:at|AT)[)\]] ?| (?:at|AT|@) "
_OBFUSCATED_DOT = r" ?[(\[](?:dot|DOT)[)\]] ?| (?:dot|DOT) |\."

GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    CandidateGenerator(
        "ip", _DIGIT, r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _has_valid_octets
    ),
    CandidateGenerator("card", _DIGIT, r"[0-9](?:[ -]?[0-9])++", _is_card),
    CandidateGenerator("phone", _DIGIT, r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
    CandidateGenerator(
        "spelled_email",
        r"[(\[](?:at|AT)[)\]]| (?:@|dot|DOT) ",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}{{1,64}}+(?:{_OBFUSCATED_AT})"
        rf"[A-Za-z0-9-]{{1,63}}+(?:(?:{_OBFUSCATED_DOT})[A-Za-z0-9-]{{2,63}}+){{1,8}}+",
    ),
    CandidateGenerator(
        "network_address",
        _DIGIT,
        _with_boundaries(
            r"(?:[0-9]{1,3}\.){3}[0-9]{1,3}|(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}"
        ),
    ),
    CandidateGenerator(
        "payment_number",
        _DIGIT,
        _with_boundaries(
            r"[0-9]{4}(?:[0-9]{9,15}|(?:[ .-][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{5})"
        ),
    ),
    CandidateGenerator(
        "dial_number",
        _DIGIT,
        _with_boundaries(
            r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[ .-]?[0-9]{3,4}){2}"
        ),
    ),
    CandidateGenerator(
        "national_id", _DIGIT, _with_boundaries(r"[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}")
    ),
    CandidateGenerator(
        "bank_account",
        _DIGIT,
        _with_boundaries(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?"),
    ),
    CandidateGenerator(
        "secret", _DIGIT, r"(?<![\w+-])(?=[A-Za-z_+-]*+[0-9])[\w+-]{20,}+"
    ),
)

# Context keywords: positive cues precede a PII span; negative cues precede or follow a non-PII span.
PERSONAL_CUES = (
    "account, address, call, card, client, contact, credit, debit, email, fax, host, iban, ip, "
    "mail, mastercard, mobile, paid, passport, phone, reach, security, ssn, tel, visa, write"
)
SECRET_CUES = "auth, bearer, credential, key, password, secret, token"
NON_PERSONAL_CUES = (
    "article, batch, build, checksum, commit, digest, hash, invoice, isbn, model, order, part, "
    "release, section, serial, sku, timestamp, total, tracking, version"
)
UNITS = "bytes, dollars, euros, items, kg, km, ms, people, rows, units"


def candidates(text: Column) -> Column:
    """Return the candidate spans in ``text``, with ``generator``, ``start``, ``end`` and ``features``.

    Each generator yields its leftmost non-overlapping matches; spans from different generators
    may overlap. Base generators yield only matches that pass validation, with null features.
    """
    match_arrays = []
    for trigger in dict.fromkeys(generator.trigger for generator in GENERATORS):
        generator_indices = [
            index
            for index, generator in enumerate(GENERATORS)
            if generator.trigger == trigger
        ]
        matches = F.concat(
            *(_find_generator_matches(text, index) for index in generator_indices)
        )
        match_arrays.append(F.when(text.rlike(trigger), matches).otherwise(F.array()))

    def to_candidate(match: Column) -> Column:
        features = F.when(~match["certain"], _build_features(match)).alias("features")
        return F.struct(
            *(match[name].alias(name) for name in ("generator", "start", "end")),
            features,
        )

    return F.transform(F.concat(*match_arrays), to_candidate)


def _find_generator_matches(text: Column, generator_index: int) -> Column:
    """Return one generator's matches, with offsets from a running sum of match and gap lengths."""
    generator = GENERATORS[generator_index]

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, index: Column) -> Column:
            return F.struct(
                F.lit(generator_index).alias("generator"),
                (end - F.length(values[index])).alias("start"),
                end.alias("end"),
                F.lit(generator.certain is not None).alias("certain"),
                values[index].alias("value"),
                F.substring(gaps[index], -_CONTEXT_CHARS, _CONTEXT_CHARS).alias(
                    "before"
                ),
                F.substring(gaps[index + 1], 1, _CONTEXT_CHARS).alias("after"),
            )

        segment_lengths = F.transform(
            values, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return F.transform(
            F.slice(running_sum(segment_lengths), 2, F.size(values)), build_match
        )

    def locate_if_nonempty(values: Column) -> Column:
        located = let(
            F.split(text, generator.pattern), lambda gaps: locate_matches(values, gaps)
        )
        return F.when(F.size(values) > 0, located).otherwise(F.array())

    matches = let(
        F.regexp_extract_all(text, F.lit(generator.pattern), 0), locate_if_nonempty
    )
    if generator.certain is None:
        return matches
    return F.filter(matches, lambda match: generator.certain(match["value"]))


def _build_features(match: Column) -> Column:
    value = match["value"]
    before = match["before"]
    after = match["after"]

    def keyword_regex(keywords: str) -> str:
        return f"(?i)(?<![a-z])(?:{keywords.replace(', ', '|')})(?![a-z])"

    format_features = [
        F.length(value),
        F.length(extract_digits(value)),
        F.regexp_count(value, F.lit("[A-Z]")),
        F.regexp_count(value, F.lit("[^0-9A-Za-z]")),
        F.size(F.array_distinct(F.split(value, ""))),
        value.rlike("^[+(0]"),
        value.rlike(r"[(\[]"),
        value.contains(" "),
        _is_card(value),
        _has_valid_octets(value),
    ]
    context_features = [
        before.rlike(keyword_regex(PERSONAL_CUES)),
        before.rlike(keyword_regex(SECRET_CUES)),
        before.rlike(keyword_regex(NON_PERSONAL_CUES)),
        before.rlike(r"[=:] ?[\"']?\z"),
        before.rlike(r"[0-9][.,/-]\z") | after.rlike("^[.,/-][0-9]"),
        after.rlike(f"^ ?{keyword_regex(UNITS)}"),
    ]
    generator_one_hot = [
        match["generator"] == i
        for i, generator in enumerate(GENERATORS)
        if not generator.certain
    ]
    return F.array(
        *(
            feature.cast("double")
            for feature in [*format_features, *context_features, *generator_one_hot]
        )
    )
