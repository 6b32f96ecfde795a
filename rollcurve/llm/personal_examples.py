"""A small labelled training set for the PII tagger. All names, numbers and keys are synthetic."""

import random
import string
from collections.abc import Callable

from rollcurve.llm.personal_patterns import passes_luhn

LabelledExample = tuple[str, list[tuple[str, int, int]]]

# Lowercase placeholders name a PII kind, with an optional variant after "_", and are labelled.
# Uppercase placeholders are unlabelled context or hard negatives.
TEMPLATES = (
    "{WORDS} {email} {WORDS}",
    "Write to {email_spelt} {WORDS}",
    "{WORDS} {ip} {WORDS}",
    "{WORDS} {card} {WORDS}",
    "{WORDS} card {card_grouped} {WORDS}",
    "{WORDS} {phone} {WORDS}",
    "{CALL} {phone_local} {WORDS}",
    '{WORDS} {SECRET} = "{secret}" {WORDS}',
    "{SECRET}: {secret} {WORDS}",
    "{WORDS} {SECRET} is {secret}",
    "{SECRET}={secret}",
    "{WORDS} {id} {WORDS}",
    "{WORDS} passport {id_passport} {WORDS}",
    "{WORDS} {HONORIFIC} {name} {WORDS}",
    "{GREETING} {name}, {WORDS}",
    "{WORDS} name is {name}. {TITLE} {WORDS}",
    "{ROLE}: {name}",
    "{WORDS} at {address}, {WORDS}",
    "{WORDS} {address} {WORDS}",
    "{WORDS} {NUMBER} {WORDS}",
    "{WORDS} {NO_CARD} {WORDS}",
    "{TITLE} {WORDS}. {TITLE} {WORDS}, {WORDS}. {TITLE}",
    "{WORDS} {TITLE} {TITLE} {WORDS} {TITLE} {NUMBER}.",
    "{TITLE} {TITLE} {NUMBER} {TITLE}",
    "{WORDS} {REFERENCE} {NUMBER} {WORDS}",
    "{WORDS} {REFERENCE} {DIGEST} {WORDS}",
    "{WORDS} {SECRET} {WORDS} {CALL} {WORDS} {ROLE} {WORDS}",
    "{TITLE} is {TITLE} {WORDS} at {TITLE} {WORDS}",
    "{WORDS}. Is. {TITLE}. {TITLE} is. {TITLE}",
    "{WORDS} at at {WORDS} at",
    "{SHOUT} {SHOUT}",
    "{LIST} {WORDS}",
    "{TITLE} {WORDS} to {address}",
)

_FILLER_WORDS = (
    "a about after and are as at be by for from has in is it more new not of on or our please see that the this "
    "to was we with account answer city dear dot drive house later letter meeting name net report road street today"
).split()
_PERSON_NAMES = "Ada Alex Amara Chen Élodie Farid Garcia Ivanova Kim Lee-Hart Meyer Noor Okafor Rossi Sam Silva".split()
_PHONE_FORMATS = (
    "+1 (###) 555-####",
    "(###) 555-####",
    "###-555-####",
    "###.555.####",
    "+## ## #### ####",
)
_NUMBER_FORMATS = (
    "#",
    "##",
    "###",
    "####",
    "#.#",
    "#.##.#",
    "####-##-##",
    "##/##/####",
    "######",
    "9##.#.#.#",
)
_PUNCTUATION_SUFFIXES = ["", "", "", "", "", "", ".", ",", "!", "?", ";", "**", " -"]


def generate_labelled_examples(
    per_template: int = 40, seed: int = 0
) -> list[LabelledExample]:
    """Generate synthetic texts, each with its PII spans as (kind, start, end)."""
    rng = random.Random(seed)
    generators = _build_field_generators(rng)
    examples = []
    for template in TEMPLATES * per_template:
        text, spans = "", []
        for literal, field_name, _, _ in string.Formatter().parse(template):
            text += (
                rng.choice(_PUNCTUATION_SUFFIXES) + literal
                if literal == " " and field_name == "WORDS"
                else literal
            )
            value = generators[field_name]() if field_name else ""
            if field_name and field_name.islower():
                spans.append(
                    (field_name.split("_")[0], len(text), len(text) + len(value))
                )
            text += value
        examples.append((text, spans))
    return examples


def _build_field_generators(rng: random.Random) -> dict[str, Callable[[], str]]:
    def make_keyword_generator(options: str) -> Callable[[], str]:
        return lambda: rng.choice([str, str, str.capitalize, str.upper])(
            rng.choice(options.split())
        )

    def fill_digits(*patterns: str) -> str:
        return "".join(
            rng.choice(string.digits) if char == "#" else char
            for char in rng.choice(patterns)
        )

    def sample_items(
        options: list[str] | str, min_count: int, max_count: int
    ) -> list[str]:
        return rng.choices(options, k=rng.randint(min_count, max_count))

    def generate_card_number(is_valid: bool) -> str:
        payload = fill_digits("#" * 15)
        return rng.choice(
            [
                payload + digit
                for digit in string.digits
                if passes_luhn(payload + digit) == is_valid
            ]
        )

    def generate_key() -> str:
        alphabet = rng.choice(
            ["0123456789abcdef", string.ascii_letters + string.digits * 2]
        )
        return fill_digits("a#", "sk_#", "#f") + "".join(sample_items(alphabet, 8, 44))

    def generate_email(at: str, dot: str) -> str:
        user = rng.choice(_PERSON_NAMES).lower() + fill_digits("", "##", ".##")
        return f"{user}{at}example{dot}{rng.choice(['com', 'org'])}"

    return {
        "email": lambda: generate_email("@", "."),
        "email_spelt": lambda: generate_email(
            *rng.choice([(" at ", " dot "), (" [at] ", " [dot] "), ("(at)", "(dot)")])
        ),
        "ip": lambda: ".".join(str(rng.randrange(256)) for _ in range(4)),
        "card": lambda: generate_card_number(is_valid=True),
        "card_grouped": lambda: fill_digits(
            "#### #### #### ####", "####-####-####-####", "####.####.####.####"
        ),
        "phone": lambda: fill_digits(*_PHONE_FORMATS),
        "phone_local": lambda: fill_digits(
            "555-####", "0## #### ####", "0### ######", "###555####"
        ),
        "secret": generate_key,
        "id": lambda: fill_digits("9##-##-####"),
        "id_passport": lambda: fill_digits("X########", "#########"),
        "name": lambda: " ".join(sample_items(_PERSON_NAMES, 1, 2)),
        "address": lambda: f"{rng.randint(1, 2000)} {rng.choice(_PERSON_NAMES)} {rng.choice(['Street', 'Road', 'Lane'])}",
        "WORDS": lambda: " ".join(sample_items(_FILLER_WORDS, 0, 4)),
        "TITLE": lambda: " ".join(sample_items(_FILLER_WORDS, 1, 3)).title(),
        "LIST": lambda: rng.choice([", ", ", ", " ", ". "])
        .join(sample_items(_FILLER_WORDS + _PERSON_NAMES, 3, 20))
        .title(),
        "SHOUT": lambda: "! ".join(sample_items(_FILLER_WORDS, 1, 4)).upper(),
        "NUMBER": lambda: fill_digits(*_NUMBER_FORMATS),
        "NO_CARD": lambda: generate_card_number(is_valid=False),
        "DIGEST": generate_key,
        "CALL": make_keyword_generator("call phone: tel. mobile fax:"),
        "SECRET": make_keyword_generator("token key secret password api_key"),
        "HONORIFIC": make_keyword_generator("Mr. Mrs. Ms Dr. Prof. Herr Madame"),
        "GREETING": make_keyword_generator("Dear Regards, Signed"),
        "ROLE": make_keyword_generator("name patient customer"),
        "REFERENCE": make_keyword_generator(
            "order invoice version commit checksum page"
        ),
    }
