"""Noisy labeling functions that vote on whether a span is PII, based on format, gazetteers and context.

A labeler returns 1 (positive) for PII, -1 (negative) for non-PII, or 0 to abstain.
"""

import re
from collections.abc import Callable
from typing import NamedTuple

from starcast.llm.pii_patterns import Span

# Common given names and surnames in English, German, French and Spanish.
GIVEN_NAMES = frozenset(
    """alice andreas anna antonio barbara camille carlos carmen catherine charles christopher daniel david elizabeth
    emily emma françois hans isabel isabelle james jane javier jean jennifer jessica john josé joseph juan julia
    klaus laura linda lucía manuel maria maría marie mary matthew michael michel monika nathalie nicolas olivia
    patricia paul peter pierre richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang""".split()
)
SURNAMES = frozenset(
    """anderson becker bernard brown davis dubois dupont durand fernández fischer garcia garcía gómez gonzález
    hoffmann jackson johnson jones lefebvre leroy lópez martin martínez meyer miller moore moreau müller pérez
    rodríguez sánchez schmidt schneider schulz smith taylor thompson wagner weber williams wilson""".split()
)
# Street types and personal email providers.
STREET_WORDS = frozenset(
    "avenida avenue ave blvd boulevard calle drive lane rd road rue st street way".split()
)
STREET_ENDINGS = ("platz", "strasse", "straße", "weg")
MAIL_PROVIDERS = frozenset(
    "aol gmail gmx hotmail icloud outlook protonmail yahoo".split()
)
# Words that occur in the names of organisations, places and published works.
NON_PERSON_WORDS = STREET_WORDS | frozenset(
    """airport bank bridge church city college company corporation council county foundation gmbh hospital hotel inc
    institute island lake library licence license ltd mount museum national park public river saint san santa school
    square station united university version""".split()
)

# Context cues that precede each kind of PII, and negative cues that precede other names or numbers.
_MAIL_CUES = "contact correo courriel email kontakt mail write"
_PHONE_CUES = (
    "call cell fax handy mobile móvil phone tel telefon telephone teléfono téléphone"
)
CUES = {
    kind: frozenset(words.split())
    for kind, words in {
        "email": _MAIL_CUES,
        "ip": "client host ip login",
        "card": "card carte karte mastercard tarjeta visa",
        "phone": _PHONE_CUES,
        "spelled_email": _MAIL_CUES,
        "local_phone": _PHONE_CUES,
        "national_id": "dni identity passport security ssn taxpayer",
        "bank_account": "account compte cuenta iban konto",
        "birth_date": "birth birthday born dob geboren geburtsdatum nacida nacido nacimiento naissance né née",
        "street_address": "address adresse anschrift deliver dirección habite live lives ship vive wohnt",
        "secret": "apikey bearer key passwd password secret token",
        "person": "dear dr frau herr madame miss monsieur mr mrs ms name prof regards señor señora sincerely sr sra",
    }.items()
}
NEGATIVE_CUES = frozenset(
    """build checksum commit digest hash invoice isbn md5 order part published released serial sha sha1 sha256 sku
    ticket tracking updated version""".split()
)
# Verbs whose subject is usually a person.
HUMAN_VERBS = frozenset(
    "asked died dijo lives married replied said sagte says schrieb told wohnt wrote écrit".split()
)

# Check letters for Spanish national IDs (DNI), indexed by the number modulo 23.
_DNI_CHECK_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"
_COMMON_FORMATS = {
    "spelled_email": re.compile(r".+[\]). ](?:com|de|edu|es|fr|net|org|uk)"),
    "local_phone": re.compile(
        r"(?:\([2-9]\d\d\) ?|[2-9]\d\d-)\d{3}-\d{4}|0\d(?:[ .]\d\d){4}"
    ),
    "national_id": re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"),
    "secret": re.compile(r"(?:AKIA|AIza|gh[ops]_|sk[_-]|xox[bp]-).+"),
}
_PLACEHOLDER = re.compile(r"(.)\1{6}|1234567|your")
_WORD = re.compile(r"[^\W_]+")
_CONTEXT_CHARACTERS = 60
_CONTEXT_WORDS = 3


class Mention(NamedTuple):
    """A span's original text, with its lowercased ``words`` and the context words ``before`` and ``after`` it."""

    kind: str
    text: str
    words: list[str]
    before: list[str]
    after: list[str]

    @classmethod
    def of(cls, text: str, span: Span) -> "Mention":
        """Build a mention from a span and its surrounding text."""
        kind, start, end = span
        context_start = max(start - _CONTEXT_CHARACTERS, 0)
        context_end = end + _CONTEXT_CHARACTERS
        parts = text[start:end], text[context_start:start], text[end:context_end]
        words, before, after = (_WORD.findall(part.lower()) for part in parts)
        return cls(
            kind, parts[0], words, before[-_CONTEXT_WORDS:], after[:_CONTEXT_WORDS]
        )


Labeler = Callable[[Mention], int]


def check_digits(mention: Mention) -> int:
    """Vote positive if an IBAN or DNI has a valid checksum, and negative if it is invalid."""
    code = "".join(mention.words).upper()
    if mention.kind == "bank_account":
        return (
            1
            if int("".join(str(int(char, 36)) for char in code[4:] + code[:4])) % 97
            == 1
            else -1
        )
    if mention.kind == "national_id" and code[-1].isalpha():
        return (
            1
            if _DNI_CHECK_LETTERS[int(code[:-1]) % len(_DNI_CHECK_LETTERS)] == code[-1]
            else -1
        )
    return 0


def usual_form(mention: Mention) -> int:
    """Vote positive if the span matches a common format for its kind."""
    return int(
        mention.kind in _COMMON_FORMATS
        and bool(_COMMON_FORMATS[mention.kind].fullmatch(mention.text))
    )


def placeholder(mention: Mention) -> int:
    """Vote negative on placeholder values such as 000-00-0000, 123-456-7890 and YOUR_KEY."""
    return -bool(_PLACEHOLDER.search("".join(mention.words)))


def given_name(mention: Mention) -> int:
    """Vote positive if a name starts with a known given name."""
    return int(
        mention.kind == "person" and not GIVEN_NAMES.isdisjoint(mention.words[:1])
    )


def surname(mention: Mention) -> int:
    """Vote positive if a name ends with a known surname."""
    return int(mention.kind == "person" and not SURNAMES.isdisjoint(mention.words[-1:]))


def impersonal_word(mention: Mention) -> int:
    """Vote negative if a name contains a word that suggests an organisation, place or published work."""
    return -(
        mention.kind == "person" and not NON_PERSON_WORDS.isdisjoint(mention.words)
    )


def street_word(mention: Mention) -> int:
    """Vote positive if an address contains a street type, and negative if it does not."""
    if mention.kind != "street_address":
        return 0
    return (
        1
        if any(
            word in STREET_WORDS or word.endswith(STREET_ENDINGS)
            for word in mention.words
        )
        else -1
    )


def mail_provider(mention: Mention) -> int:
    """Vote positive if an email address contains a known personal email provider."""
    return int(
        mention.kind.endswith("email") and not MAIL_PROVIDERS.isdisjoint(mention.words)
    )


def announced(mention: Mention) -> int:
    """Vote positive if the span follows a context cue for its kind."""
    return int(not CUES[mention.kind].isdisjoint(mention.before))


def announced_as_other(mention: Mention) -> int:
    """Vote negative if the span follows a negative cue such as "order" or "commit"."""
    return -(not NEGATIVE_CUES.isdisjoint(mention.before[-2:]))


def acts_as_person(mention: Mention) -> int:
    """Vote positive if a name is followed by a verb that usually has a human subject."""
    return int(
        mention.kind == "person" and not HUMAN_VERBS.isdisjoint(mention.after[:1])
    )


FORMAT_LABELERS = (check_digits, usual_form, placeholder)
GAZETTEER_LABELERS = (given_name, surname, impersonal_word, street_word, mail_provider)
CONTEXT_LABELERS = (announced, announced_as_other, acts_as_person)
LABELERS = (*FORMAT_LABELERS, *GAZETTEER_LABELERS, *CONTEXT_LABELERS)
