"""Reference data and alphabet lookups for detecting and replacing personal names."""

import unicodedata
from typing import NamedTuple

# Common given names by script and gender, excluding those that are also ordinary words.
GIVEN_NAMES = {
    (
        "LATIN",
        "female",
    ): """
        alice amanda ana anna barbara camille carmen catherine claire claudia elena elizabeth emily
        emma fatima hannah helen ingrid isabel jane jennifer jessica julia karen katharina laura
        linda lisa lucía margaret maria marie maría mary monika nancy nathalie olivia patricia priya
        rachel sabine sarah sophie susan ursula
    """.split(),
    (
        "LATIN",
        "male",
    ): """
        ahmed alejandro andreas andrew anthony antonio brian carlos charles christopher daniel david
        edward françois george hans henry jacques james javier john joseph josé juan jürgen kevin
        klaus luis matthew michael miguel mohammed nicolas paul pedro peter philippe pierre rahul
        richard robert stefan steven thomas william wolfgang
    """.split(),
    (
        "CYRILLIC",
        "female",
    ): """
        анна екатерина елена ирина мария наталья ольга светлана татьяна юлия
    """.split(),
    (
        "CYRILLIC",
        "male",
    ): """
        александр алексей андрей владимир дмитрий иван михаил николай павел сергей
    """.split(),
    ("GREEK", "female"): "αικατερίνη βασιλική γεωργία ελένη μαρία σοφία".split(),
    (
        "GREEK",
        "male",
    ): "γεώργιος δημήτριος ιωάννης κωνσταντίνος νικόλαος παναγιώτης".split(),
}
GIVEN_NAME_TO_GROUP = {
    name: group for group, names in GIVEN_NAMES.items() for name in names
}

# Honorifics mapped to the gender they imply, or None if gender-neutral.
TITLES = {
    **dict.fromkeys(
        ["Frau", "Madame", "Miss", "Mme", "Mrs", "Ms", "Señora", "Sra"], "female"
    ),
    **dict.fromkeys(["Herr", "Monsieur", "Mr", "Señor", "Sr"], "male"),
    **dict.fromkeys(["Dr", "Prof"]),
}

# Family name suffixes that indicate gender.
GENDERED_ENDINGS = (
    "ев",
    "ева",
    "ин",
    "ина",
    "ов",
    "ова",
    "ская",
    "ский",
    "ας",
    "ης",
    "ος",
    "ου",
)


class Alphabet(NamedTuple):
    """Letters for generating pronounceable words. Female given names end in the first vowel."""

    consonants: str
    vowels: str


ALPHABETS = {
    "LATIN": Alphabet("bcdfghjklmnprstvwz", "aeiou"),
    "CYRILLIC": Alphabet("бвгдзклмнпрстфхш", "аеиоу"),
    "GREEK": Alphabet("βγδζθκλμνπρτφχ", "αεηιο"),
}


def get_script(letter: str) -> str:
    """Return the first word of a letter's Unicode name, such as `LATIN` or `HEBREW`."""
    return unicodedata.name(letter, "LATIN").split()[0]


def get_alphabet(letter: str) -> Alphabet:
    """Return the alphabet for a letter's script, using nearby code points for unlisted scripts."""
    script = get_script(letter)
    if script in ALPHABETS:
        return ALPHABETS[script]
    nearby_chars = map(chr, range(max(0, ord(letter) - 64), ord(letter) + 64))
    letters = "".join(
        c
        for c in nearby_chars
        if c.isalpha() and not c.isupper() and get_script(c) == script
    )
    return Alphabet(letters, letters) if len(letters) > 1 else ALPHABETS["LATIN"]
