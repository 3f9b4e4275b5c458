"""Word lists for detecting names, streets and access keys, and per-script data for generating surrogate names."""

from __future__ import annotations

from typing import NamedTuple


class Script(NamedTuple):
    """Name data for one script. ``names`` and ``endings`` are keyed by name kind; ``ungendered`` uses surname endings."""

    name: str
    consonants: str
    vowels: str
    names: dict[str, str]
    endings: dict[str, str]


SCRIPTS = (
    Script(
        "Cyrillic",
        "бвгдзклмнпрстф",
        "аеиоу",
        {
            "female": "Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
            "male": "Александр Алексей Андрей Борис Владимир Дмитрий Иван Максим Михаил Николай Павел Сергей",
        },
        {"female": "ина ана ея", "male": "ислав имир ан", "surname": "енко ук ич"},
    ),
    Script(
        "Greek",
        "βγδζκλμνπρτφ",
        "αειο",
        {
            "female": "Αναστασία Άννα Βασιλική Δήμητρα Ειρήνη Ελένη Κατερίνα Μαρία Σοφία",
            "male": "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Μιχάλης Νίκος Παναγιώτης Χρήστος",
        },
        {"female": "ία ίνα ούλα", "male": "ίνος άκης έας", "surname": "ίδη άκη όγλου"},
    ),
    Script(
        "Latin",
        "bcdfghjklmnprstvz",
        "aeiou",
        {
            "female": "Aisha Alice Ana Anna Barbara Carmen Catherine Charlotte Chloé Claire Elena Elizabeth Emily Emma "
            "Fatima Giulia Hannah Ingrid Isabel Jane Jennifer Julia Laura Linda Lucía Margaret Maria María Marie Mary "
            "Monika Nathalie Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan",
            "male": "Ahmed Andreas Andrew Antonio Carlos Charles Daniel David François George Giovanni Hans Jacques "
            "James Javier John José Joseph Juan Klaus Louis Luca Luis Matthew Michael Michel Miguel Mohammed Nicolas "
            "Omar Paul Peter Pierre Rahul Richard Robert Stefan Thomas William Wolfgang",
        },
        {
            "female": "a ina ella ette",
            "male": "o us ert ard",
            "surname": "ton man sen ley",
        },
    ),
)

# Honorifics in English, French, German, Spanish, Russian and Greek, keyed by the gender they imply.
TITLES = {
    "female": "Mrs Ms Miss Mme Mlle Madame Frau Sra Srta Señora госпожа г-жа κυρία",
    "male": "Mr Monsieur Herr Herrn Sr Señor господин г-н κύριος",
    "ungendered": "Dr Prof Mx",
}

# Self-introduction phrases that precede a name, in the same languages.
INTRODUCTIONS = (
    "my name is",
    "je m'appelle",
    "ich heiße",
    "mein name ist",
    "me llamo",
    "меня зовут",
    "με λένε",
)

# Particles that may precede a surname.
PARTICLES = (
    "da",
    "de",
    "de la",
    "del",
    "di",
    "du",
    "van",
    "van den",
    "van der",
    "von",
    "von der",
)

# Russian patronymic suffixes, and gendered suffixes of Slavic, Greek and Icelandic surnames.
PATRONYMIC_ENDINGS = {"female": "овна евна ична", "male": "ович евич"}
GENDERED_SURNAME_ENDINGS = (
    "ова ева ина ская ов ев ин ский ová ska ski ου ος ης ας dóttir"
)

# Street types, which follow the name in English and precede it in French.
STREET_SUFFIXES = (
    "Ave",
    "Avenue",
    "Blvd",
    "Boulevard",
    "Drive",
    "Lane",
    "Rd",
    "Road",
    "St",
    "Street",
    "Terrace",
)
STREET_PREFIXES = ("allée", "avenue", "boulevard", "chemin", "impasse", "quai", "rue")

# Street types for addresses with a trailing house number: suffixes in German, prefixes in Spanish.
STREET_ENDINGS = ("allee", "gasse", "strasse", "straße", "weg")
STREET_OPENINGS = ("Avenida", "Calle", "Camino", "Carretera", "Paseo")

# Access key prefixes of widely used services.
KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "gho_",
    "ghp_",
    "github_pat_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
