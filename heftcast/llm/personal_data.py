"""Reference data for PII detection: Java regexes for identifiers and names by script and gender."""

from __future__ import annotations

from dataclasses import dataclass

# In Thai, Lao, Chinese, Japanese and Korean, text can adjoin a number or address without a space.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u3041-\uD7AF"
_WORD_CHARACTER = rf"[\p{{L}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]]"

WORD_START = rf"(?<!{_WORD_CHARACTER})"
WORD_END = rf"(?!{_WORD_CHARACTER})"

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET = r"[0-9A-Fa-f]{1,4}"
_EMAIL_LOCAL_PART = (
    rf"(?:{_WORD_CHARACTER}[{_WORD_CHARACTER}._%+-]{{0,63}}+"
    rf"|(?<!\p{{L}})[{_UNSPACED_SCRIPT_RANGES}][{_UNSPACED_SCRIPT_RANGES}._-]{{0,63}}+)"
)
_DOMAIN_LABEL = (
    rf"(?:[-{_WORD_CHARACTER}]{{1,63}}+|[{_UNSPACED_SCRIPT_RANGES}]{{1,63}}+)"
)
_TOP_LEVEL_DOMAIN = rf"(?:[\p{{L}}&&[^{_UNSPACED_SCRIPT_RANGES}]]{{2,24}}|[{_UNSPACED_SCRIPT_RANGES}]{{2,24}})"

# Identifiers detectable by format alone. If multiple patterns match, the first takes precedence.
IDENTIFIER_PATTERNS = {
    "email": rf"{_EMAIL_LOCAL_PART}@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL}){{0,6}}\.{_TOP_LEVEL_DOMAIN}",
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?",
    "card": r"\d{4}(?:[ -]?\d{4}){3}|3\d{3}[ -]?\d{6}[ -]?\d{5}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "ipv4": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ipv6": rf"{_HEXTET}(?::{_HEXTET}){{7}}"
    rf"|[0-9A-Fa-f]{{4}}(?::{_HEXTET}){{0,5}}::{_HEXTET}(?::{_HEXTET}){{0,5}}",
    "phone": r"(?:\+?1[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|\+\d(?:[ .-]?\(?\d\)?){7,13}(?<=\d)",
}

# Known access key prefixes, and config keys whose values are secrets.
SECRET_PREFIX_PATTERN = r"(?:AKIA|gh[pousr]_|sk[-_]|xox[abps]-)"
SECRET_ASSIGNMENT_PATTERN = (
    r"(?i:token|secret|password|passwd|api[_-]?key)[\"']? ?[=:] ?[\"']?"
)

TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra".split()
)

# Particles that occur within a name, and phrases that introduce a name.
NAME_PARTICLES = "al bin da de del della der di dos du la le van von".split()
NAME_INTRODUCTIONS = (
    "my name is",
    "first name:",
    "full name:",
    "last name:",
    "surname:",
    "ich heiße",
    "mein name ist",
    "je m'appelle",
    "me llamo",
    "mi nombre es",
    "меня зовут",
    "με λένε",
)

# Common letters in scripts that have no letter case.
CASELESS_LETTERS = {
    "Arabic": "ابتجحدرسشعفقكلمنهوي",
    "Devanagari": "कगचजतदनपबमयरलवसह",
    "Han": "明华文山水林天安平永春海金云",
    "Hangul": "가나다라마바사아자하민서준지",
    "Hebrew": "אבגדהוזחטילמנסערשת",
    "Hiragana": "あかきさしたちなにはまみやらり",
    "Katakana": "アカキサシタチナニハマミヤラリ",
    "Thai": "กขคงจชดตทนบปพมยรลวสห",
}


@dataclass(frozen=True)
class Script:
    """A writing system with its letters, common given names and gendered name suffixes."""

    name: str
    consonants: str
    vowels: str
    female_names: str
    male_names: str
    gendered_endings: str


SCRIPTS = (
    Script(
        "Cyrillic",
        consonants="бвгдзклмнпрстф",
        vowels="аеиоу",
        female_names="Анна Елена Екатерина Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
        male_names="Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
        gendered_endings="ова ева ина ская овна евна а я ов ев ин ский ович евич ей ий",
    ),
    Script(
        "Greek",
        consonants="βγδζθκλμνπρτφχ",
        vowels="αεηιο",
        female_names="Αγγελική Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία",
        male_names="Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος",
        gendered_endings="όπουλος οπούλου ίδης ίδου άκης άκη ος ης ας ου η α",
    ),
    Script(
        "Latin",
        consonants="bcdfghjklmnprstvz",
        vowels="aeiou",
        female_names="""
            Aisha Alice Amanda Ana Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth
            Emily Emma Fatima Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa
            Lucía Margaret Maria María Marie Mary Monika Olivia Patricia Priya Sabine Sarah Sofia
            Sophie Susan""",
        male_names="""
            Ahmed Alejandro Andrew Antonio Bob Carlos Charles Christopher Daniel David François
            George Hans Jacques James Javier John José Joseph Juan Jürgen Klaus Luis Manuel
            Matthew Michael Miguel Mohammed Nicolas Omar Paul Pedro Peter Pierre Raj Richard
            Robert Stefan Thomas William""",
        gendered_endings="ova ová ska dóttir elle ette ine a ski son o us",
    ),
)
