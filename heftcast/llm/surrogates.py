"""Pseudonymize personal data (PII) with synthetic values of the same kind, keeping text natural.

A *mention* is a span of text and an *entity* is its normalized value: "555-010-1234" and "+1 (555)
010-1234" are the same entity. Each entity gets one corpus-wide surrogate derived from a secret key,
and each mention keeps its original formatting. A surrogate that collides with another surrogate or
with a real value in the corpus is regenerated, so the mapping is consistent and one-to-one.

The implementation uses only built-in Spark expressions.
"""

from __future__ import annotations

import hmac
import string
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    conv,
    element_at,
    initcap,
    isnotnull,
    left,
    lit,
    lower,
    lpad,
    nullif,
    overlay,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sha2,
    size,
    sort_array,
    split,
    str_to_map,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from heftcast.llm.frames import ScratchStorage, join_on_doc_id, select_clean_texts
from heftcast.llm.personal_data import (
    CASELESS_LETTERS,
    NAME_INTRODUCTIONS,
    NAME_PARTICLES,
    SECRET_PREFIX_PATTERN,
    SCRIPTS,
    SECRET_ASSIGNMENT_PATTERN,
    IDENTIFIER_PATTERNS,
    TITLES,
    WORD_END,
    WORD_START,
)

_NAME_GROUPS = [
    names.split()
    for script in SCRIPTS
    for names in (script.female_names, script.male_names)
]
_GIVEN_NAMES = [name for names in _NAME_GROUPS for name in names]
_NAME_WORD = r"\p{Lu}(?:\p{Ll}{0,3}['’]?\p{Lu})?\p{Ll}{1,30}"
_INITIALS_AND_PARTICLES = (
    rf"(?:\p{{Lu}}\. ?){{0,3}}+(?:(?:{'|'.join(NAME_PARTICLES)}) ){{0,2}}"
)
_NEXT_NAME_WORD = rf"(?:-| {_INITIALS_AND_PARTICLES}){_NAME_WORD}"
_TITLES = rf"(?:(?:{'|'.join(TITLES)})\.? ){{1,3}}+{_INITIALS_AND_PARTICLES}"
_BEFORE_FULL_NAME = rf"(?=(?:{'|'.join(_GIVEN_NAMES)}){_NEXT_NAME_WORD})"
_AFTER_INTRODUCTION = rf"(?<=[\p{{Ll}}:] )(?<=(?iu:{'|'.join(NAME_INTRODUCTIONS)}) )"
_PERSON_PATTERN = (
    rf"(?=\p{{Lu}}){WORD_START}(?:{_TITLES}|{_BEFORE_FULL_NAME}|{_AFTER_INTRODUCTION})"
    rf"({_NAME_WORD}(?:{_NEXT_NAME_WORD}){{0,2}}){WORD_END}"
)
_SECRET_PATTERN = (
    rf"{SECRET_PREFIX_PATTERN}[\w-]{{16,}}"
    rf"|(?<=[=:\"']|[=:] )(?<={SECRET_ASSIGNMENT_PATTERN})[\w+/-]{{8,}}"
)
_IDENTIFIER_PATTERN = "|".join([*IDENTIFIER_PATTERNS.values(), _SECRET_PATTERN])
# Cheap prefilter: every identifier matches this pattern, while most prose does not.
_IDENTIFIER_PREFILTER = r"[0-9@=:_-]|AKIA"
_FORMATTED_KINDS = ("phone", "card", "ssn", "iban")
_NATIONAL_DIGITS = 10
_MAX_FORMAT_PRESERVING_ATTEMPTS = 8


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Return `doc_id`, the pseudonymized `text`, `n_mentions` and the sorted `kinds` detected.

    Detects email and IP addresses; phone, card, account and social security numbers; secrets; and
    person names that follow a title or introduction, or consist of a common given name and a
    surname. Each word of a detected name is replaced throughout the document, including in
    uppercase. Initials and particles such as "von" are kept. Texts with no matches are unchanged.

    Common given names preserve gender and script; other names preserve script and gendered suffix.
    Numbers preserve their format and get valid check digits. If a format runs out of available
    values, extra digits are appended.

    Args:
        key: Secret used to derive the surrogates. It appears in query plans, so protect the logs.
    """
    if not key:
        raise ValueError("the key must not be empty")
    texts = select_clean_texts(docs)
    with ScratchStorage(docs.sparkSession) as scratch:
        detections = scratch.keep(_detect_mentions(texts)).filter(size("mentions") > 0)
        mentions = scratch.keep(_resolve_entities(detections))
        surrogates = _assign_surrogates(
            mentions.select("kind", "entity").distinct(), key, scratch
        )
        formatted = mentions.join(surrogates, ["kind", "entity"]).withColumn(
            "shown", _restore_mention_format()
        )
        replacements = formatted.groupBy("doc_id").agg(
            sort_array(collect_list(struct("number", "shown")))["shown"].alias("shown"),
            sort_array(collect_set("kind")).alias("kinds"),
        )
        annotated = join_on_doc_id(
            texts, replacements.join(detections.drop("mentions"), "doc_id"), "left"
        )

    rewritten_text = _interleave(
        split("text", _mention_pattern(col("names"))), col("shown")
    )
    return annotated.select(
        "doc_id",
        when(isnotnull("shown"), rewritten_text).otherwise(col("text")).alias("text"),
        zeroifnull(array_size("shown")).cast("long").alias("n_mentions"),
        coalesce("kinds", array().cast("array<string>")).alias("kinds"),
    )


def _detect_mentions(texts: DataFrame) -> DataFrame:
    """Extract each document's pipe-delimited `names` and its `mentions` in order of appearance."""
    person_names = regexp_extract_all("text", lit(_PERSON_PATTERN), 1)
    name_words = array_distinct(
        regexp_extract_all(array_join(person_names, " "), lit(_NAME_WORD), 0)
    )
    with_names = texts.withColumn("names", array_join(name_words, "|"))
    mentions = regexp_extract_all("text", _mention_pattern(col("names")), 0)
    may_contain_pii = (col("names") != "") | col("text").rlike(_IDENTIFIER_PREFILTER)
    return with_names.select(
        "doc_id", "names", when(may_contain_pii, mentions).alias("mentions")
    )


def _mention_pattern(names: Column) -> Column:
    """Build a regex matching any identifier, or any word in `names` as written or in uppercase."""
    name_pattern = nullif(names, lit(""))
    alternatives = concat_ws(
        "|", lit(_IDENTIFIER_PATTERN), name_pattern, upper(name_pattern)
    )
    return concat(lit(f"{WORD_START}(?:"), alternatives, lit(f"){WORD_END}"))


def _resolve_entities(detections: DataFrame) -> DataFrame:
    """Explode to one row per mention, with its index (`number`), `kind` and normalized `entity`."""
    mention, kind = col("mention"), col("kind")
    identifier_kinds = [
        when(mention.rlike(f"^(?:{pattern})$"), name)
        for name, pattern in IDENTIFIER_PATTERNS.items()
    ]
    normalized_name = initcap(upper(mention))
    name_kind = when(normalized_name.isin(_GIVEN_NAMES), "given_name").otherwise(
        "surname"
    )
    person_kind = when(array_contains("capitals", upper(mention)), name_kind)
    alphanumeric = regexp_replace(mention, "[^0-9A-Z]", "")
    entity = (
        when(kind == "phone", right(alphanumeric, lit(_NATIONAL_DIGITS)))
        .when(kind.isin(*_FORMATTED_KINDS), alphanumeric)
        .when(kind.isin("email", "ipv6"), lower(mention))
        .when(kind.isin("given_name", "surname"), normalized_name)
        .otherwise(mention)
    )
    mentions = detections.withColumn("capitals", split(upper("names"), r"\|")).select(
        "doc_id", "capitals", posexplode("mentions").alias("number", "mention")
    )
    mentions = mentions.withColumn(
        "kind", coalesce(*identifier_kinds, person_kind, lit("secret"))
    )
    return mentions.withColumn("entity", entity).drop("capitals")


def _assign_surrogates(
    entities: DataFrame, key: str, scratch: ScratchStorage
) -> DataFrame:
    """Assign each entity a unique `surrogate`. On collision, the smallest (kind, entity) wins."""
    is_given_name = col("kind") == "given_name"
    assigned = [
        entities.filter(is_given_name).withColumn("surrogate", _next_given_name(key))
    ]
    pending = scratch.keep(entities.filter(~is_given_name))
    reserved = pending.select(col("entity").alias("surrogate"))
    for attempt in count():
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, assigned)
        candidates = scratch.keep(_propose_surrogates(pending, key, attempt))
        candidates = candidates.filter(~col("surrogate").isin(_GIVEN_NAMES))
        available = candidates.join(reserved, "surrogate", "left_anti")
        accepted = available.groupBy("surrogate").agg(
            F.min(struct("kind", "entity")).alias("winner")
        )
        assigned.append(scratch.keep(accepted.select("winner.*", "surrogate")))
        reserved = reserved.union(assigned[-1].select("surrogate"))
        pending = scratch.keep(
            pending.join(assigned[-1], ["kind", "entity"], "left_anti")
        )


def _next_given_name(key: str) -> Column:
    """Map each name to the next in a keyed cycle of its gender and script, avoiding collisions."""
    map_entries = []
    for names in _NAME_GROUPS:
        cycle = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        map_entries += [f"{cycle[i - 1]}:{name}" for i, name in enumerate(cycle)]
    return str_to_map(lit(",".join(map_entries)))[col("entity")]


def _propose_surrogates(entities: DataFrame, key: str, attempt: int) -> DataFrame:
    """Generate a candidate `surrogate` for each entity, using a different seed on each attempt."""
    kind = col("kind")
    entity = col("entity")
    scrambled = col("scrambled")
    inner_hash = sha2(concat_ws("\n", lit(key), lit(str(attempt)), kind, entity), 256)
    seeded = entities.withColumn("seed", sha2(concat(lit(key), inner_hash), 256))

    def preserve_prefix(length: Column | int) -> Column:
        return overlay(scrambled, left(entity, lit(length)), 1)

    tld = substring_index(entity, ".", -1)
    secret_prefix = regexp_extract(entity, f"^{SECRET_PREFIX_PATTERN}", 0)
    candidate = (
        when(kind == "surname", _generate_surname(entity))
        .when(
            kind == "ipv4",
            array_join(transform(split(entity, r"\."), _generate_octet), "."),
        )
        .when(kind == "card", _with_luhn_digit(preserve_prefix(1)))
        .when(kind == "iban", _with_iban_digits(preserve_prefix(2)))
        .when(kind == "email", regexp_replace(scrambled, lit(r"[^.]+$"), tld))
        .otherwise(preserve_prefix(F.length(secret_prefix)))
    )
    extra_digits = [
        _pick_random_char(string.digits, -i)
        for i in range(_MAX_FORMAT_PRESERVING_ATTEMPTS, attempt + 1)
    ]
    candidate = concat(candidate, *extra_digits).alias("surrogate")
    return seeded.withColumn("scrambled", _scramble_characters(entity)).select(
        "kind", "entity", candidate
    )


def _seeded_random_int(place: Column | int, upper_bound: Column | int) -> Column:
    """Return an integer in `[0, upper_bound)` determined by the row's `seed` and index `place`."""
    return pmod(xxhash64("seed", lit(place)), lit(upper_bound)).cast("int")


def _pick_random_char(alphabet: str, place: Column | int) -> Column:
    return substring(lit(alphabet), _seeded_random_int(place, len(alphabet)) + 1, 1)


def _scramble_characters(value: Column) -> Column:
    """Randomize digits and letters, preserving script, case and all other characters."""
    is_hex = value.rlike("^[0-9A-Fa-f:-]+$")

    def replace_char(char: Column, place: Column) -> Column:
        lowercase = lower(char)
        script_letters = [
            when(
                lit(script.vowels).contains(lowercase),
                _pick_random_char(script.vowels, place),
            ).when(
                lowercase.rlike(rf"\p{{Is{script.name}}}"),
                _pick_random_char(script.consonants, place),
            )
            for script in SCRIPTS
        ]
        letter = coalesce(
            when(is_hex, _pick_random_char("abcdef", place)),
            *script_letters,
            *(
                when(
                    char.rlike(rf"\p{{Is{script}}}"), _pick_random_char(letters, place)
                )
                for script, letters in CASELESS_LETTERS.items()
            ),
            _pick_random_char(string.ascii_lowercase, place),
        )
        return (
            when(char.rlike(r"\p{N}"), _pick_random_char(string.digits, place))
            .when(char.rlike(r"\p{Lu}"), upper(letter))
            .when(char.rlike(r"\p{L}"), letter)
            .otherwise(char)
        )

    return array_join(transform(split(value, ""), replace_char), "")


def _generate_surname(surname: Column) -> Column:
    """Generate three syllables and a consonant in the same script, keeping any gendered suffix."""
    script_surnames = []
    for script in SCRIPTS:
        letters = [
            _pick_random_char(script.vowels if i % 2 else script.consonants, i)
            for i in range(7)
        ]
        suffix = regexp_extract(
            surname, f"(?:{'|'.join(script.gendered_endings.split())})$", 0
        )
        generated = concat(upper(letters[0]), *letters[1:], suffix)
        script_surnames.append(
            when(surname.rlike(rf"^\p{{Is{script.name}}}"), generated)
        )
    return coalesce(*script_surnames, col("scrambled"))


def _generate_octet(octet: Column, place: Column) -> Column:
    """Generate an IPv4 octet from 1 to 254 with the same number of digits as `octet`."""
    min_value = element_at(lit([1, 10, 100]), F.length(octet))
    num_values = element_at(lit([9, 90, 155]), F.length(octet))
    return (min_value + _seeded_random_int(place, num_values)).cast("string")


def _with_luhn_digit(card_number: Column) -> Column:
    payload = left(card_number, F.length(card_number) - 1)
    weighted_digits = transform(
        split(reverse(payload), ""),
        lambda digit, i: when(i % 2 == 0, translate(digit, "0123456789", "0246813579"))
        .otherwise(digit)
        .cast("int"),
    )
    checksum = aggregate(weighted_digits, lit(0), lambda acc, digit: acc + digit)
    return concat(payload, pmod(-checksum, lit(10)).cast("string"))


def _with_iban_digits(iban: Column) -> Column:
    def accumulate_mod97(acc: Column, char: Column) -> Column:
        return concat(acc.cast("string"), conv(char, 36, 10)).cast("int") % 97

    rotated = concat(substring(iban, 5, 34), substring(iban, 1, 2), lit("00"))
    check_digits = 98 - aggregate(split(rotated, ""), lit(0), accumulate_mod97)
    return overlay(iban, lpad(check_digits.cast("string"), 2, "0"), 3)


def _restore_mention_format() -> Column:
    """Format the surrogate with the original mention's separators, country code and case."""
    mention = col("mention")
    surrogate = col("surrogate")
    alphanumeric = regexp_replace(mention, "[^0-9A-Z]", "")
    chars = split(
        concat(
            left(alphanumeric, F.length(alphanumeric) - F.length("entity")), surrogate
        ),
        "",
    )
    separators = split(mention, "[0-9A-Z]")
    return (
        when(col("kind").isin(*_FORMATTED_KINDS), _interleave(separators, chars))
        .when(mention == upper(mention), upper(surrogate))
        .otherwise(surrogate)
    )


def _interleave(separators: Column, values: Column) -> Column:
    return array_join(
        zip_with(separators, values, lambda sep, value: concat_ws("", sep, value)), ""
    )
