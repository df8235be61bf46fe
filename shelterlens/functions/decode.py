"""Column expressions that decode the free-text notice fields.

Each function takes raw text columns and returns a built-in Spark expression,
so decoding stays inside whole-stage code generation. An unmatched pattern
gives null, while an empty match stays the empty string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Korean vocabulary of the notice API.
IN_CARE = "보호중"              # state of a notice still in care
CLOSED_PREFIX = "종료("         # prefix of a closed state, e.g. 종료(입양)
UNDER_60_DAYS_TAG = "(60일미만)"  # age suffix: younger than 60 days
UNDER_60_DAYS_TEXT = "60일미만"
DOG, CAT, OTHER_SPECIES = "개", "고양이", "기타축종"
SPECIES = [DOG, CAT, OTHER_SPECIES]

# Patterns of the decoding rules.
KIND_SPECIES_RE = r"(?s)\[(.*?)\]"  # species: text between the first '[' and the next ']'
KIND_BREED_RE = r"(?s)\] (.*)"   # breed: everything after the first '] '
BEFORE_LAST_PAREN_RE = r"(?s)(.*)\("  # text before the last '('
FIRST_PAREN_RE = r"(?s)\((.*?)\)"  # text between the first '(' and the next ')'

# The same rules with the delimiters inside the group: a match is then never
# empty, so one regexp_extract tells "no match" ('') from an empty capture, and
# the delimiters are cut off afterwards (characters kept before, after).
_DELIMITED = {
    KIND_SPECIES_RE: (r"(?s)(\[.*?\])", 1, 1),
    KIND_BREED_RE: (r"(?s)(\] .*)", 2, 0),
    BEFORE_LAST_PAREN_RE: (r"(?s)(.*\()", 0, 1),
    FIRST_PAREN_RE: (r"(?s)(\(.*?\))", 1, 1),
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rx(c: Column | str, pattern: str) -> Column:
    """First group of ``pattern`` in ``c``; null when it does not match.

    The decoding patterns run as a single ``regexp_extract`` each (see
    ``_DELIMITED``); any other pattern is matched with ``rlike`` first.
    """
    c = _col(c)
    if pattern in _DELIMITED:
        wrapped, head, tail = _DELIMITED[pattern]
        m = F.regexp_extract(c, wrapped, 1)
        return F.when(m != "", F.substring(m, head + 1, F.length(m) - head - tail))
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, 1))


def kind_species(kind: Column | str) -> Column:
    """``[개] 믹스견`` -> ``개``."""
    return rx(kind, KIND_SPECIES_RE)


def kind_breed(kind: Column | str) -> Column:
    """``[개] 믹스견`` -> ``믹스견``."""
    return rx(kind, KIND_BREED_RE)


def age_prefix(age: Column | str) -> Column:
    """Raw age text before its last '(' (null without one)."""
    return rx(age, BEFORE_LAST_PAREN_RE)


def widen_birth(p: Column) -> Column:
    """Birth-year text from the age prefix: ``200``/``20`` in front of 1/2 characters, first four kept."""
    widened = (F.when(F.length(p) == 1, F.concat(F.lit("200"), p))
               .when(F.length(p) == 2, F.concat(F.lit("20"), p))
               .otherwise(p))
    return F.substring(widened, 1, 4)


def birth_year(age: Column | str) -> Column:
    """Birth-year text: the text before the last '(' widened to four characters.

    One character gets ``200`` in front, two get ``20``; then the first four
    characters are kept. ``2023(60일미만)(년생)`` -> ``2023``, ``9(년생)`` -> ``2009``.
    """
    return widen_birth(age_prefix(age))


def age_from_birth(age: Column | str, notice_start: Column | str, birth: Column | str) -> Column:
    """Counting age from an already decoded birth-year text (see ``counting_age``)."""
    age = _col(age)
    return (F.when(age.contains(UNDER_60_DAYS_TAG), F.lit(0).cast("bigint"))
            .otherwise(F.year(_col(notice_start)).cast("bigint") - _col(birth).try_cast("bigint") + 1))


def counting_age(age: Column | str, notice_start: Column | str) -> Column:
    """Korean counting age at the notice start; 0 for animals under 60 days.

    Null when the birth year is not an integer. Implausible ages are kept.
    """
    return age_from_birth(age, notice_start, birth_year(age))


def under_60_days(age: Column | str) -> Column:
    """1 when the raw age mentions 60일미만, else 0 (also for null)."""
    return F.when(_col(age).contains(UNDER_60_DAYS_TEXT), F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def state_label(state: Column | str) -> Column:
    """``보호중`` stays; otherwise the text before the last '(' (``종료(입양)`` -> ``종료``)."""
    state = _col(state)
    return F.when(state == IN_CARE, state).otherwise(rx(state, BEFORE_LAST_PAREN_RE))


def end_state(state: Column | str) -> Column:
    """Outcome of a closed notice: the text in the first parentheses (``입양``)."""
    return rx(state, FIRST_PAREN_RE)


def province_name(org: Column | str) -> Column:
    """Province label: ``orgNm`` before its first space, or the whole value."""
    return F.substring_index(_col(org), " ", 1)


def province_key(org: Column | str) -> Column:
    """Province join key: ``orgNm`` up to and including its first space, trimmed.

    A one-word ``orgNm`` gives ``''``, which matches no province code.
    """
    org = _col(org)
    return F.trim(F.substring(org, F.lit(1), F.instr(org, " ")))


def is_closed_state(state: Column | str) -> Column:
    return _col(state).startswith(CLOSED_PREFIX)
