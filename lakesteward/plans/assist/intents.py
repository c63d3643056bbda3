"""Parse a question into a query intent by matching it against the glossary.

Every word and number must be consumed. Questions with unparsed tokens are rejected,
because ignoring a word would change their meaning.
"""

import re
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

from lakesteward.plans.assist import glossary
from lakesteward.plans.assist.glossary import Dimension, Measure, Subject


@dataclass(frozen=True)
class Criterion:
    """A requested measure with its sort direction and bounds, such as ``(">", 3)``."""

    measure: Measure
    ascending: bool
    bounds: tuple[tuple[str, float], ...]

    def __str__(self) -> str:
        name = self.measure.name
        conditions = " and ".join(
            f"{name} {op} {number:.15g}" for op, number in self.bounds
        )
        return conditions or f"{'low' if self.ascending else 'high'} {name}"


@dataclass(frozen=True)
class Intent:
    """A parsed request for a total, a breakdown by dimension, or one member by ``member_key``."""

    subject: Subject
    dimension: Dimension | None
    criteria: tuple[Criterion, ...]
    limit: int | None
    member_key: str | None

    @property
    def measures(self) -> list[Measure]:
        """Return the distinct measures in the criteria, preserving order."""
        return list(dict.fromkeys(criterion.measure for criterion in self.criteria))


class Refusal(Exception):
    """Raised when a question can't be answered, with the reason as its message."""


def detect_subject(question: str) -> Subject | None:
    """Return a subject with a matching measure, if any, preferring one with a matching dimension."""

    def score_subject(subject: Subject) -> tuple[bool, bool, int]:
        text = _UnparsedText(_normalize_text(question))
        measure_count = sum(
            bool(text.take(measure.pattern)) for measure in subject.measures
        )
        return (
            measure_count > 0,
            any(text.take(dim.pattern) for dim in subject.dimensions),
            measure_count,
        )

    best_subject = max(glossary.SUBJECTS, key=score_subject)
    return best_subject if score_subject(best_subject)[0] else None


def parse_question(question: str, members: Sequence[str] = ()) -> Intent | Refusal:
    """Parse the whole question or return a ``Refusal``. ``members`` lists the member names in it."""
    try:
        return _parse_intent(question, members)
    except Refusal as refusal:
        return refusal


class _UnparsedText:
    """The part of a question that the parser has not yet consumed."""

    def __init__(self, text: str):
        self.rest = text

    def find(self, pattern: str) -> list[re.Match]:
        """Return the matches that don't start or end inside a Latin-script word."""
        boundary = "(?:(?<![a-z])|(?![a-z]))"
        return list(re.finditer(f"{boundary}(?:{pattern}){boundary}", self.rest))

    def take(self, pattern: str) -> list[re.Match]:
        """Return the matches from ``find`` and consume them by replacing them with spaces."""
        matches = self.find(pattern)
        for match in matches:
            self.rest = (
                self.rest[: match.start()]
                + " " * len(match[0])
                + self.rest[match.end() :]
            )
        return matches


def _normalize_text(text: str) -> str:
    digits_by_word = {
        word: str(value) for value, word in enumerate(glossary.NUMBER_WORDS, start=1)
    }
    lowercased = unicodedata.normalize("NFKC", text).lower()
    normalized = re.sub(
        "[a-z]+", lambda match: digits_by_word.get(match[0], match[0]), lowercased
    )
    return re.sub(r"(between [\d,.%]+) and ", r"\1 to ", normalized)


def _parse_intent(question: str, members: Sequence[str]) -> Intent:
    subject = detect_subject(question)
    if subject is None:
        raise Refusal("No known measure fits this question.")
    text = _UnparsedText(_normalize_text(question))
    dimension_pattern = "|".join(dim.pattern for dim in subject.dimensions)
    if members:
        member_pattern = "|".join(
            re.escape(_normalize_text(member))
            for member in sorted(members, key=len)[::-1]
        )
        category_pattern = "|".join(
            dim.pattern for dim in subject.dimensions if not dim.is_numbered
        )
        text.take(
            f"(?:{member_pattern})(?: or (?:{member_pattern}))*(?: (?:{category_pattern}))?"
        )
    is_selection = bool(text.find(glossary.SELECTION_PATTERN))
    limit_matches = text.take(glossary.ROW_LIMIT_PATTERN.format(kind=dimension_pattern))
    text.take(f"'s (?:{subject.dimensions[0].pattern})")

    clauses = [
        _UnparsedText(clause)
        for clause in re.split(glossary.CLAUSE_SEPARATOR_PATTERN, text.rest)
    ]
    clause_measures = [
        (clause, measure)
        for clause in clauses
        for measure in _extract_measure(clause, subject)
    ]
    has_direction = any(
        clause.find(glossary.DIRECTION_PATTERN) for clause, _ in clause_measures
    )
    criteria = tuple(
        _parse_criterion(
            *pair, is_selection, len(clause_measures) > 1, bool(limit_matches)
        )
        for pair in clause_measures
    )

    unparsed = _UnparsedText(" ".join(clause.rest for clause in clauses))
    if unparsed.find(f"{glossary.COUNT_PATTERN} +(?:{dimension_pattern})"):
        raise Refusal("Only buyers and machines can be counted.")
    dimension, member_key = _extract_dimension(unparsed, subject)
    unparsed.take(glossary.STOP_WORD_PATTERN)
    if unknown_tokens := re.findall(r"[\w<>=%-]+", unparsed.rest):
        raise Refusal(
            f"These words can't be answered from the summaries: {', '.join(unknown_tokens)}."
        )

    grain = dimension.name if dimension else None
    if not criteria or any(
        criterion.measure.only_per not in (None, grain) for criterion in criteria
    ):
        raise Refusal("The summaries don't have this measure at that level.")
    if len(limit_matches) > 1 or (
        limit_matches
        and not has_direction
        and not re.search(glossary.RANKING_PATTERN, limit_matches[0][0])
    ):
        raise Refusal("Say which rows to return: the top ones or the bottom ones.")
    if not dimension and (
        limit_matches
        or has_direction
        or is_selection
        or any(criterion.bounds for criterion in criteria)
    ):
        raise Refusal("Say what to rank or select, such as customers or machines.")
    if limit_matches and re.search(glossary.BOTTOM_PATTERN, limit_matches[0][0]):
        criteria = tuple(
            Criterion(criterion.measure, True, criterion.bounds)
            for criterion in criteria
        )
    limit = int(limit_matches[0][limit_matches[0].lastindex]) if limit_matches else None
    return Intent(subject, dimension, criteria, limit, member_key)


def _extract_measure(clause: _UnparsedText, subject: Subject) -> list[Measure]:
    """Return the clause's measure, if any. A word matched as a measure can't also be the dimension."""
    measures = [measure for measure in subject.measures if clause.find(measure.pattern)]
    if len(measures) > 1:
        raise Refusal(
            f"The summaries can't narrow {measures[0].name} down by {measures[1].name}."
        )
    return measures


def _parse_criterion(
    clause: _UnparsedText,
    measure: Measure,
    is_selection: bool,
    has_multiple_criteria: bool,
    has_limit: bool,
) -> Criterion:
    has_direction = bool(clause.find(glossary.DIRECTION_PATTERN))
    has_having_term = bool(clause.find(glossary.HAVING))
    low_value_pattern = (
        glossary.BEST
        if measure.name in glossary.LOWER_IS_BETTER_MEASURES
        else glossary.WORST
    )
    bounds = [
        (op, float(number.replace(",", "")))
        for operators, pattern in glossary.BOUND_PATTERNS.items()
        for match in clause.take(pattern)
        for op, number in zip(operators.split(), filter(None, match.groups()))
    ]
    ascending = bool(clause.find(f"{glossary.ASCENDING_PATTERN}|{low_value_pattern}"))
    clause.take(measure.pattern)
    superlatives = clause.take(glossary.SUPERLATIVE_PATTERN)
    vague_qualifiers = clause.take(glossary.VAGUE_QUALIFIER_PATTERN)
    if not (bounds or superlatives or (has_limit and not has_multiple_criteria)):
        if vague_qualifiers and (measure.name, ascending) in glossary.THRESHOLDS:
            bounds = [glossary.THRESHOLDS[measure.name, ascending]]
        elif vague_qualifiers and has_multiple_criteria:
            raise Refusal(f"Give a number for {measure.name}.")
        elif is_selection and not has_direction and not has_limit:
            if not has_having_term:
                raise Refusal(f"Say whether {measure.name} should be high or low.")
            bounds = [(">", 0)]
    upper_bounds_only = (
        bool(bounds) and not superlatives and all(op[0] == "<" for op, _ in bounds)
    )
    return Criterion(measure, ascending or upper_bounds_only, tuple(bounds))


def _extract_dimension(
    text: _UnparsedText, subject: Subject
) -> tuple[Dimension | None, str | None]:
    """Consume and return the first matching dimension, with a member key if a number follows it."""
    for dimension in subject.dimensions:
        key_matches = text.find(rf"(?:{dimension.pattern}) ?#?(\d+)")
        if dimension.is_numbered and len(key_matches) == 1:
            text.take(re.escape(key_matches[0][0]))
            return dimension, key_matches[0][key_matches[0].lastindex]
        if text.take(dimension.pattern):
            return dimension, None
    return None, None
