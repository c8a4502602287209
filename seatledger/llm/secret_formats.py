"""Model credential formats as probabilistic automata over character classes.

A candidate is represented by its *shape*: its first four characters, which may identify the issuer,
and only the class of each later character. No secret is ever written to scratch storage or
collected to the driver.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import inf, log
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    arrays_zip,
    inline,
    split,
    translate,
)

from seatledger.llm.automata import Automaton

NON_SECRET_KIND = "other"

# Character classes, keyed by their first member. Each punctuation mark is its own class.
_CHAR_CLASSES = {
    members[0]: members
    for members in (
        digits,
        ascii_lowercase[:6],
        ascii_lowercase[6:],
        ascii_uppercase[:6],
        ascii_uppercase[6:],
    )
}
_CHAR_TO_CLASS = {
    ord(member): name for name, members in _CHAR_CLASSES.items() for member in members
}
_LITERAL_CHARACTERS = 4
_UNSEEN_LOG_PROB = log(1 / 16)


def shape_of(value: str) -> str:
    return value[:_LITERAL_CHARACTERS] + value[_LITERAL_CHARACTERS:].translate(
        _CHAR_TO_CLASS
    )


def count_class_transitions(shapes: DataFrame) -> dict[tuple[str, str], int]:
    """Count character class transitions in all ``shape`` values, using "" for start and end."""
    chars = "".join(map(chr, _CHAR_TO_CLASS))
    class_names = "".join(_CHAR_TO_CLASS.values())
    classes = shapes.select(
        split(translate("shape", chars, class_names), "").alias("classes")
    )
    pairs = arrays_zip(array_prepend("classes", ""), array_append("classes", ""))
    transitions = (
        classes.select(inline(pairs).alias("last", "next"))
        .groupBy("last", "next")
        .count()
    )
    return {
        (prev_class, next_class): count
        for prev_class, next_class, count in transitions.collect()
    }


def _find_frequent_prefixes(shapes: Sequence[str]) -> tuple[str, ...]:
    """Return the prefixes that are too frequent to be random, longest first."""
    counts = Counter(
        shape[:length] for shape in shapes for length in (3, _LITERAL_CHARACTERS)
    )
    frequent = (
        prefix for prefix, count in counts.items() if count >= max(3, len(shapes) / 10)
    )
    return tuple(sorted(frequent, key=lambda prefix: (-len(prefix), prefix)))


def _tokenize_shape(shape: str, prefixes: Sequence[str]) -> tuple[str, list[str]]:
    """Return a shape's known prefix, if any, and its symbols: the prefix, then character classes."""
    prefix = next((prefix for prefix in prefixes if shape.startswith(prefix)), "")
    classes = list(shape[len(prefix) :].translate(_CHAR_TO_CLASS))
    return prefix, [prefix, *classes] if prefix else classes


@dataclass(frozen=True)
class Format:
    """A credential format, with length and likelihood thresholds learned from its examples."""

    prefixes: tuple[str, ...]
    automaton: Automaton
    min_length: int
    min_fit: float

    @classmethod
    def learn(cls, shapes: Sequence[str]) -> "Format":
        prefixes = _find_frequent_prefixes(shapes)
        examples = [_tokenize_shape(shape, prefixes)[1] for shape in shapes]
        automaton = Automaton.learn(examples)
        worst_fit = min(
            automaton.log_likelihood(example) / len(example) for example in examples
        )
        return cls(prefixes, automaton, min(map(len, shapes)), 1.1 * worst_fit)

    def log_likelihood(self, shape: str) -> float:
        """Return a log-likelihood comparable to a class-only model's, or -inf for an atypical shape."""
        if len(shape) < self.min_length:
            return -inf
        prefix, symbols = _tokenize_shape(shape, self.prefixes)
        log_prob = self.automaton.log_likelihood(symbols)
        # A prefix predicts exact characters, whereas a class allows any of its members.
        prefix_bonus = sum(
            log(len(_CHAR_CLASSES.get(name, name)))
            for name in prefix.translate(_CHAR_TO_CLASS)
        )
        return (
            log_prob + prefix_bonus if log_prob >= self.min_fit * len(symbols) else -inf
        )


@dataclass(frozen=True)
class SecretFormats:
    """Credential formats by kind, plus a background automaton for all other candidates."""

    formats: Mapping[str, Format]
    ordinary: Automaton

    @classmethod
    def learn(
        cls,
        shapes_by_kind: Mapping[str, Sequence[str]],
        transitions: Mapping[tuple[str, str], int],
    ) -> "SecretFormats":
        """Learn from distinct credential shapes by kind and the other candidates' transition counts.

        Each credential counts once, however often it is repeated. The other candidates are
        unlabelled and include a few credentials. They are weighted by frequency, and their
        automaton is deliberately too simple to learn the format of that minority.
        """
        formats = {
            kind: Format.learn(examples) for kind, examples in shapes_by_kind.items()
        }
        return cls(formats, Automaton.markov_chain(transitions))

    def log_odds(self, shape: str) -> float:
        """Return the log-likelihood ratio of the best-fitting format to the background model."""
        best_score = max(
            (fmt.log_likelihood(shape) for fmt in self.formats.values()), default=-inf
        )
        if best_score == -inf:
            return best_score
        return best_score - self.ordinary.log_likelihood(
            shape.translate(_CHAR_TO_CLASS), _UNSEEN_LOG_PROB
        )
