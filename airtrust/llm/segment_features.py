"""Feature extraction for the text segments scored by the PII recogniser.

Token-level features come from one token in one role: the first, last or any token of the segment, or a context token.
Segment-level features, such as checksum validity, describe the whole segment and are always combined with its
*outline* (the coarse shapes of its tokens).
"""

import re
from functools import cached_property, lru_cache
from typing import NamedTuple

from airtrust.llm.personal_patterns import extract_digits, is_card_number, is_ip

# Gazetteers of words whose class is more informative than the word itself: common given names, street types and months.
WORD_CLASSES = {
    "given": """
        ahmed alexander alice ali amanda amy andrea andrew angela anna anne anthony antonio barbara benjamin bob brian
        carlos carol catherine charles christopher claire daniel david deborah donald edward elena elizabeth emily emma
        eric fatima francesco frank gary george giulia hans helen henry ivan jack james jane jason jean jennifer jessica
        john jonathan jose joseph joshua juan julia karen kenneth kevin klaus laura linda lisa lucas luis margaret maria
        marie mark martin mary matthew melissa michael michelle mohammed nancy nicole olga oliver olivia patricia
        patrick paul pedro peter pierre priya rachel raj rebecca richard robert ronald ryan samuel sandra sarah sofia
        sophie stephanie stephen steven susan thomas timothy tom victoria william
        """.split(),
    "street": "ave avenue blvd boulevard court crescent drive lane place rd road square st street terrace way".split(),
    "month": "january february march april may june july august september october november december".split(),
}
ROLES = ("first", "last", "inside", "previous", "next", "cue")
# Number of tokens before a segment to search for its cue, which is the last word in that window.
CUE_WINDOW = 3
# Delimits the outline, template and value of a segment-level feature. Never occurs in a token.
SEPARATOR = "\t"

_TOKEN_PATTERN = re.compile(
    r"\+?\w++(?:(?:[-.@:/+']|::|[(\[](?:at|dot)[)\]])\w++)*+|[(\[](?:at|dot|[0-9]{2,4})[)\]]|\S|\n"
)
_WORD_TO_CLASS = {
    word: class_name for class_name, words in WORD_CLASSES.items() for word in words
}
_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")
_HEX_GROUPS_PATTERN = re.compile(r"[9cx](?::[9cx]?){3,}")
_SPELLED_OUT_SYMBOLS = ("at", "dot")
# Words skipped when searching for a cue, as in "name is" and "born on".
_CUE_STOPWORDS = ("is", "on")
_MIN_KEY_LENGTH = 16
# All other lowercase words differ only in their cue feature.
FEATURE_WORDS = frozenset([*_WORD_TO_CLASS, *_SPELLED_OUT_SYMBOLS, *_CUE_STOPWORDS])


class Token(NamedTuple):
    """A token's word shapes and its features by role.

    ``shape`` preserves the digit count, as in ``Xx-999``. ``outline`` does not, and uses ``c`` for alphanumeric codes.
    """

    shape: str
    outline: str
    roles: dict[str, list[str]]


def describe(token: str) -> Token:
    """Extract a token's shapes and features. The empty token represents padding beyond either end of the text."""
    shape = "".join(
        "9" if c.isdigit() else "X" if c.isupper() else "x" if c.isalpha() else c
        for c in token
    )
    shape = re.sub(r"([Xx])\1+", r"\1", shape)
    outline = (
        token
        if token in _SPELLED_OUT_SYMBOLS
        else _HEX_GROUPS_PATTERN.sub(
            "h", re.sub(r"[Xx9]+", _coarse_shape_of_run, shape)
        )
    )
    kind = (
        f"{_WORD_TO_CLASS.get(token.lower(), '')} {outline}"
        if token[:1].isalnum() or len(token) > 1
        else "mark"
    )
    prefix = (
        re.match(r"[A-Z]{4}|[a-z]+[-_]|", token)[0]
        if len(token) >= _MIN_KEY_LENGTH
        else ""
    )
    features = {
        "first": ["any", f"kind={kind}", f"prefix={prefix}"],
        "last": [f"kind={kind}"],
        "inside": [f"kind={kind}", "any"],
        "previous": [f"kind={kind}", f"outline={outline}"],
        "next": [f"kind={kind}", f"outline={outline}"],
        "cue": (
            []
            if token.lower() in _CUE_STOPWORDS
            else _LETTERS_PATTERN.findall(token.lower())[-1:]
        ),
    }
    return Token(
        shape,
        outline,
        {role: [f"{role}:{feature}" for feature in features[role]] for role in ROLES},
    )


def _coarse_shape_of_run(run: re.Match) -> str:
    if "9" not in run[0]:
        return run[0] if len(run[0]) <= 2 else "m"
    return "c" if run[0].strip("9") else "9"


class Passage:
    """A tokenised text in which line breaks count as tokens. Segments are half-open token ranges ``[start, end)``."""

    def __init__(self, text: str):
        self.text = text
        self.tokens = _TOKEN_PATTERN.findall(text)
        self._describe = lru_cache(2**10)(describe)

    @cached_property
    def places(self) -> list[tuple[int, int]]:
        return [match.span() for match in _TOKEN_PATTERN.finditer(self.text)]

    def span(self, start: int, end: int) -> tuple[int, int]:
        return self.places[start][0], self.places[end - 1][1]

    def _at(self, index: int) -> Token:
        return self._describe(
            self.tokens[index] if 0 <= index < len(self.tokens) else ""
        )

    def outline(self, start: int, end: int) -> str:
        return " ".join(self._at(index).outline for index in range(start, end))

    def features(
        self, start: int, end: int, include_segment_features: bool = True
    ) -> list[str]:
        segment_tokens = [self._at(index) for index in range(start, end)]
        cue = next(
            filter(
                None,
                (
                    self._at(start - offset).roles["cue"]
                    for offset in range(1, CUE_WINDOW + 1)
                ),
            ),
            [],
        )
        token_features = [
            *segment_tokens[0].roles["first"],
            *segment_tokens[-1].roles["last"],
            *[feature for token in segment_tokens for feature in token.roles["inside"]],
            *self._at(start - 1).roles["previous"],
            *self._at(end).roles["next"],
            *cue,
        ]
        if not include_segment_features:
            return token_features
        segment_text = " ".join(self.tokens[start:end])
        outline = self.outline(start, end)
        digits = extract_digits(segment_text)
        templates = {
            "form": "",
            "shape": " ".join(token.shape for token in segment_tokens),
            "kinds": " ".join(token.roles["inside"][0] for token in segment_tokens),
            "size": len(segment_text).bit_length(),
            "digits": min(len(digits), 24),
            "proof": (is_card_number(digits), is_ip(segment_text)),
        }
        return token_features + [
            SEPARATOR.join([outline, name, str(value)])
            for name, value in templates.items()
        ]
