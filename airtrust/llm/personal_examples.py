"""Synthetic training sentences for the built-in personal data (PII) recogniser. All values are randomly generated.

They cover common English contexts and formats. For better recall on a specific corpus, fit on annotated text from it.
"""

import random
import re
import string
from collections.abc import Iterator

from airtrust.llm.personal_patterns import Span, extract_digits, is_card_number, is_ip
from airtrust.llm.segment_features import WORD_CLASSES

# Template syntax: # is a digit, ^ a hex digit, ~ a letter or digit, ! an uppercase letter or digit, & a number up to
# 255, * a word, ? a capitalised word, and <class> a capitalised word from that class. | separates alternatives, and {}
# marks the position of the value in its context.
_GENERIC_CONTEXTS = "{}|{}|{},|{}.|({})"
_TEMPLATES_BY_KIND = {
    "email": (
        "*@*.com|*.##@*#.example.org|*_*@*.net|* [at] * [dot] com|*(at)*.org|*[at]*[dot]net|* at * dot com",
        f"{_GENERIC_CONTEXTS}|email: {{}}|write to {{}}|contact {{}} for|<{{}}>",
    ),
    "ip": (
        "&.&.&.&|^^^^:^^^:^^^^:^:^^:^^^^:^^^:^^^^|^^^^:^^^::^^^^|fe80::^^^^:^^^^:^^^^:^^^^",
        f"{_GENERIC_CONTEXTS}|from {{}}|host {{}} is|address {{}}",
    ),
    "card": (
        "################|#### #### #### ####|####-####-####-####|#### ###### #####",
        f"{_GENERIC_CONTEXTS}|card {{}}|paid with {{}}",
    ),
    "phone": (
        "+1 (###) 555-####|+## ## #### ####|+###########|(###) 555-####|###-555-####|###.555.####|0## #### ####"
        "|0# ## ## ## ##",
        f"{_GENERIC_CONTEXTS}|call {{}}|phone: {{}}|tel. {{}}|fax {{}}|reach me on {{}}",
    ),
    "ssn": (
        "###-##-####",
        f"{_GENERIC_CONTEXTS}|SSN: {{}}|social security number {{}}",
    ),
    "iban": (
        "DE####################|GB## !!!! #### #### #### ##|FR## #### #### #### #### #### ###|NL##!!!!##########",
        f"{_GENERIC_CONTEXTS}|IBAN {{}}|account {{}}",
    ),
    "secret": (
        f"{'^' * 20}|{'^' * 32}|{'^' * 40}|{'^' * 64}|{'~' * 11}#|{'~' * 23}#",
        'token = "{}"|api_key: {}|password = {}|secret {}|Bearer {}|key = {}|access_key_id = {}',
    ),
    "name": (
        "?|? ?|? ?|? ?-?",
        "Mr. {}|Mrs. {},|Ms {}|Dr. {} said|Prof. {}.|my name is {}|Dear {},|Name: {}",
    ),
    "address": (
        "# ? <street>|## ? <street>|### ? <street>|#### ? <street>|## ? ? <street>|#### ? ? <street>",
        f"{_GENERIC_CONTEXTS}|lives at {{}}|send it to {{}},",
    ),
    "birth_date": (
        "##/##/19##|19##-##-##|##.##.19##|# <month> 19##",
        "born {}|born on {}|DOB: {}|date of birth: {}",
    ),
}
# API keys identifiable by their prefix in any context.
_PREFIXED_SECRET_TEMPLATES = (
    f"AKIA{'!' * 16}|sk-{'~' * 32}|ghp_{'~' * 36}",
    f'{_GENERIC_CONTEXTS}|key = {{}}|token: "{{}}"',
)
# Passwords can be plain words, so they are only labelled in assignments.
_PASSWORD_TEMPLATES = (
    "*??|*?|??#|*##|*_*",
    'password = {}|password: {}|passwd={}|pwd = {}|password = "{}"|passphrase: {}',
)
# Full names without an honorific, followed by negative examples of capitalised words that are not names.
_FULL_NAME_TEMPLATES = (
    "<given> ?|<given> ?|<given> ?|<given> ?-?|<given> <given> ?",
    f"{_GENERIC_CONTEXTS}|with {{}}|by {{}}|met {{}}",
)
_TITLE_TEMPLATES = (
    "?|? ?|? ? ?|The ?|? of ?|# ? ?|## ? ?|### ? ?|## ? ? ?|? ## ? ?|? <street>|# <month> 19##|<month> ##|*?|*_*|*-*",
    f"{_GENERIC_CONTEXTS}|the {{}}|in {{}}|top {{}}|with {{}}|by {{}}|*. {{}}|*.\n{{}}|* = {{}}|*: {{}}",
)
# Hard negatives: values that resemble personal data but are not.
_NON_PII_TEMPLATES = (
    "#|##|###|####|19##|20##|######|##########|################|#### #### #### ####|#.#|#.#.#|##.##|#,###,###|##:##"
    "|##:##:##|20##-##-##|##/##/19##|# ? 19##|19##-20##|##-##|# # ##|### ###|$###|##%|###.###.3##.###|978-#-###-#####-#"
    "|?|? ?|? #.#|BY-NC #.#|## ?|# ? ?|## * *|#th|v#|@*|* at *|* dot *|*(at)|"
    + "^" * 7
    + "|"
    + "^" * 40,
    f"{_GENERIC_CONTEXTS}|{_GENERIC_CONTEXTS}|Version {{}}.|version {{}}|order {{}}|on {{}}|in {{}}|page {{}}|commit {{}}"
    '|at {}|is {}|from {}|"{}"|id = {}|Total: {}',
)
_CUE_ONLY_TEMPLATES = (
    "*|* *|the *",
    "name is {}|Dear {}|Dr {}|Mr. {}|Name: {}|password {}|password is {}|secret {}|key {}|token {}|born {}|call {}",
)
_FILLER_WORDS = (
    "the of and to a in is that for it with as was on by at from this be are".split()
)
_PLACEHOLDER_PATTERN = re.compile(r"<(\w+)>|[#^~!&*?]")
_ALPHABETS = {
    "#": string.digits,
    "^": "0123456789abcdef",
    "~": string.ascii_letters + string.digits,
    "!": string.ascii_uppercase + string.digits,
}


def generate_examples(
    per_kind: int = 70, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield positive examples with one entity each, and a similar number of negative examples with none."""
    rng = random.Random(seed)

    def random_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 10)))

    def fill_placeholder(match: re.Match) -> str:
        if match[1]:
            return rng.choice(WORD_CLASSES[match[1]]).title()
        if match[0] in _ALPHABETS:
            return rng.choice(_ALPHABETS[match[0]])
        return {
            "&": str(rng.randrange(256)),
            "*": random_word(),
            "?": random_word().title(),
        }[match[0]]

    def random_filler() -> str:
        words = [
            rng.choice(
                [
                    random_word(),
                    random_word(),
                    random_word().title(),
                    random_word() + ".",
                    *rng.sample(_FILLER_WORDS, 2),
                ]
            )
            for _ in "ab"
        ]
        return " ".join(words[: rng.randint(0, 2)])

    specs = [
        (kind, *templates, per_kind) for kind, templates in _TEMPLATES_BY_KIND.items()
    ]
    specs += [
        ("secret", *_PREFIXED_SECRET_TEMPLATES, per_kind),
        ("secret", *_PASSWORD_TEMPLATES, per_kind),
    ]
    specs += [
        ("name", *_FULL_NAME_TEMPLATES, 2 * per_kind),
        (None, *_TITLE_TEMPLATES, 5 * per_kind),
    ]
    specs += [
        (None, *_NON_PII_TEMPLATES, per_kind * len(_TEMPLATES_BY_KIND)),
        (None, *_CUE_ONLY_TEMPLATES, 2 * per_kind),
    ]
    for kind, formats, contexts, count in specs:
        for _ in range(count):
            template = rng.choice(formats.split("|"))
            while True:
                value = _PLACEHOLDER_PATTERN.sub(fill_placeholder, template)
                if is_card_number(extract_digits(value)) == (kind == "card") and (
                    kind or not is_ip(value)
                ):
                    break
            prefix, suffix = _PLACEHOLDER_PATTERN.sub(
                fill_placeholder, rng.choice(contexts.split("|"))
            ).split("{}")
            prefix = f"{random_filler()} {prefix}".lstrip()
            suffix = f"{suffix} {random_filler().lower() if kind == 'name' else random_filler()}".rstrip()
            yield prefix + value + suffix, (
                [(kind, len(prefix), len(prefix) + len(value))] if kind else []
            )
