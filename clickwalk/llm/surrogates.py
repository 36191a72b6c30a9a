"""Synthetic labelled examples for training the PII tagger when no annotated texts are available.

Fake names, addresses and numbers are inserted into corpus lines along with their typical context phrases, as are
hard negatives such as products, dates and order numbers. Both are also repeated without context, so that only the
skip edges can disambiguate those mentions. None of these values belongs to a real person.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from random import Random


@dataclass(frozen=True)
class SurrogateTemplate:
    """Value formats and context ``phrases`` for one PII ``kind``. A ``kind`` of None marks a hard negative.

    Placeholders in ``forms``: # is a digit, % a hex digit, ? a letter or digit, ~ a number below 256, and W, w and U
    are capitalized, lowercase and uppercase words.
    """

    kind: str | None
    forms: Sequence[str]
    phrases: Sequence[str]
    weight: int = 1


def _each(choices: str) -> list[str]:
    return choices.split("|")


SURROGATE_TEMPLATES = (
    SurrogateTemplate(
        "name",
        _each("W W|W W|W W|W|W|W W W|W W-W"),
        _each(
            "Mr. {}|Mr {}|Mrs. {}|Mrs {}|Ms. {}|Ms {}|Miss {}|Dr. {}|Dr {}|Prof. {}|Professor {}|Herr {}|Frau {}|"
            "Monsieur {}|Madame {}|Mme {}|Señor {}|Señora {}|Sra. {}|my name is {}|My name is {}|Name: {}|Dear {},|"
            "Author: {}|Patient: {}|Regards, {}|Sincerely,\n{}|signed by {}|written by {}|please contact {}|"
            "ich heiße {}|mein Name ist {}|je m'appelle {}|me llamo {}"
        ),
        weight=7,
    ),
    SurrogateTemplate(
        None,
        _each("W W|W W|W W|W|W|W W W|W W-W"),
        _each(
            "{}|{}|the {}|in {}|at {}|from {}|by {}|is {}|it is {}|to {}|of {}|and {}|near {}|powered by {}|with {}|"
            "Title: {}|Product: {}|Note: {}|under the {} License|{} Street|{} Inc.|welcome to {}|however, {}|"
            "this is {}|das ist {}|in der {}|dans le {}|en la {}|Fig. {}|etc. {}|called {}|The {}|Subject: {}"
        ),
        weight=7,
    ),
    SurrogateTemplate(
        "email",
        _each(
            "w.w@w.com|w##@w.w.org|w [at] w [dot] com|w.w [at] w [dot] org|w(at)w(dot)net|w (at) w.com|w[at]w.org"
        ),
        _each("{}|{}|write to {}|Email: {}|<{}>"),
        weight=2,
    ),
    SurrogateTemplate(
        "ip",
        _each(
            "~.~.~.~|~[.]~[.]~[.]~|2001:db8:%%%%:%%%%:%%%:%%%%:%%%%:%%%%|fe80::%%%%:%%%%:%%%%:%%%%"
        ),
        _each("{}|{}|from {}|IP {}|host {}"),
    ),
    SurrogateTemplate(
        "card",
        _each(
            "################|################|#### #### #### ####|####-####-####-####|3### ###### #####"
        ),
        _each("{}|{}|{}|card {}|card number: {}|Visa {}|paid with {}"),
        weight=2,
    ),
    SurrogateTemplate(
        "phone",
        _each(
            "+1 (###) ###-####|+## ## #### ####|(###) ###-####|###-###-####|###.###.####|0# ## ## ## ##"
        ),
        _each("{}|{}|call {}|Phone: {}|Tel. {}"),
        weight=2,
    ),
    SurrogateTemplate(
        "phone",
        _each("###-####|0### #######|##########"),
        _each("call {}|Phone: {}|Tel. {}|Fax: {}|mobile {}"),
    ),
    SurrogateTemplate(
        "id_number",
        _each("###-##-####"),
        _each("{}|SSN {}|SSN: {}|social security number {}"),
    ),
    SurrogateTemplate(
        "id_number",
        _each("#########|X########"),
        _each("passport {}|passport no. {}|SSN: {}|tax id {}"),
    ),
    SurrogateTemplate(
        "secret",
        ["%" * 32, "%" * 40, "?" * 24, "?" * 36, "????#?????", "w##"],
        _each(
            'token = "{}"|token: {}|api_key={}|api_key = "{}"|password: {}|password is {}|secret = "{}"|Bearer {}'
        ),
        weight=2,
    ),
    SurrogateTemplate(
        None,
        _each(
            "#|##|###|####|19##|20##|19##-20##|20##-0#-1#|1#/0#/20##|1#.0#.20##|1#:3#|1#:3#:2#|#.#|#.#.#|#.##.#|"
            "$###.##|#,###,###|## ###|###-###|#####|#######|#.########|## ## ##|### ### ### ###|w#|3##.4##.5##.6##"
        ),
        _each(
            "{}|{}|{}|on {}|at {}|in {}|version {}|Version {}|pages {}|about {}|({})|[{}]|No. {}|total: {}"
        ),
        weight=5,
    ),
    SurrogateTemplate(
        None,
        _each(
            "#########|##########|X########|#############|978-#-###-#####-#|###-####"
        ),
        _each(
            "{}|order {}|order no. {}|invoice {}|ISBN {}|item: {}|timestamp {}|part {}"
        ),
        weight=2,
    ),
    SurrogateTemplate(
        None,
        [
            "%" * 7,
            "%" * 32,
            "%" * 40,
            "w.com",
            "w.w.org/w",
            "w_w",
            "w##",
            "w",
            "U",
            "U U",
            "w [w] w",
            "w(w)",
        ],
        _each('{}|commit {}|checksum: {}|see {}|id = "{}"|value={}|look at {}'),
        weight=2,
    ),
)

# Fallback filler text for corpora with too few lines.
PLAIN_LINES = (
    "The report was published last week and is now available to all members of the team.",
    "Later that day we went to the station, but the train had already left.",
    "It is not clear whether this will change, although many people said that it should.",
    "Please read the following notes before you begin. They explain what each part does.",
    "After the meeting, everyone agreed on a plan. Then the work could start at last.",
    "The name of the file is shown at the top, and a password or a token is needed to open it.",
)
_MAX_REPEATS = 24


def _generate_fake_value(rng: Random, pattern: str) -> str:
    def fill_placeholder(match: re.Match) -> str:
        alphabets = {
            "#": string.digits,
            "%": "0123456789abcdef",
            "?": string.ascii_letters + string.digits,
        }
        if match[0] in alphabets:
            return rng.choice(alphabets[match[0]])
        if match[0] == "~":
            return str(rng.randrange(256))
        syllables = (
            rng.choice("bcdfghjklmnprstvz") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 4))
        )
        word = "".join(syllables)
        return {"W": word.capitalize(), "w": word, "U": word.upper()}[match[0]]

    return re.sub("[#%?~WwU]", fill_placeholder, pattern)


def _generate_filler_text(rng: Random, lines: Sequence[str]) -> str:
    words = rng.choice(lines if lines and rng.random() < 0.7 else PLAIN_LINES).split()
    n_words = rng.choice((1, 2, 3, 5, 8, 20))
    start = rng.randint(0, max(len(words) - n_words, 0))
    repeated_words = (
        [words[start].capitalize()] * rng.randint(2, 12) if rng.random() < 0.02 else []
    )
    return " ".join(
        [
            *words[start : start + 1],
            *repeated_words,
            *words[start + 1 : start + n_words],
        ]
    )


def generate_surrogate_example(
    rng: Random, lines: Sequence[str]
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return a text that mixes fragments of ``lines`` with fake values, and its (kind, start, end) PII spans."""
    mentions = []
    for template in rng.choices(
        SURROGATE_TEMPLATES,
        [t.weight for t in SURROGATE_TEMPLATES],
        k=rng.randint(1, 4),
    ):
        pattern = rng.choice(template.forms)
        value = _generate_fake_value(rng, pattern)
        mentions.append((template.kind, rng.choice(template.phrases), value))
        is_name_like = pattern.startswith("W")
        n_repeats = (
            min(int(rng.paretovariate(1.1)) - 1, _MAX_REPEATS)
            if is_name_like
            else rng.random() < 0.3
        )
        variants = (
            [value, value.split()[-1], value.split()[0], value.split()[-1].upper()]
            if is_name_like
            else [value]
        )
        sampled_variants = rng.choices(
            variants, (3, 4, 2, 1)[: len(variants)], k=n_repeats
        )
        mentions += [(template.kind, "{}", variant) for variant in sampled_variants]
    rng.shuffle(mentions)

    leading_lines = "".join(
        f"{line}\n" for line in rng.choices(lines or PLAIN_LINES, k=2)
    )
    text = rng.choice(("", f"{_generate_filler_text(rng, lines)} ", leading_lines))
    spans = []
    for kind, phrase, value in mentions:
        prefix, suffix = phrase.split("{}")
        text += prefix
        if kind:
            spans.append((kind, len(text), len(text) + len(value)))
        noise = f"{rng.choice(string.punctuation) * rng.randint(1, 3)} "
        (separator,) = rng.choices(
            (" ", ", ", ". ", "\n", ".\n", noise), (9, 2, 2, 1, 1, 2)
        )
        filler = _generate_filler_text(rng, lines)
        # A capitalized word adjacent to a name would be read as part of it, even by a human.
        filler = filler[0].lower() + filler[1:] if separator == " " else filler
        ending = ", " if filler.split()[-1].istitle() and filler[-1].isalpha() else " "
        text += (
            value
            + suffix
            + separator
            + filler
            + rng.choices((ending, ". ", "\n"), (8, 1, 1))[0]
        )
    return text, spans
