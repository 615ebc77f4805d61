"""Generate synthetic training examples for the PII tagger from unannotated corpora.

Synthetic names and numbers are inserted into real passages, along with non-PII hard negatives. A
name first appears with a context cue and is then repeated without one, just like a hard negative.
Only a skip edge can distinguish these later mentions, so the model learns to rely on those edges.
"""

import re
import string
from random import Random

from riskloom.llm.spans import Span

HARMLESS = "harmless"

# Templates for each mention label. Braces delimit the mention. Placeholders: # is a digit,
# % a hexadecimal digit, * a lowercase word, ^ a capitalized word and ! an uppercase word.
_NAME_CUES = (
    "Mr.|Mrs.|Ms.|Dr.|Prof.|Herr|Frau|Monsieur|Madame|Señor|Señora|Dear|Name:|Regards,|"
    "my name is|signed by|ich heiße|je m'appelle|me llamo"
)
_MENTION_TEMPLATES = {
    "name": "|".join(f"{cue} {{^}}|{cue} {{^ ^}}" for cue in _NAME_CUES.split("|")),
    "email_like": "{*@*.com}|{*.*@*.org}|{*.##@*#.*.net}|{^_^@*-*.de}|{*é@*.fr}",
    "card_like": (
        "{################}|{###############}|{#### #### #### ####}|{####-####-####-####}|"
        "{#### ###### #####}|card {################}"
    ),
    "phone_like": (
        "+{# (###) ###-####}|+{## ## ########}|({###) ###-####}|{###-###-####}|{###.###.####}|"
        "{## ## ## ## ##}|call {###-####}|phone {##########}|Tel. {#### ######}|fax {#########}"
    ),
    "id_number": "{###-##-####}|SSN {#########}|passport {#########}|passport no. {C########}",
    HARMLESS: (
        "{^}|{^ ^}|{^ ^ ^}|in {^}|the {^ ^}|by {^}|is {^}|*. {^}|*: {^}|*, {^}|{!}|{! !}|"
        "^. {^}|^. {^ ^}|*. ^. {^}|^ {^}|^, {^}|^: {^}|^ * {^}|!. {!}|"
        "{#}|{##}|{###}|{####}|({####})|{#.#}|{#.##.#}|{##.##}|{#,###,###}|{##:##}|{####-####}|"
        "{####-##-##}|{##/##/####}|{##.##.####}|{#### ####}|{######}|{#########}|{##########}|"
        "order {############}|{#############}|ISBN {978-#-##-######-#}|{9##.###.#.##}|{*##}|"
        "{%%%%%%%%}|{%%%%%%%%%%%%%%%%%%%%%%%%}|{!##}|{##!}"
    ),
}
_SAMPLING_WEIGHTS = {"name": 5, HARMLESS: 9}
_MENTIONS_PER_EXAMPLE = 4


def _fill_template(template: str, rng: Random) -> str:
    def generate_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))

    generators = {
        "#": lambda: rng.choice(string.digits),
        "%": lambda: rng.choice(string.hexdigits[:16]),
        "*": generate_word,
        "^": lambda: generate_word().capitalize(),
        "!": lambda: generate_word().upper(),
    }
    return "".join(
        generators[symbol]() if symbol in generators else symbol for symbol in template
    )


def _generate_mentions(rng: Random) -> list[tuple[str, str, str, str]]:
    """Generate ``(label, prefix, text, suffix)`` for a first mention and any repetitions of it."""
    labels = list(_MENTION_TEMPLATES)
    [label] = rng.choices(labels, [_SAMPLING_WEIGHTS.get(label, 1) for label in labels])
    template = rng.choice(_MENTION_TEMPLATES[label].split("|"))
    prefix, text, suffix = re.split("[{}]", _fill_template(template, rng))
    is_alphabetic = text.replace(" ", "").isalpha()
    variants = [text, text.split()[-1] if is_alphabetic else text.replace("-", "")]
    repetition_count = rng.choice([0, 1, 1, 2, 3, 8] if is_alphabetic else [0, 1])
    repetitions = rng.choices(variants, k=repetition_count)
    return [
        (label, prefix, text, suffix),
        *((label, "", repetition, "") for repetition in repetitions),
    ]


def generate_synthetic_example(passage: str, rng: Random) -> tuple[str, list[Span]]:
    """Insert synthetic mentions between the words of ``passage``; return the text and their spans."""
    words = re.findall(r"\S+\s*", passage + " ")
    words += [_fill_template("* ", rng) for _ in range(60 - len(words))]
    insertions = []
    for _ in range(_MENTIONS_PER_EXAMPLE):
        mentions = _generate_mentions(rng)
        insertions += zip(
            sorted(rng.sample(range(len(words)), len(mentions))), mentions
        )

    text, spans, cursor = "", [], 0
    for position, (label, prefix, mention, suffix) in sorted(insertions):
        text += "".join(words[cursor:position]) + prefix
        spans.append((label, len(text), len(text) + len(mention)))
        text += mention + suffix + rng.choice([" ", " ", ", ", ". ", ".\n"])
        cursor = position
    return text + "".join(words[cursor:]), spans
