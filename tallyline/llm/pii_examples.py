"""Generate labelled training sentences for the default PII model from templates. All values are synthetic."""

from __future__ import annotations

import re
import string
from random import Random

from tallyline.llm.filler import generate_word, generate_words
from tallyline.llm.pii_patterns import Span
from tallyline.llm.pii_segments import WORD_CLASSES

# Placeholders: # is a digit, ^ an uppercase letter, ~ a hex digit, * a letter or digit, and <word> a synthetic
# word. Any other name in angle brackets expands to a template below, or else to a word from that word class.
_ENTITY_TEMPLATES = {
    "name": ["<full_name>", "<full_name>", "<Word> <Word>"],
    "full_name": ["<given_name> <Word>"] * 4
    + ["<given_name> ^. <Word>", "<given_name> <Word>-<Word>"],
    "caseless_name": ["<caseless> <caseless>"],
    "han_name": ["<han><han>", "<han><han><han>"],
    "surname": ["<Word>", "<name>"],
    "address": [
        "<house>",
        "<house>",
        "<house>, <Word>",
        "<house>, <Word>, ^^ #####",
        "<house>, ##### <Word>",
    ],
    "house": [
        *(
            f"{'#' * digits} {words} <street>"
            for digits in (1, 2, 3, 4)
            for words in ("<Word>", "<Word> <Word>")
        ),
        "<Word> Straße ##",
        "## rue <Word>",
        "Calle <Word> ##",
    ],
    "date": [
        "19##-0#-1#",
        "1#/0#/19##",
        "2#.0#.19##",
        "1# <month> 19##",
        "# <month> 19##",
        "<month> 2#, 19##",
    ],
    "social": ["###-##-####"],
    "document": ["<social>", "^########", "########^", "#########"],
    "iban": [
        "^^## #### #### #### #### ##",
        "^^## ^^^^ #### #### #### ##",
        "^^## #### #### #### #### ####",
    ],
    "bank": ["<iban>", "^^" + "#" * 20, "#" * 10],
    "digest": ["~" * 32, "~" * 40, "~" * 64],
    "credential": [
        "<digest>",
        "<digest>",
        "#" + "*" * 23,
        "*" * 35 + "#",
        "<Word>####",
    ],
    "password": ["password", "password", "passwd", "passwort", "secret"],
    "fault": "wrong required incorrect invalid missing expired not too empty weak".split(),
    "dialled": [
        "###-###-####",
        "###.###.####",
        "0## #### ####",
        "0# ## ## ## ##",
        "0### #######",
    ],
    "code": ["#" * size for size in (1, 2, 3, 4, 5, 6, 8, 9, 10, 13, 16, 19)]
    + [
        "#.#",
        "#.##.#",
        "###.###.###.###",
        "##.###.##.#",
        "#### #### #### ####",
        "####-####-####-####",
        "###-####",
    ]
    + [
        "#,###",
        "^^-#####",
        "978-#-##-######-#",
        "+# (###) ###-##",
        "##:##",
        "<digest>",
        "<date>",
    ],
}

# In a sentence template, {kind:template} marks a labelled entity.
_POSITIVE_TEMPLATES = """
my name is {name:name}|Name: {name:name}|Dear {name:name},|signed by {name:name}|ich heiße {name:name}
je m'appelle {name:name}|me llamo {name:name}|<title> {name:surname}|<title>. {name:surname}|Dr. {name:surname} said
{name:full_name}|{name:full_name} said|contact {name:full_name}|{name:full_name} and {name:full_name}
{name:full_name}, {address:address}|lives at {address:address}|Address: {address:address}|{address:address}
born on {birth_date:date}|date of birth: {birth_date:date}|<birth>: {birth_date:date}|<birth> {birth_date:date}
{name:full_name}, born {birth_date:date}|geboren am {birth_date:date}
<identity>: {national_id:document}|<identity> {national_id:document}|passport number {national_id:document}
{national_id:social}|SSN is {national_id:social}
<account>: {bank_account:bank}|IBAN {bank_account:bank}|account number {bank_account:bank}|{bank_account:iban}
<secret> = "{secret:credential}"|<secret>: {secret:credential}|api_key={secret:credential}|Bearer {secret:credential}
"<secret>": "{secret:credential}"|<secret> = '{secret:credential}'|my password is {secret:credential}
<call>: {local_phone:dialled}|<call> {local_phone:dialled}|call me at {local_phone:dialled}|Tel. {local_phone:dialled}
"""

# Hard negatives: sentences that resemble the positive templates but contain no PII.
_NEGATIVE_TEMPLATES = """
<code>|<code>|<code>|<code> <Word>|<code>, <code>|<code>. <Word>|<Word> <code>|order <code>|version <code>
published on <date>|updated <date>|since <month> 19##|commit <digest>|checksum: <digest>|id = "<digest>"|#.# percent
<Word> <Word>|<Word> <Word> <Word>|<Word>, <Word>|<Word>. <Word>|<Word>: <Word> <Word>|the <Word> <Word> of <Word>
under the ^^^ <Word> <Word> <Word>, version #|<Word> #.#|^^ ^^-^^ #.#|<WORD> <WORD> <WORD> <WORD>|<WORD>! <WORD>!
<given_name>|<given_name>. <Word>|<given_name>, <word>|<given_name> <word>. <Word>|<street>|<Word>. <street>. <Word>
<street> <word> <code>|<street>. <code>|<street> <code>|the <secret> <word>|<call> <word>|<account> <word>
<birth> in <Word>
"""

# All-lowercase sentences, where only context distinguishes an entity from ordinary text.
# <caseless> is a synthetic word in a caseless script, and <han> is one Han character.
_UNCASED_POSITIVE_TEMPLATES = """
my name is {name:name}|name: {name:name}|dear {name:full_name},|signed by {name:full_name}|ich heiße {name:name}
je m'appelle {name:name}|me llamo {name:name}|contact {name:full_name}|mr. {name:word}|mrs. {name:word}|dr. {name:word}
<title>. {name:full_name}|lives at {address:house}|address: {address:house}|born on {birth_date:date}
<birth>: {birth_date:date}|<identity>: {national_id:document}|<account>: {bank_account:bank}
<password>: {secret:word}|<password>={secret:word}|<password> = "{secret:word}"|my password is {secret:word}
"<password>": "{secret:word}"|name: {name:caseless_name}|my name is {name:caseless_name}|name: {name:han_name}
اسمي {name:caseless_name}|שמי {name:caseless_name}|मेरा नाम {name:caseless_name}
姓名：{name:han_name}|我叫{name:han_name}。|my name is {name:han_name}
"""

_UNCASED_NEGATIVE_TEMPLATES = """
the <password> is <fault>|my password is <fault>|<word>: <word>|key: <word>|<word> = "<word>"|<word>=<word>
"<word>": "<word>"|the name of <word>|<word> is <word> <word>|<given_name> <word>|<given_name> <word> <word>
<word>. <given_name> <word>|dear <word> <word>,|signed by the <word>|contact <word> <word>|<word> <street> <word>
<title> <word> <word>|<secret> <word>|<caseless> <caseless> <caseless> <caseless>|<word>: <caseless> <caseless>
<han><han><han><han><han>。|<han><han>：<han><han><han>|<han><han>
"""

_PLACEHOLDER_PATTERN = re.compile(r"<(\w+)>|[#^~*]")
_ENTITY_PATTERN = re.compile(r"\{(\w+):(\w+)\}")
_ALPHABETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "~": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}
# Arabic, Hebrew, Devanagari with and without a vowel sign, and Hangul.
_CASELESS_LETTERS = [
    [chr(code_point) for code_point in range(0x627, 0x63B)],
    [chr(code_point) for code_point in range(0x5D0, 0x5EB)],
    [
        chr(code_point) + sign
        for code_point in range(0x915, 0x929)
        for sign in ("", "\u093e")
    ],
    [chr(code_point) for code_point in range(0xAC00, 0xD7A4, 28)],
]
_ALWAYS_CAPITALIZED = ("given_name", "title", "street", "month")
_CASE_CONVERTERS = {"word": str.lower, "Word": str.capitalize, "WORD": str.upper}


def generate_labelled_sentences(
    count: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate sentences padded with filler words, with their entity spans. Positive and negative examples alternate."""
    return _generate_sentences(
        count, Random(seed), _POSITIVE_TEMPLATES, _NEGATIVE_TEMPLATES
    )


def generate_uncased_sentences(
    count: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate examples like `generate_labelled_sentences`, but in lowercase or in caseless scripts."""
    sentences = _generate_sentences(
        count, Random(seed), _UNCASED_POSITIVE_TEMPLATES, _UNCASED_NEGATIVE_TEMPLATES
    )
    return [(text.lower(), spans) for text, spans in sentences]


def _generate_sentences(
    count: int, rng: Random, *template_sets: str
) -> list[tuple[str, list[Span]]]:
    pools = [re.split(r"[|\n]", template_set.strip()) for template_set in template_sets]
    return [_render_sentence(rng.choice(pools[i % 2]), rng) for i in range(count)]


def _render_sentence(template: str, rng: Random) -> tuple[str, list[Span]]:
    prefix_words = generate_words(rng, rng.randint(1, 4)).capitalize()
    text = rng.choice(
        [
            "",
            f"{prefix_words} ",
            f"{prefix_words} ",
            f"{prefix_words}, ",
            f"{prefix_words}. ",
        ]
    )
    spans = []
    parts = _ENTITY_PATTERN.split(template)
    for context, kind, template_name in zip(parts[::3], parts[1::3], parts[2::3]):
        text += _fill_placeholders(context, rng)
        value = _fill_placeholders(f"<{template_name}>", rng)
        spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value
    suffix_words = generate_words(rng, rng.randint(1, 3))
    suffix = rng.choice(
        [
            "",
            ".",
            f" {suffix_words}.",
            f" {suffix_words}.",
            f", {suffix_words}.",
            f". {suffix_words.capitalize()}.",
        ]
    )
    return text + _fill_placeholders(parts[-1], rng) + suffix, spans


def _fill_placeholders(template: str, rng: Random) -> str:
    def expand_placeholder(placeholder: re.Match) -> str:
        name = placeholder[1]
        if name is None:
            return rng.choice(_ALPHABETS[placeholder[0]])
        if name in _CASE_CONVERTERS:
            return _CASE_CONVERTERS[name](generate_word(rng))
        if name == "caseless":
            return "".join(
                rng.choices(rng.choice(_CASELESS_LETTERS), k=rng.randint(2, 5))
            )
        if name == "han":
            return chr(rng.randrange(0x4E00, 0xA000))
        if name in _ENTITY_TEMPLATES:
            return _fill_placeholders(rng.choice(_ENTITY_TEMPLATES[name]), rng)
        word = rng.choice(WORD_CLASSES[name])
        return (
            word.capitalize()
            if name in _ALWAYS_CAPITALIZED
            else rng.choice(list(_CASE_CONVERTERS.values()))(word)
        )

    return _PLACEHOLDER_PATTERN.sub(expand_placeholder, template)
