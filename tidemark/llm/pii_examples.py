"""A small synthetic training set for the PII tagger, for teams without their own labelled data.

All values come from a seeded random generator. The tagger uses only word shapes and cue words as
features, so what matters is the variety of formats, contexts and hard negatives.
"""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.word_shapes import CUE_WORDS

LABELLED_SCHEMA = (
    "text STRING, spans ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"
)

# «…» delimits the span. Placeholders: # is a digit, ^ an uppercase letter, ~ lowercase letters, % hex digits,
# § an alphanumeric string, and {group} a cue word from that group.
_PII_TEMPLATES = {
    "name": (
        "{Title}. «^~ ^~»",
        "{Title} «^~ ^~»",
        "{Title}. «^~»",
        "{Title} «^~»",
        "{Title}. «^~ ^. ^~»",
        "{naming} is «^~ ^~»",
        "{Naming}: «^~ ^~»",
        "{Naming} «^~ ^~»,",
        "{Naming}, «^~ ^~»",
    ),
    "address": (
        "«### ^~ {Road}»",
        "«## ^~ {Road}»",
        "«#### ^~ ^~ {Road}»",
        "at «# ^~ {Road}»",
    ),
    "mailbox": (
        "«~ at ~ dot {domain}»",
        "«~.~ at ~ dot {domain}»",
        "«~ [at] ~ [dot] {domain}»",
        "«~(at)~.{domain}»",
        "«~ @ ~.{domain}»",
        "«~@~.{domain}»",
        "«~.##@~#.~.{domain}»",
    ),
    "telephone": (
        "«(###) ###-####»",
        "«###-###-####»",
        "«###.###.####»",
        "«+# (###) ###-####»",
        "«+## ## #### ####»",
        "{Phone}: «#### ######»",
        "{phone} «### ### ####»",
        "{Phone}. «## ## ## ## ##»",
        "{phone} «###-####»",
    ),
    "account": (
        "«################»",
        "{account} «################»",
        "«#### #### #### ####»",
        "«####-####-####-####»",
        "«#### ###### #####»",
        "{Account}: «^^## #### #### #### #### ##»",
        "{account} «^^####################»",
    ),
    "identity": (
        "«###-##-####»",
        "{Identity}: «###-##-####»",
        "{identity} «#########»",
        "{identity} «^########»",
    ),
    "secret": (
        '{secret} = "«%%%%%»"',
        "{secret}=«%%%%»",
        "{Secret}: «§§»",
        "{secret} is «§»",
        "{Secret} «§§§§»",
        "~_{secret}: '«§§§»'",
        "«^^^^#^^^#^^^^^#^^^^^»",
    ),
}
_NON_PII_TEMPLATES = (
    "^~ ^~",
    "^~ ^~ ^~",
    "^~, ^~ ~ ^~",
    "^~: ^~",
    "^. ^~",
    "^^^",
    "^^ ^^-^^ #.#",
    "^^^ ^~ ^~ ^~, {catalogue} #",
    "#",
    "##",
    "###",
    "####",
    "#####",
    "#,###,###",
    "#.##",
    "$###.##",
    "## ~",
    "(####)",
    "(#)",
    "[##]",
    "####-####",
    "####-##-##",
    "##/##/####",
    "##.##.####",
    "##:##:##",
    "#.#.##",
    "###.###.##.###",
    "##-##",
    "### ###",
    "# + ## = ##",
    "{catalogue} ###-#-##-######-#",
    "{catalogue} %%%%%",
    "{catalogue} #########",
    "{catalogue}: %%%%",
    "~#",
    "^#",
    '~ = "~"',
    '"^~ ~"',
    "~'~",
    "~-~",
    "~_~",
    "(~ ~)",
    "https://~.{domain}/~/###",
    "~.{domain}",
    "@~",
    "~ & ~",
    "~^~",
    "at ~",
    "at ~ ~",
    "At ~",
    "~ at",
    "at ^~",
    "at ####",
    "~ dot ~",
    "{domain}",
    "{road}",
    "{naming} ~",
    "{Naming} ~",
    "{naming}. ^~ ~",
    "{secret} ~",
    "{secret} is ~",
    "{phone} ~",
    "{account} ~",
    "{identity} ~",
    "{title} ~",
    "{title}. ^~ ~",
    "{Naming}. ^~",
    "… — ·",
    "日本語 ~",
    "at at at",
    "at at at at at at at at",
    "dot dot dot",
)
_DISTRACTOR_CUES = (
    *["at"] * 6,
    "dot",
    "domain",
    "road",
    "secret",
    "phone",
    "account",
    "catalogue",
)


def create_labelled_examples(spark: SparkSession) -> DataFrame:
    """Return `generate_example_rows` as a DataFrame, to train on alone or combined with your own examples."""
    return spark.createDataFrame(generate_example_rows(), LABELLED_SCHEMA)


def generate_example_rows(
    count: int = 1200, seed: int = 0
) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Generate short texts labelled with (kind, start, end) spans."""
    rng = random.Random(seed)
    templates = [
        (kind, template)
        for kind, kind_templates in _PII_TEMPLATES.items()
        for template in kind_templates
    ]
    rows = []
    for i in range(count):
        kind, template = templates[i % len(templates)]
        parts = [
            _fill_template(template, rng),
            _fill_template(_NON_PII_TEMPLATES[i % len(_NON_PII_TEMPLATES)], rng),
        ]
        rng.shuffle(parts)
        noisy = rng.random() < 0.15
        before, between, after = (
            _generate_filler_words(rng, rng.randint(min_words, 7), noisy)
            for min_words in (0, 2, 0)
        )
        annotated = " ".join(
            [
                *before,
                parts[0],
                *between,
                parts[1] + rng.choice(["", "", ".", ","]),
                *after,
            ]
        )
        rows.append(
            (
                re.sub("[«»]", "", annotated),
                [(kind, annotated.index("«"), annotated.index("»") - 1)],
            )
        )
    return rows


def _fill_template(template: str, rng: random.Random) -> str:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    def fill_placeholder(match: re.Match) -> str:
        if group := match[1]:
            word = rng.choice(CUE_WORDS[group.lower()].split())
            return word.title() if group.istitle() else word
        return {
            "#": random_string(string.digits, 1, 1),
            "^": random_string(string.ascii_uppercase, 1, 1),
            "~": random_string(string.ascii_lowercase, 4, 8),
            "%": random_string("0123456789abcdef", 8, 8),
            "§": random_string(string.ascii_letters, 4, 7)
            + random_string(string.digits, 1, 3),
        }[match[0]]

    return re.sub(r"[#^~%§]|\{(\w+)\}", fill_placeholder, template)


def _generate_filler_words(rng: random.Random, count: int, noisy: bool) -> list[str]:
    """Generate random filler words, including some cue words as distractors.

    If `noisy` is set, use random uppercasing and symbols instead of normal punctuation.
    """
    words: list[str] = []
    for _ in range(count):
        word = "".join(
            rng.choices(string.ascii_lowercase, k=rng.choice([1, 4, 5, 6, 7]))
        )
        if rng.random() < 0.15:
            word = rng.choice(CUE_WORDS[rng.choice(_DISTRACTOR_CUES)].split())
        if noisy:
            words.append(
                rng.choice([word, word.upper()])
                + rng.choice("!?#$%&*") * rng.randint(0, 3)
            )
        else:
            starts_sentence = words[-1].endswith(".") if words else rng.random() < 0.2
            words.append(
                (word.title() if starts_sentence else word)
                + rng.choice(["", "", "", ",", "."])
            )
    return words
