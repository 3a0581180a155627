"""A small synthetic PII training set for users without labelled data.

Real annotations would themselves be PII, so every value is randomly generated from a template.
Values are embedded in filler text, with or without a context prefix. Similar-looking non-PII values
are embedded in the same way as hard negatives.
"""

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# Placeholders: d = digit, n = number up to 999, A = uppercase letter, w = word, W = name,
# h = four hex digits, k = key. Other characters and backslash-escaped characters are literals.
_PLACEHOLDER_GENERATORS = {
    "d": lambda rng: rng.choice(string.digits),
    "n": lambda rng: str(rng.randrange(1, 10 ** rng.randint(1, 3))),
    "A": lambda rng: rng.choice(string.ascii_uppercase),
    "w": lambda rng: _random_string(rng, string.ascii_lowercase, 3, 10),
    "W": lambda rng: _random_string(rng, string.ascii_lowercase, 3, 10).title(),
    "h": lambda rng: _random_string(rng, "0123456789abcdef", 4, 4),
    "k": lambda rng: _random_string(rng, string.ascii_letters + string.digits, 16, 44),
}

# Each entry is (kind, context prefixes, value templates), with alternatives separated by "|". An
# empty prefix means the value can appear on its own.
_PII_TEMPLATES = (
    (
        "email",
        "|email:|write to",
        r"w [at] w [\dot] com|w(at)w.org|w.w[at]w.com|w (at) w.\net",
    ),
    ("ip", "|host|IP", "h:h:h:h:h:h:h:h|2001:\\db8:h::h|fe80::h:h:h:h"),
    ("phone", "|call|phone:", "(ddd) ddd-dddd|ddd-ddd-dddd|ddd.ddd.dddd"),
    (
        "phone",
        "Tel.|phone|Telefon:|téléphone|teléfono|mobile:",
        "0ddd ddddddd|0d dd dd dd dd",
    ),
    (
        "name",
        "Mr|Mr.|Mrs.|Ms.|Dr.|Prof.|Herr|Frau|Madame|Monsieur|Señor|Señora",
        "W|W W|W W-W",
    ),
    (
        "name",
        "my name is|Name:|Dear|ich heiße|je m'appelle|me llamo|Regards,",
        "W W|W A. W|W",
    ),
    ("address", "|lives at|address:", r"n W Street|n W \Ave\nue|n W Roa\d|n W W La\ne"),
    ("address", "wohnt in|Adresse:|habite|dirección:", "W Straße n|n rue W|Calle W n"),
    (
        "birth_date",
        "born on|born|DOB:|geboren am|née le|nacido el",
        "dddd-dd-dd|dd/dd/dddd",
    ),
    ("id_number", "|SSN", "ddd-dd-dddd"),
    (
        "id_number",
        "passport|passport number|Ausweis|passeport|DNI",
        "Adddddddd|ddddddddA",
    ),
    ("account", "|IBAN|IBAN:", "AAdd dddd dddd dddd dddd dd|AAdddddddddddddddddddd"),
    (
        "secret",
        "password:|password =|token =|token:|api_key =|secret =|Bearer",
        "k|hhhhhhhhhh",
    ),
)
_NON_PII_TEMPLATES = (
    (
        None,
        "|order|invoice|page|ISBN|item|in",
        "n|dddd|dddddddd|ddddddddddddd|dddddddddddddddd",
    ),
    (
        None,
        "|on|since|published|am|le|el",
        "dddd-dd-dd|dd/dd/dddd|dd:dd|dd:dd:dd|n W dddd",
    ),
    (
        None,
        "|version|release|section",
        "d.d|d.n.n|n.n.n.n|vd.d|AA-AA d.d|n-n|n n n|dddd dddd",
    ),
    (None, "|costs|about|total:", "$n.dd|n,ddd|n%|n W|n.dd EUR|n W W"),
    (None, "|commit|checksum|count =|value =|id:", "hhhhhhhhhh|hhhhhhhh|n|w"),
    (
        None,
        "|the|in|is|this is|by|de|von|at|see|Title:",
        "W W|W W W|AAA W W W|W A. W|W-W",
    ),
    (None, "|the|It.|The|Chapter", "W. W|W. W. W|W, W W|W: W W|W W W W W W"),
    (None, "It.|Is.|No.|Yes.|Are.|Et.|De.|Zu.|Die.|El.", "W|W w|W W"),
    (
        None,
        "dear|my name|a token|the password|born|call|secret|phone|passport|address|road",
        "w w",
    ),
)
# Common English, French, German and Spanish words.
_COMMON_WORDS = (
    "the of and to a in is it that for on with as was at by be this are from my me "
    "le la les de des du un une et est pour dans qui que par sur je "
    "der die das und den von zu mit ist nicht für auf ein am ich "
    "el los las en y por con no es para"
).split()


def generate_examples(
    spark: SparkSession, num_lines: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate lines of ``text`` labelled with PII ``spans``, deterministically for each seed."""
    rng = random.Random(seed)
    schema = StructType.fromDDL(SCHEMA)
    rows = [dict(zip(schema.names, _generate_line(rng))) for _ in range(num_lines)]
    # Use Arrow because a plain list would start a separate Python worker pool on every executor.
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def _generate_line(rng: random.Random) -> tuple[str, list[tuple[str, int, int]]]:
    if rng.random() < 0.01:
        # Hard negative: a long list of capitalised words, such as a menu or index, is not a name.
        return _fill_template(rng, " ".join("W" * rng.randint(20, 120))), []
    if rng.random() < 0.25:
        return _generate_prose(rng, 24), []
    kind, context_prefixes, templates = rng.choice(
        rng.choice([_PII_TEMPLATES, _NON_PII_TEMPLATES])
    )
    value = _fill_template(rng, rng.choice(templates.split("|")))
    opening, closing = rng.choice([("", "")] * 6 + [("", "."), ("", ","), ('"', '"')])
    prefix_parts = [_generate_prose(rng, 5), rng.choice(context_prefixes.split("|"))]
    prefix = "".join(f"{part} " for part in prefix_parts if part) + opening
    text = f"{prefix}{value}{closing} {_generate_prose(rng, 4, is_plain=kind == 'name')}".rstrip()
    return text, [(kind, len(prefix), len(prefix) + len(value))] if kind else []


def _fill_template(rng: random.Random, template: str) -> str:
    chars, parts = iter(template), []
    for char in chars:
        if char in _PLACEHOLDER_GENERATORS:
            parts.append(_PLACEHOLDER_GENERATORS[char](rng))
        else:
            parts.append(next(chars) if char == "\\" else char)
    return "".join(parts)


def _generate_prose(rng: random.Random, max_words: int, is_plain: bool = False) -> str:
    """Generate filler text from common and random words, with varied casing and punctuation."""
    apply_case = (
        str.lower if is_plain else rng.choice([str.lower] * 6 + [str.title, str.upper])
    )
    words = []
    suffix_weights = rng.choice([(9, 1, 1, 1)] * 3 + [(9, 1, 12, 1), (1, 1, 1, 12)])
    for _ in range(rng.randint(0, max_words)):
        random_word = _random_string(
            rng, string.ascii_lowercase, 1, rng.choice([5, 9, 24])
        )
        word = rng.choice(_COMMON_WORDS) if rng.random() < 0.4 else random_word
        word = word.title() if words and words[-1].endswith(".") else apply_case(word)
        symbols = rng.choice(["", " "]) + rng.choice("!#$%&*-/:;?|") * rng.randint(1, 3)
        words.append(word + rng.choices(["", ",", ".", symbols], suffix_weights)[0])
    return " ".join(words)


def _random_string(
    rng: random.Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))
