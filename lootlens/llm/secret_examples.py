"""Labelled training examples for the secret tagger: synthetic credentials and hard negatives inserted into real passages.

The corpus is unlabelled, and real secrets should not be stored as training data, so all values are randomly generated.
"""

import random
import string
from collections.abc import Sequence
from typing import NamedTuple

ALPHANUMERIC = string.ascii_letters + string.digits
BASE64 = ALPHANUMERIC + "+/"
HEX = "0123456789abcdef"

# Variable names for credentials and for non-sensitive settings.
SECRET_NAMES = (
    "password passwd pwd passphrase db_pass secret client_secret token access_token auth api_key secret_key "
    "private_key access_key credentials"
).split()
NON_SECRET_NAMES = "id name user host url version commit sha256 checksum etag request_id path file class color order".split()
WORDS = "river stone index value config local admin build cache north main data print result window garden".split()
# Templates for name-value assignments, and for contexts where a credential appears without a variable name.
ASSIGNMENT_TEMPLATES = (
    '{name} = "{value}"',
    "{name} = '{value}';",
    "{name}={value}",
    "{name} = {value}",
    "{name}: {value}",
    '"{name}": "{value}",',
    "export {name}={value}",
    "--{name} {value}",
    "<{name}>{value}</{name}>",
    "{name} => '{value}'",
    "the {name} is {value}",
    "{word}['{name}'] = '{value}'",
    '<{word} name="{name}" value="{value}"/>',
    "https://{word}.example/{word}?{name}={value}&{word}=1",
    "/{word}?page=2&{name}={value}&n={word}",
    "Host={word};{name}={value};Mode={word}",
    '{word}.{phrase}("{name}", "{value}");',
    "{phrase}('{name}', '{value}')",
    '{word}.{name}("{value}");',
    '{word} {name}: {phrase} = "{value}";',
)
CREDENTIAL_TEMPLATES = (
    "Authorization: Bearer {value}",
    "Authorization: Basic {value}",
    "postgres://{word}:{value}@{word}.example/{word}",
    "https://{word}:{value}@{word}.example",
    "redis://:{value}@{word}.example:6379/0",
    "curl -u {word}:{value} {word}.example",
    "login {word} password {value}",
)
PRIVATE_KEY_TEMPLATE = (
    "-----BEGIN {kind}PRIVATE KEY-----\n{value}\n-----END {kind}PRIVATE KEY-----"
)
# Non-secret values that appear in place of a credential.
PLACEHOLDERS = (
    "None",
    "null",
    "true",
    "required",
    "********",
    "${{{upper}}}",
    "<your-{word}>",
    "get_{word}()",
)
PLACEHOLDERS += (
    "os.environ['{upper}']",
    "self.{word}",
    "{word}",
    "{phrase}",
    "{phrase}Name",
    "not {word}",
    "",
)
# Source code without secrets, whose identifiers mix case and digits much like passwords.
CODE_TEMPLATES = (
    "{a} = {b}",
    "{a} = {b}.{c}({d}, {n})",
    "{a}.{b}({cue}.{c}({d}))",
    "{cue} = {a}.{b}({c})",
    "{cue} = {a}[{b}]",
    "{a}({b}, {cue}={cue})",
    '{a}.{b}("{cue}", {c})',
    "{cue}: {a} = {b}()",
    "if {a}[{b}:{b}+{n}] != {c}:",
    "def {a}(self, {cue}, {b}: {c} = {n}):",
    "class {a}({b}):\n    pass\n{c}",
    "return {a} * {n} % {b} & ~{c}.{d}",
    "from {a} import {b}, {c}",
    "'{a}': '{b}',",
    '[("{a}", {n}), ("{b}", 0x{n}F)]',
    "b'{a}\\x{n}\\x{n}\\n'",
    "# {a} -> '{b}' and {c}",
    "# {rule}",
    "{a} = r'^[A-Za-z0-9_]+\\d{n}(?:\\s*)$'",
    '"%s/%0{n}d" % ({a}, {b})',
)


class Example(NamedTuple):
    """A text and the (start, exclusive end) span of each secret in it, in code points."""

    text: str
    spans: Sequence[tuple[int, int]]


def generate_example(passage: Example, chance: random.Random) -> Example:
    """Insert a random credential, hard negative or code snippet at the start of the passage or after a space."""
    text, spans = passage
    insertion_points = [
        index + 1
        for index, character in enumerate(text)
        if character == " " and not spans
    ]
    insert_at = chance.choice([0, *insertion_points])
    prefix, secret, suffix = chance.choices(
        [_random_credential, _random_hard_negative, _random_code], [5, 4, 2]
    )[0](chance)
    cjk_text = "".join(
        map(chr, chance.choices(range(0x4E00, 0x9FFF), k=chance.randint(1, 12)))
    )
    left_context = (
        text[:insert_at] + chance.choices(["", "\n", cjk_text], [8, 8, 1])[0] + prefix
    )
    head = (
        left_context
        + secret
        + suffix
        + chance.choices([" ", "\n", ". ", ", ", cjk_text], [8, 6, 3, 1, 1])[0]
    )
    new_spans = [(len(left_context), len(left_context) + len(secret))] if secret else []
    return Example(
        head + text[insert_at:],
        [*new_spans, *((start + len(head), end + len(head)) for start, end in spans)],
    )


def _random_credential(chance: random.Random) -> tuple[str, str, str]:
    """Generate a credential and its surrounding text as ``(prefix, secret, suffix)``."""
    kind = chance.choices(["named", "carried", "bare", "file"], [12, 4, 3, 1])[0]
    if kind == "file":
        lines = [
            _random_string(chance, BASE64, 64, 64) for _ in range(chance.randint(1, 4))
        ]
        template = PRIVATE_KEY_TEMPLATE
        secret = "\n".join(
            [*lines, _random_string(chance, BASE64, 8, 60) + "=" * chance.randint(0, 2)]
        )
    elif kind == "bare":
        template = "{value}"
        secret = _random_api_token(chance)
    else:
        template = chance.choice(
            ASSIGNMENT_TEMPLATES if kind == "named" else CREDENTIAL_TEMPLATES
        )
        secret = chance.choices(
            [_random_api_token, _random_key, _random_password, _random_uuid],
            [4, 4, 4, kind == "named"],
        )[0](chance)
    prefix, suffix = _fill_template(template, chance, SECRET_NAMES, "\0").split("\0")
    return prefix, secret, suffix


def _random_hard_negative(chance: random.Random) -> tuple[str, str, str]:
    if chance.random() < 0.35:
        value = _fill_template(chance.choice(PLACEHOLDERS), chance, SECRET_NAMES, "")
        return (
            _fill_template(
                chance.choice(ASSIGNMENT_TEMPLATES), chance, SECRET_NAMES, value
            ),
            "",
            "",
        )
    words = chance.sample(WORDS, chance.randint(2, 5))
    numbers = [_random_string(chance, string.digits, 1, 4) for _ in range(4)]
    non_secret_values = [
        *[_random_uuid(chance)] * 2,
        *[
            f"{_random_string(chance, string.ascii_lowercase, 2, 9)} {_random_string(chance, string.digits, 2, 6)}"
        ]
        * 2,
        _random_string(chance, HEX, 6, 64),
        chance.choice(".-: ").join(numbers),
        words[0]
        + "".join(word.title() for word in words[1:])
        + chance.choice(["", numbers[0]]),
        chance.choice("_-/.").join([*words, numbers[0]]),
        f"{words[0]}{numbers[0]}@{words[1]}.example",
        f"{_random_string(chance, string.ascii_lowercase, 2, 9)}{chance.choice('._-+')}{numbers[0]}@{'.'.join(words)}",
        f"https://{words[0]}.example{chance.choice(['', ':8080'])}/{words[1]}/{_random_string(chance, ALPHANUMERIC, 4, 14)}",
        f"data:image/png;base64,{_random_string(chance, BASE64, 30, 200)}",
    ]
    template = chance.choice(["{value}", chance.choice(ASSIGNMENT_TEMPLATES)])
    return (
        _fill_template(
            template, chance, NON_SECRET_NAMES, chance.choice(non_secret_values)
        ),
        "",
        "",
    )


def _random_code(chance: random.Random) -> tuple[str, str, str]:
    def render_line(template: str) -> str:
        identifiers, divider = {
            name: _random_identifier(chance) for name in "abcd"
        }, chance.choice("=-#*") * chance.randint(3, 16)
        return template.format(
            **identifiers,
            cue=chance.choice([*SECRET_NAMES, "key"]),
            n=chance.randint(0, 99),
            rule=divider,
        )

    return (
        "\n".join(
            map(render_line, chance.sample(CODE_TEMPLATES, chance.randint(1, 2)))
        ),
        "",
        "",
    )


def _random_identifier(chance: random.Random) -> str:
    """Generate an identifier from words, abbreviations and numbers, e.g. ``readUtf8``, ``__RAW_TLSv1__`` or ``de_AT.CP-15``."""

    def random_part() -> str:
        word = chance.choice(
            [chance.choice(WORDS), _random_string(chance, string.ascii_lowercase, 2, 5)]
        )
        number = chance.choice(["{}", "v{}", "{}D"]).format(
            _random_string(chance, string.digits, 1, 4)
        )
        return chance.choice([str.lower, str.title, str.upper])(word) + number * (
            chance.random() < 0.3
        )

    name = random_part() + "".join(
        chance.choice(["", "", "_", "_", ".", "-"]) + random_part()
        for _ in range(chance.randint(0, 3))
    )
    return chance.choices(["{}", "_{}", "__{}__"], [8, 1, 1])[0].format(name)


def _random_uuid(chance: random.Random) -> str:
    return "-".join(
        _random_string(chance, HEX, size, size) for size in (8, 4, 4, 4, 12)
    )


def _random_api_token(chance: random.Random) -> str:
    """Generate a three-part JWT-style token or an API key with an issuer prefix."""
    if chance.random() < 0.25:
        return ".".join(
            start + _random_string(chance, ALPHANUMERIC + "-_", 20, 60)
            for start in ("eyJ", "eyJ", "")
        )
    infix = chance.choice(
        [[], [], ["live"], [_random_string(chance, string.digits, 10, 13)]]
    )
    prefix = _random_string(chance, string.ascii_lowercase, 2, 5)
    body = _random_string(chance, ALPHANUMERIC, 24, 52)
    return chance.choice("_-").join([prefix, *infix, body])


def _random_key(chance: random.Random) -> str:
    alphabet = chance.choice(
        [HEX, HEX.upper(), ALPHANUMERIC, BASE64, string.ascii_lowercase + string.digits]
    )
    return _random_string(chance, alphabet, 16, 64) + "=" * chance.randint(0, 2) * (
        alphabet == BASE64
    )


def _random_password(chance: random.Random) -> str:
    if chance.random() < 0.5:
        return _random_string(chance, ALPHANUMERIC, 2, 4) + _random_string(
            chance, ALPHANUMERIC + "!#$%&*^", 6, 14
        )
    word = chance.choice([str.title, str.lower])(
        "".join(chance.sample(WORDS, chance.randint(1, 2)))
    )
    return (
        word
        + _random_string(chance, "#$_", 0, 1)
        + _random_string(chance, string.digits, 1, 4)
        + _random_string(chance, "!#$", 0, 1)
    )


def _fill_template(
    template: str, chance: random.Random, names: Sequence[str], value: str
) -> str:
    prefix = chance.choice(
        [
            [],
            [chance.choice(WORDS)],
            [_random_string(chance, string.ascii_lowercase, 2, 9)],
        ]
    )
    parts = [*prefix, *chance.choice(names).split("_")]
    snake_case = "_".join(parts)
    camel_case = parts[0] + "".join(part.title() for part in parts[1:])
    name = chance.choice([snake_case, snake_case.upper(), camel_case, "-".join(parts)])
    key_type = chance.choice(["", "RSA ", "EC "])
    word, first, second = chance.sample(WORDS, 3)
    phrase = chance.choice([first, first.title()]) + chance.choice(["", second.title()])
    return template.format(
        name=name,
        upper=snake_case.upper(),
        word=word,
        phrase=phrase,
        kind=key_type,
        value=value,
    )


def _random_string(
    chance: random.Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(chance.choices(alphabet, k=chance.randint(min_length, max_length)))
