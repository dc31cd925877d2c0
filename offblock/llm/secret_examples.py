"""Synthetic labelled training data for the secret tagger, since real credentials cannot be shared.

Random values in common credential formats are injected into passages of real text and small configuration files,
along with similar-looking negative examples. The passages expose the tagger to ordinary text from this corpus.
"""

import random
import re
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

# In the templates below, ``<name:low-high>`` expands to between low and high random characters from the named alphabet.
_ALPHABETS = {
    "digit": string.digits,
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "hex": "0123456789abcdef",
    "upperhex": "0123456789ABCDEF",
    "base36": string.ascii_uppercase + string.digits,
    "base62": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "base64url": string.ascii_letters + string.digits + "-_",
}

# Formats that are recognizable as secrets without any context.
_STANDALONE_SECRET_TEMPLATES = (
    "AKIA<base36:16-16>",
    "ghp_<base62:36-36>",
    "glpat-<base62:20-20>",
    "xoxb-<digit:11-13>-<digit:11-13>-<base62:24-24>",
    "sk_live_<base62:24-32>",
    "sk-<base62:32-48>",
    "AIza<base64url:35-35>",
    "eyJ<base62:17-33>.eyJ<base62:30-90>.<base64url:43-43>",
    "<base62:32-64>",
)

# Formats that count as secrets only when the surrounding context indicates it.
_NAMED_SECRET_TEMPLATES = (
    "<hex:24-64>",
    "<upperhex:24-64>",
    "<base64:40-44>",
    "<base62:12-30>",
    "<upper:1-1><lower:4-8><digit:2-4>",
    "<lower:5-9><digit:1-4>",
)
_SECRET_NAMES = (
    "password",
    "passwd",
    "pwd",
    "passphrase",
    "db_password",
    "secret",
    "client_secret",
    "secret_key",
    "token",
    "access_token",
    "auth",
    "api_key",
    "apikey",
    "private_key",
    "credentials",
)
_SECRET_CONTEXT_TEMPLATES = (
    "Authorization: Bearer {}",
    "Authorization: Basic {}",
    "the password is {}",
    "--password {}",
    "postgres://<lower:4-8>:{}@<lower:4-9>.example.com/<lower:3-8>",
    "https://<lower:4-8>:{}@<lower:4-9>.example.org",
)
_ASSIGNMENT_TEMPLATES = (
    '{} = "{}"',
    "{} = '{}'",
    "{} = {}",
    "{}={}",
    "{}: {}",
    '"{}": "{}"',
    '{} => "{}"',
)

# Non-secret values and their key names: addresses, numbers, identifiers, versions, dates and paths.
_NEGATIVE_TEMPLATES = (
    "<lower:2-9>.<digit:1-3>@<lower:3-6><digit:0-2>.example.com",
    "+1 (<digit:3-3>) 555-<digit:4-4>",
    "<digit:1-3>.<digit:1-3>.<digit:1-3>.<digit:1-3>",
    "<digit:1-19>",
    "<hex:8-8>-<hex:4-4>-<hex:4-4>-<hex:4-4>-<hex:12-12>",
    "<hex:7-12>",
    "<upper:2-4>-<upper:2-3> <digit:1-1>.<digit:1-2>",
    "v<digit:1-1>.<digit:1-2>.<digit:1-2>",
    "20<digit:2-2>-0<digit:1-1>-1<digit:1-1>T0<digit:1-1>:00:00Z",
    "https://www.example.com/<lower:3-10>/<lower:3-12><digit:0-4>",
    "/usr/<lower:3-6>/<lower:3-8><digit:0-2>",
    "<lower:3-6><upper:1-1><lower:3-9><upper:1-1><lower:3-9>",
    "<lower:12-30>",
    "<upper:12-30>",
)
_NON_SECRET_NAMES = (
    "id",
    "user",
    "host",
    "port",
    "path",
    "version",
    "email",
    "created",
    "max_tokens",
    "key_size",
)


class Example(NamedTuple):
    """A text and the (start, end) character offsets of each secret in it."""

    text: str
    spans: list[tuple[int, int]]


def generate_synthetic_examples(
    passages: Sequence[str], count: int, seed: int = 0
) -> Iterator[Example]:
    """Yield ``count`` examples. Three in four are based on ``passages``, if any, which must not contain secrets."""
    rng = random.Random(seed)
    for i in range(count):
        if passages and i % 4:
            parts = [
                Example(word, []) for word in passages[i % len(passages)].split(" ")
            ]
            separator = " "
        else:
            parts = [_generate_negative_example(rng) for _ in range(rng.randint(1, 6))]
            separator = "\n"
        for generate in rng.choices(
            [_generate_secret_example, _generate_negative_example], k=2
        ):
            parts.insert(rng.randint(0, len(parts)), generate(rng))
        yield _concat_examples(parts, separator)


def _generate_secret_example(chance: random.Random) -> Example:
    is_standalone = chance.random() < 0.45
    value = _fill_template(
        chance.choice(
            _STANDALONE_SECRET_TEMPLATES if is_standalone else _NAMED_SECRET_TEMPLATES
        ),
        chance,
    )
    if is_standalone and chance.random() < 0.6:
        context = "{}"
    elif chance.random() < 0.25:
        context = _fill_template(chance.choice(_SECRET_CONTEXT_TEMPLATES), chance)
    else:
        context = _random_assignment_template(_SECRET_NAMES, chance)
    start = context.index("{}")
    return Example(context.format(value), [(start, start + len(value))])


def _generate_negative_example(chance: random.Random) -> Example:
    """Generate a non-secret value, or a keyword such as ``password`` with no value attached."""
    if chance.random() < 0.15:
        return Example(chance.choice(_SECRET_NAMES), [])
    context = (
        _random_assignment_template(_NON_SECRET_NAMES, chance)
        if chance.random() < 0.5
        else "{}"
    )
    return Example(
        context.format(_fill_template(chance.choice(_NEGATIVE_TEMPLATES), chance)), []
    )


def _random_assignment_template(names: Sequence[str], chance: random.Random) -> str:
    name = chance.choice(names)
    return chance.choice(_ASSIGNMENT_TEMPLATES).format(
        chance.choice([name, name, name.upper(), name.title()]), "{}"
    )


def _fill_template(template: str, chance: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        return "".join(
            chance.choices(
                _ALPHABETS[match[1]], k=chance.randint(int(match[2]), int(match[3]))
            )
        )

    return re.sub(r"<(\w+):(\d+)-(\d+)>", expand_placeholder, template)


def _concat_examples(parts: list[Example], separator: str) -> Example:
    spans, offset = [], 0
    for part in parts:
        spans += [(offset + start, offset + end) for start, end in part.spans]
        offset += len(part.text) + len(separator)
    return Example(separator.join(part.text for part in parts), spans)
