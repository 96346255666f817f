"""Synthetic training examples for secret detection, for corpora with no reviewed findings yet.

All values are randomly generated to match public formats. None is a real credential.
"""

from __future__ import annotations

import base64
import string
import uuid
from collections.abc import Iterator
from random import Random

from samplerounds.llm.filler_text import generate_filler_word, generate_filler_text

_HEX = "0123456789abcdef"
_UPPERCASE_ALPHANUMERIC = string.ascii_uppercase + string.digits
_BASE62 = string.ascii_letters + string.digits

# Common token formats as (prefix, alphabet, length of the random part).
TOKEN_FORMATS = (
    ("AKIA", _UPPERCASE_ALPHANUMERIC, 16),
    ("ASIA", _UPPERCASE_ALPHANUMERIC, 16),
    ("AIza", _BASE62 + "-_", 35),
    ("ghp_", _BASE62, 36),
    ("gho_", _BASE62, 36),
    ("glpat-", _BASE62, 20),
    ("hf_", string.ascii_letters, 34),
    ("npm_", _BASE62, 36),
    ("sk-", _BASE62, 48),
    ("sk_live_", _BASE62, 24),
    ("xoxb-", _BASE62 + "---", 48),
    ("eyJhbGciOiJIUzI1NiJ9.eyJ", _BASE62 + "-_.", 90),
    ("", _BASE62, 32),
    ("", _BASE62 + "+/", 40),
)
SECRET_NAMES = (
    "access_key auth auth_token client_secret credentials db_pass encryption_key passphrase "
    "password private_key pwd secret_key session_key signing_key x-api-key"
).split()
NON_SECRET_NAMES = (
    "author checksum class commit date email etag file host id integrity name note path "
    "public_key request_id sha256 title url user uuid version"
).split()
PLACEHOLDERS = (
    "********",
    "<your-key-here>",
    "${SECRET_VALUE}",
    "$DATABASE_PASSWORD",
    "[REDACTED]",
    "[SECRET]",
    "os.environ.get(",
    "settings.credentials",
    "xxxxxxxxxxxxxxxxxxxx",
    "{{vault_password}}",
)


def generate_labelled_passages(
    n: int, seed: int = 0
) -> Iterator[tuple[str, str, str, bool]]:
    """Yield ``n`` passages as (text before, value, text after, is_secret) tuples."""
    rng = Random(seed)
    for _ in range(n):
        is_secret = rng.random() < 0.4
        prefix, value, suffix = (
            _generate_secret(rng) if is_secret else _generate_hard_negative(rng)
        )
        before, after = (
            generate_filler_text(rng, rng.choice([0, 3, 8, 8])) for _ in range(2)
        )
        separators = rng.choices([" ", "\n", " | "], [6, 3, 1], k=2)
        before = before and before + separators[0]
        after = after and separators[1] + after
        yield before + prefix, value, suffix + after, is_secret


def _generate_secret(rng: Random) -> tuple[str, str, str]:
    prefix, alphabet, length = rng.choice(TOKEN_FORMATS)
    token = prefix + _random_string(rng, alphabet, length)
    password = rng.choice(
        [
            _random_string(rng, _BASE62 + "!#$%&*", rng.randint(8, 24)),
            _random_string(rng, _HEX, rng.choice([18, 24, 32, 40])),
            generate_filler_word(rng, 4).title()
            + str(rng.randrange(10_000))
            + rng.choice("!#*"),
        ]
    )
    url_prefix = f"{rng.choice(['https', 'mysql', 'postgres', 'redis'])}://{generate_filler_word(rng, 2)}:"
    return rng.choice(
        [
            ("", token, ""),
            ("", token, ""),
            (rng.choice(["Authorization: Bearer ", "Bearer ", "--key "]), token, ""),
            _generate_assignment(rng, SECRET_NAMES, token),
            _generate_assignment(rng, SECRET_NAMES, password),
            _generate_assignment(rng, SECRET_NAMES, password),
            (url_prefix, password, f"@{generate_filler_word(rng, 3)}.example.com/"),
        ]
    )


def _generate_hard_negative(rng: Random) -> tuple[str, str, str]:
    words = [
        generate_filler_word(rng, rng.randint(2, 4)) for _ in range(rng.randint(3, 6))
    ]
    digest = rng.choice(
        [
            _random_string(rng, _HEX, rng.choice([12, 24, 32, 40, 64])),
            str(uuid.UUID(int=rng.getrandbits(128), version=4)),
        ]
    )
    benign_value = rng.choice(
        [
            "".join(words),
            "".join(words).title(),
            "".join(word.title() for word in words),
            rng.choice("_-./").join(words),
            "_".join(words).upper(),
            f"https://{words[0]}.example.org/{'/'.join(words[1:])}/{rng.randrange(10_000)}.html",
            f"{words[0]}.{rng.randrange(100)}@{words[1]}{rng.randrange(10)}.example.com",
            f"{''.join(words)}.{rng.randrange(100)}",
            f"{words[0]}-{rng.randrange(9)}.{rng.randrange(30)}.{rng.randrange(9)}-linux.tar.gz",
            f"20{rng.randint(10, 29)}-0{rng.randint(1, 9)}-{rng.randint(10, 28)}T12:30:00Z",
            _random_string(rng, string.digits, rng.randint(8, 30)),
            rng.choice("-=_.*") * rng.randint(20, 60),
        ]
    )
    blob = base64.b64encode(rng.randbytes(rng.randint(30, 90))).decode()
    return rng.choice(
        [
            ("", benign_value, ""),
            ("", benign_value, rng.choice([".", ",", "***"])),
            _generate_assignment(rng, words, benign_value),
            _generate_assignment(rng, NON_SECRET_NAMES, benign_value),
            _generate_assignment(rng, NON_SECRET_NAMES, digest),
            _generate_assignment(rng, SECRET_NAMES, rng.choice(PLACEHOLDERS)),
            (rng.choice(["", "commit ", "build "]), digest, ""),
            (rng.choice(["data:image/png;base64,", "ssh-rsa "]), blob, ""),
            (
                "postgres://user:",
                rng.choice(["password", *PLACEHOLDERS]),
                "@localhost/",
            ),
        ]
    )


def _generate_assignment(
    rng: Random, names: list[str], value: str
) -> tuple[str, str, str]:
    name = rng.choice([str.lower, str.lower, str.upper, str.title])(rng.choice(names))
    quote = rng.choice(["", "", '"', "'"])
    separator = rng.choice(["=", " = ", ": ", f"{quote}: "])
    return f"{name}{separator}{quote}", value, quote


def _random_string(rng: Random, alphabet: str, length: int) -> str:
    return "".join(rng.choices(alphabet, k=length))
