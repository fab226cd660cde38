"""Randomly generated secrets and hard negatives for training the tagger. None is a real credential."""

import base64
import string
from random import Random

ALPHANUMERIC = string.ascii_letters + string.digits

# The publicly documented prefixes of common access tokens.
TOKEN_PREFIXES = (
    "ghp_ gho_ glpat- sk_live_ sk_test_ sk- xoxb- xoxp- AIza npm_ hf_ pypi-".split()
)

# Config keys that typically hold secrets, and keys that hold non-sensitive values.
SECRET_NAMES = (
    "password passwd pwd pass passphrase secret token key api_key apikey access_key secret_key private_key "
    "client_secret auth_token db_password credential credentials auth"
).split()
BENIGN_NAMES = "host port name user timeout path version level title mode region size url format id type".split()

ASSIGNMENT_TEMPLATES = [
    "{}={}",
    "{} = {}",
    '{} = "{}"',
    "{} = '{}'",
    "{}: {}",
    '"{}": "{}",',
    "export {}={}",
    "--{} {}",
]
SECRET_PHRASES = [
    "Authorization: Bearer {}",
    "Authorization: Basic {}",
    "the password is {}",
    "my passphrase is {}",
    "use the key {}",
    "your token is {}",
    "postgres://admin:{}@db.example.com/app",
    "https://user:{}@example.org/repo",
]
BENIGN_PHRASES = [
    "the password is required",
    "my password is too short",
    "the token is invalid or has expired",
    "the secret of good bread is patience",
    "the key to the house was lost",
    "a token of thanks for the bearer of good news",
    "please reset your password before Monday",
    "they kept it secret for many years",
]
WORDS = sorted(
    {word for phrase in BENIGN_PHRASES for word in phrase.split()} - {*SECRET_NAMES}
    | {*BENIGN_NAMES}
)


def generate_secret(random: Random) -> tuple[str, str, str]:
    """Generate a synthetic secret with its surrounding text, as ``(prefix, secret, suffix)``."""
    sample = random.random()
    if sample < 0.05:
        body = "\n".join(
            _random_base64(random, 48) for _ in range(random.randint(1, 4))
        )
        key_type = random.choice(["", "RSA ", "EC ", "OPENSSH "])
        return (
            f"-----BEGIN {key_type}PRIVATE KEY-----\n",
            body,
            f"\n-----END {key_type}PRIVATE KEY-----",
        )
    if sample < 0.4:
        return "", _random_key(random), ""
    template = (
        _random_assignment(random, SECRET_NAMES, "{}")
        if sample < 0.8
        else random.choice(SECRET_PHRASES)
    )
    prefix, _, suffix = template.partition("{}")
    return prefix, random.choice([_random_key, _random_password])(random), suffix


def generate_hard_negative(random: Random) -> str:
    """Generate benign text that resembles a secret in vocabulary or format."""
    a, b, c = random.sample(WORDS, 3)
    n = [random.randrange(256) for _ in range(4)]
    value = random.choice(
        [
            a,
            f"{a}{b}{c}",
            f"{a}{b}{c}".upper(),
            f"{a}{b.title()}{c.title()}",
            f"{a}_{b}_{n[0]}",
            f"{a}{n[0]}",
            f"{a[:2]}{b.title()}{n[0]}",
            f"{a.upper()}{b.title()}{n[0] % 10}{c.title()}",
            f"{a.upper()}{n[0]}",
            f"{a}.{n[0]}@{b}{n[1] % 10}.example.com",
            f"https://example.com/{a}/{b}-{n[0]}.html?page={n[1]}",
            f"/usr/{a}/{b}/{c}.txt",
            f"v{n[0] % 10}.{n[1] % 20}.{n[2] % 10}",
            f"20{n[0] % 30:02}-{n[1] % 12 + 1:02}-{n[2] % 28 + 1:02}T{n[3] % 24:02}:00:00Z",
            ".".join(map(str, n)),
            f"#{random.randbytes(3).hex()}",
            _random_string(random, string.digits, 2, 18),
        ]
    )
    return random.choice(
        [
            value,
            _random_assignment(random, BENIGN_NAMES, value),
            random.choice(BENIGN_PHRASES),
        ]
    )


def _random_assignment(random: Random, names: list[str], value: str) -> str:
    name = random.choice([str.lower, str.lower, str.upper, str.title])(
        random.choice(names)
    )
    return random.choice(ASSIGNMENT_TEMPLATES).format(name, value)


def _random_string(
    random: Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(random.choices(alphabet, k=random.randint(min_length, max_length)))


def _random_base64(random: Random, n_bytes: int, altchars: bytes = b"+/") -> str:
    return base64.b64encode(random.randbytes(n_bytes), altchars).decode()


def _random_key(random: Random) -> str:
    """Generate a high-entropy key or token that is detectable without context."""
    return random.choice(
        [
            random.choice([str.lower, str.upper])(
                random.randbytes(random.randint(12, 32)).hex()
            ),
            _random_string(random, ALPHANUMERIC, 20, 48),
            _random_base64(random, random.randint(24, 48)),
            random.choice(TOKEN_PREFIXES)
            + _random_string(random, ALPHANUMERIC, 20, 40),
            random.choice(["AKIA", "ASIA"])
            + _random_string(random, string.ascii_uppercase + string.digits, 16, 16),
            "eyJ{}.eyJ{}.{}".format(
                *(_random_base64(random, n_bytes, b"-_") for n_bytes in (24, 45, 33))
            ),
        ]
    )


def _random_password(random: Random) -> str:
    """Generate a human-style password that is detectable only from its context."""
    word = _random_string(random, string.ascii_lowercase, 4, 9)
    return random.choice(
        [
            f"{word}{random.randrange(10_000)}",
            f"{word.title()}{random.randrange(1000)}",
            _random_string(random, ALPHANUMERIC, 8, 18),
            random.choice("!@#$%&*").join(
                _random_string(random, ALPHANUMERIC, 3, 8) for _ in range(2)
            ),
        ]
    )
