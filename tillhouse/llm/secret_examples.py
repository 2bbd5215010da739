"""Labeled examples for the secret tagger. All credentials are randomly generated, not real."""

import random
import re
import string

from tillhouse.llm.crf import Example

_DIGITS = string.digits
_HEX = "0123456789abcdef"
_LOWER = string.ascii_lowercase
_BASE62 = string.ascii_letters + _DIGITS
_BASE64 = _BASE62 + "+/"
_URL_SAFE = _BASE62 + "-_"

# Published access token formats as (prefix, suffix alphabet, suffix length).
TOKEN_FORMATS = (
    ("AKIA", string.ascii_uppercase + "234567", 16),
    ("ASIA", string.ascii_uppercase + "234567", 16),
    ("AIza", _URL_SAFE, 35),
    ("ghp_", _BASE62, 36),
    ("glpat-", _URL_SAFE, 20),
    ("hf_", string.ascii_letters, 34),
    ("npm_", _BASE62, 36),
    ("sk-", _BASE62, 48),
    ("sk_live_", _BASE62, 24),
    ("xoxb-", _BASE62 + "-", 40),
)
# Variable names that typically hold secrets, and names that hold non-sensitive values.
SECRET_NAMES = (
    """password passwd pwd passphrase secret client_secret token auth_token access_token
    api_key apikey secret_key private_key db_pass credentials""".split()
)
NON_SECRET_NAMES = (
    "name user host port id version path color mode title email timeout region".split()
)
# Common prose words, including some that mention secrets without exposing one.
PROSE_WORDS = (
    """the of and to a in is that for with was on de la le et der die und que el your my
    password secret token key reset forgot bearer private""".split()
)
# Technical terms that resemble secrets because they mix letters and digits.
TECHNICAL_TERMS = (
    """utf-8 utf8 UTF-16 latin1 ISO-8859-1 base64 b64encode sha256 SHA-1 md5 crc32
    int32 uint8 float64 Int64 x86_64 arm64 win32 IPv4 IPv6 http2 s3 log4j i18n OAuth2
    X509""".split()
)
# Source code templates, where N is a placeholder for a name and V for a value.
CODE_LINES = (
    *(
        "N = V",
        "N.N = V",
        "N(V, N=V)",
        "N(N.N(V))",
        "V: V,",
        "N=V,",
        "[V, V, V]",
        "N[N-1] += V",
    ),
    *(
        "if N == V:",
        "return N + N",
        "class N(N):",
        "def N(N, N):",
        "import N.N",
        "N = V  # N",
    ),
    *(
        "const N = N(V);",
        "N: N = V",
        "N/N/N.N",
        "<N N=V>",
        "|V|V|",
        "`N` is V",
        "N*V-N/V",
    ),
)


def generate_synthetic_examples(count: int, seed: int = 0) -> list[Example]:
    """Generate prose, config and code examples: half with a secret, half with a hard negative."""
    rng = _ExampleGenerator(seed)
    examples = []
    for i in range(count):
        prefix, value, suffix = rng.secret() if i % 2 else rng.look_alike()
        make_context = rng.choice(
            [rng.prose, rng.prose, rng.settings, rng.code, rng.code]
        )
        sep = " " if make_context == rng.prose else "\n"
        before = (
            rng.choice([make_context() + sep] * 4 + [make_context() + "\n", ""])
            + prefix
        )
        after = suffix + rng.choice(
            [sep + make_context()] * 4 + [". " + make_context(), ",\n", ""]
        )
        spans = [(len(before), len(before) + len(value))] if i % 2 else []
        examples.append((before + value + after, spans))
    return examples


class _ExampleGenerator(random.Random):
    def text(
        self, alphabet: str, min_length: int, max_length: int | None = None
    ) -> str:
        return "".join(
            self.choices(alphabet, k=self.randint(min_length, max_length or min_length))
        )

    def word(self) -> str:
        random_word = self.text(
            _LOWER + "aeeiounrt" * 2 + "éñü", 2, self.choice([8, 14, 30])
        )
        word = self.choice([random_word, self.choice(PROSE_WORDS)])
        return self.choice([word] * 5 + [word.capitalize(), word.upper()])

    def prose(self) -> str:
        punctuation = [""] * 16 + [",", ".", ".", ":", "!!", " |", "###", "$$$", "***"]
        return " ".join(
            self.word() + self.choice(punctuation) for _ in range(self.randint(1, 5))
        )

    def settings(self) -> str:
        return "".join(self.assigned(self.choice(NON_SECRET_NAMES), self.word()))

    def identifier(self) -> str:
        parts = [
            self.text(_LOWER + "aeeiounrt", 1, 9) for _ in range(self.randint(0, 3))
        ]
        stem = self.text(_LOWER, 1, 9)
        numbered = stem + self.choice(["", "", "_"]) + self.text(_DIGITS, 1, 3)
        part = self.choice([stem, numbered, self.choice(TECHNICAL_TERMS)])
        parts.insert(self.randint(0, len(parts)), part)
        snake = "_".join(parts)
        camel = "".join(part[0].upper() + part[1:] for part in parts)
        return self.choice([part, snake, snake, snake.upper(), camel, stem + camel])

    def literal(self) -> str:
        quote = self.choice("'\"")
        hex_digits = self.text(_HEX + "0" * 12, 2, 8)
        quoted = quote + self.identifier().replace("_", self.choice("__-./")) + quote
        decimal = f"{self.uniform(-99, 99):.{self.randint(0, 16)}{self.choice('fe')}}"
        hexadecimal = "0x" + self.choice([hex_digits, hex_digits.upper()])
        escaped = quote + "".join("\\x" + self.text(_HEX, 2) for _ in range(3)) + quote
        return self.choice(
            [quoted, self.identifier()] * 3 + [decimal, hexadecimal] * 2 + [escaped]
        )

    def code(self) -> str:
        generators = {"N": self.identifier, "V": self.literal}
        line = re.sub(
            "[NV]", lambda match: generators[match[0]](), self.choice(CODE_LINES)
        )
        divider = self.choice("=-/#*_~.") * self.randint(4, 16) + self.choice(
            ["", "+", " "]
        )
        pattern = "".join(
            self.choices(["[0-9]", "[a-zA-Z0-9_]", "\\d+", "(?:", ")|", "{2}"], k=3)
        )
        return self.choice(
            [line] * 14 + ["# " + divider * self.randint(1, 3), f'r"{pattern}"']
        )

    def assigned(self, name: str, value: str) -> tuple[str, str, str]:
        name = self.choice([name, name, name.upper(), f'"{name}"'])
        quote = self.choice(['"', "'", ""])
        return name + self.choice(["=", " = ", ": "]) + quote, value, quote

    def key(self) -> str:
        prefix, alphabet, length = self.choice(TOKEN_FORMATS)
        jwt = ".".join("eyJ" + self.text(_URL_SAFE, 17, 40) for _ in range(3))
        opaque = (
            self.text(_BASE62, 24, 48),
            self.text(_BASE64, 38) + "==",
            self.text(_HEX, 24, 64),
        )
        return self.choice([prefix + self.text(alphabet, length)] * 4 + [jwt, *opaque])

    def secret(self) -> tuple[str, str, str]:
        weak_password = (
            self.text(_LOWER, 4, 9)
            + self.choice(["", "!", "_"])
            + self.text(_DIGITS, 1, 4)
        )
        password = self.choice(
            [weak_password, self.text(_BASE62, 8, 18), self.text(_HEX, 10, 20)]
        )
        pem_label = self.choice(["", "RSA ", "EC ", "OPENSSH "]) + "PRIVATE KEY-----"
        pem_body = "\n".join(self.text(_BASE64, 64) for _ in range(3))
        scheme = self.choice(["https", "postgres", "mysql", "amqp"])
        return self.choice(
            [
                *(("", self.key(), "") for _ in range(3)),
                *(
                    self.assigned(self.choice(SECRET_NAMES), self.key())
                    for _ in range(2)
                ),
                *(self.assigned(self.choice(SECRET_NAMES), password) for _ in range(2)),
                (
                    self.choice(["password is ", "passphrase is ", "--password "]),
                    password,
                    "",
                ),
                (
                    "Authorization: " + self.choice(["Bearer ", "Basic "]),
                    self.key(),
                    "",
                ),
                (
                    f"{scheme}://{self.word()}:",
                    password,
                    f"@{self.word()}.example/{self.word()}",
                ),
                (f"-----BEGIN {pem_label}\n", pem_body, f"\n-----END {pem_label}"),
            ]
        )

    def look_alike(self) -> tuple[str, str, str]:
        def random_digits(*lengths: int) -> list[str]:
            return [self.text(_DIGITS, length) for length in lengths]

        name = self.word()
        number = self.text(_DIGITS, 1, 5)
        value = self.choice(
            [
                f"{name}.{number}@{self.word()}{number}.example.org",
                f"https://{name}.example:{number}/{self.word()}?page={number}",
                "+1 ({}) {}-{}".format(*random_digits(3, 3, 4)),
                "{}-{}-{}T{}:{}".format(*random_digits(4, 2, 2, 2, 2)),
                ".".join(self.text(_DIGITS, 1, 3) for _ in range(self.randint(2, 4))),
                "-".join(self.text(_HEX, length) for length in (8, 4, 4, 4, 12)),
                "get" + "".join(self.text(_LOWER, 3, 9).capitalize() for _ in range(3)),
                self.choice("_-/").join(self.word() for _ in range(3)),
                self.text(_DIGITS, 1, 19),
                self.text(_HEX, 6, 8),
                name + number,
                name,
            ]
        )
        placeholder = self.choice(
            ["", "null", "None", "...", f"${{{name.upper()}}}", f"<{name}>"]
        )
        non_secret = self.assigned(self.choice(NON_SECRET_NAMES), value)
        unset_secret = self.assigned(self.choice(SECRET_NAMES), placeholder)
        secret_lookup = (
            f"{self.choice(SECRET_NAMES)} = ",
            f"{self.word()}.{self.identifier()}",
            "()",
        )
        return self.choice(
            [("", value, "")] * 5 + [non_secret] * 3 + [unset_secret, secret_lookup]
        )
