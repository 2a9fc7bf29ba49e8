"""Synthetic labelled findings, used as training data until human-reviewed findings are available.

All credentials here are fake: their characters are derived from a hash of the row id.
"""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, inline

from skyledger.llm.secret_findings import CONTEXT_CHARACTERS, DICTIONARY

EXAMPLES_PER_SCENARIO = 300

_SECRET_NAMES = """
    password PASSWORD db_password passwd pwd secret client_secret SECRET_KEY token TOKEN access_token
    authToken api_key API_KEY apikey private_key secret_access_key credentials
""".split()
_HARMLESS_NAMES = "commit sha256 SHA1 md5 checksum digest etag integrity request_id trace-id uuid public_key".split()
_OTHER_NAMES = (
    "Note name title License-Identifier color class author path Status host url".split()
)
_PLACEHOLDERS = """
    changeme your_api_key_here YOUR_TOKEN xxxxxxxxxxxxxxxx placeholder example-secret dummy_password
    REPLACE_ME [REDACTED] <password> $API_KEY {{secret}} %TOKEN% ******** insert-key-here required undefined
""".split()
_ASSIGNMENT_OPERATORS = ["=", " = ", "  =  ", ": ", '="', ' = "', '": "', ">", " is "]
_SYLLABLES = "an ber ca den es fi ga her in jo ka ly mon ne or pa que re son ter the tion um ver wa ing".split()
_PRODUCTION_PATHS = [
    "",
    "web",
    "crawl/part7",
    ".env",
    "config/production.yml",
    "src/app/settings.py",
    "deploy/run.sh",
]
_TEST_PATHS = [
    "tests/test_login.py",
    "spec/user_spec.rb",
    "docs/setup.md",
    "examples/client.js",
    "fixtures/users.json",
]
_LOCK_PATHS = [
    "package-lock.json",
    "yarn.lock",
    "go.sum",
    "static/app.js.map",
    "assets/logo.svg",
]


class _RandomSqlBuilder:
    """Builds SQL expressions for independent pseudorandom values, each determined by the row's `id`."""

    def __init__(self, seed: int):
        self._salts = count(seed << 16)

    def number(self, low: int, high: int) -> str:
        return f"({low} + pmod(hash(id, {next(self._salts)}), {high - low + 1}))"

    def either(self, *choices: str) -> str:
        return f"elt({self.number(1, len(choices))}, {', '.join(choices)})"

    def word(self, words: list[str]) -> str:
        return f"array({', '.join(map(repr, words))})[{self.number(0, len(words) - 1)}]"

    def hex(self, min_len: int, max_len: int) -> str:
        return f"left(sha2(concat(id, '/{next(self._salts)}'), 512), {self.number(min_len, max_len)})"

    def digits(self, min_len: int, max_len: int) -> str:
        return f"translate({self.hex(min_len, max_len)}, 'abcdef', '135790')"

    def base64(self, min_len: int, max_len: int) -> str:
        return f"left(base64(unhex({self.hex(112, 112)})), {self.number(min_len, max_len)})"

    def base62(self, min_len: int, max_len: int) -> str:
        return f"translate({self.base64(min_len, max_len)}, '+/', 'k7')"

    def invented_word(self, min_len: int, max_len: int) -> str:
        syllables = (self.word(_SYLLABLES) for _ in range(max_len // 2))
        return f"left(concat({', '.join(syllables)}), {self.number(min_len, max_len)})"

    def phrase(self, separator: str, n_words: int) -> str:
        return f"concat_ws({separator}, {', '.join(self.word(DICTIONARY) for _ in range(n_words))})"


def _build_scenarios(rng: _RandomSqlBuilder) -> list[tuple[int, str, str, str]]:
    """Return each scenario's label and the SQL expressions for its preceding context, value and path."""
    prose = rng.either("''", rng.phrase("' '", 4) + " || ' '")

    def assign_to(names: list[str]) -> str:
        return f"concat({prose}, {rng.word(names)}, {rng.word(_ASSIGNMENT_OPERATORS)})"

    uuid = (
        f"concat_ws('-', {', '.join(rng.hex(size, size) for size in (8, 4, 4, 4, 12))})"
    )
    digest = rng.either(
        rng.hex(16, 24), rng.hex(24, 64), f"upper({rng.hex(16, 64)})", uuid
    )
    token = rng.either(digest, digest, rng.base62(12, 64), rng.base64(20, 64))
    weak_password = f"concat(initcap({rng.invented_word(4, 9)}), {rng.word(['', '!', '#', '_'])}, {rng.digits(2, 4)})"
    symbols = [rng.word(list("@&!#$%*^")) for _ in range(2)]
    random_password = f"concat({rng.base62(1, 9)}, {symbols[0]}, {rng.base62(4, 9)}, {symbols[1]}, {rng.digits(1, 4)})"
    strong_password = rng.either(
        random_password,
        f"{rng.base62(5, 9)} || {symbols[0]} || {rng.base62(5, 9)}",
        rng.base62(10, 16),
    )
    service_token = f"{rng.word(['ghp_', 'gho_', 'glpat-', 'xoxb-', 'sk_live_', 'sk-', 'AIza'])} || {rng.base62(36, 48)}"
    key_type = rng.word(
        ["PRIVATE KEY-----", "RSA PRIVATE KEY-----", "EC PRIVATE KEY-----"]
    )
    key_body = f"repeat({rng.base64(24, 64)} || '\\n', {rng.number(1, 4)})"
    credential = rng.either(
        f"'AKIA' || upper({rng.base62(16, 16)})",
        f"'AKIA' || upper(translate({rng.base62(16, 16)}, '0123456789', 'QWZXJKVBYP'))",
        service_token,
        f"concat_ws('.', 'eyJ' || {rng.base62(17, 33)}, {rng.base62(30, 70)}, {rng.base62(43, 43)})",
        f"concat('-----BEGIN ', {key_type}, '\\n', {key_body}, '-----END ', {key_type})",
    )
    masked = rng.either(
        f"'AKIA' || upper({rng.base62(9, 9)}) || 'EXAMPLE'", "'ghp_' || repeat('x', 36)"
    )
    identifier = rng.either(
        rng.phrase(rng.word(["_", ".", "-", "/"]), 3),
        f"upper({rng.phrase(repr('_'), 3)})",
        f"replace(initcap({rng.phrase(repr(' '), 3)}), ' ')",
        f"{rng.phrase(rng.word(['_', '-', '/']), 3)} || {rng.digits(1, 4)}",
    )
    filler = f"repeat({rng.base62(1, 2)} || {rng.word(['', '', '-', '=', '_', '0'])}, {rng.number(12, 40)})"
    long_word = rng.invented_word(16, 30)
    plain_value = rng.either(
        f"upper({long_word})",
        f"upper({rng.invented_word(1, 3)}) || {long_word}",
        rng.digits(16, 24),
    )
    short_word = rng.invented_word(6, 14)
    config_value = rng.either(
        short_word,
        f"initcap({short_word})",
        f"initcap({short_word}) || '-2.0'",
        rng.digits(6, 12),
    )
    auth_prefix = rng.word(
        ["Authorization: Bearer ", "postgres://app:", "https://ci:", "the password is "]
    )
    url_prefix = rng.word(
        [
            "https://docs.",
            "see https://www.files.",
            "http://cdn.",
            "data:image/png;base64,",
        ]
    )
    column_name = f"concat({short_word}, {rng.word(['_id', '_no', 'Id', '_name'])}, {rng.digits(0, 1)})"
    prod_path = rng.word(_PRODUCTION_PATHS)
    any_path = rng.word(_PRODUCTION_PATHS + _TEST_PATHS)
    return [
        (1, assign_to(_SECRET_NAMES), token, any_path),
        (1, assign_to(_SECRET_NAMES), rng.either(weak_password, digest), prod_path),
        (1, f"{prose} || {auth_prefix}", rng.either(token, weak_password), prod_path),
        (
            1,
            rng.either(
                assign_to(_SECRET_NAMES), assign_to(_OTHER_NAMES + _HARMLESS_NAMES)
            ),
            credential,
            any_path,
        ),
        (1, assign_to(_SECRET_NAMES), strong_password, prod_path),
        (
            1,
            assign_to([f"your {name}" for name in _SECRET_NAMES]),
            rng.either(strong_password, token),
            prod_path,
        ),
        (1, prose, credential, any_path),
        (1, prose, rng.base62(32, 64), prod_path),
        (
            0,
            assign_to(_SECRET_NAMES),
            rng.either(rng.word(_PLACEHOLDERS), identifier),
            any_path,
        ),
        (0, rng.either(prose, assign_to(_SECRET_NAMES)), masked, any_path),
        (
            0,
            rng.either(prose, assign_to(_SECRET_NAMES + _OTHER_NAMES)),
            filler,
            any_path,
        ),
        (0, assign_to(_SECRET_NAMES), weak_password, rng.word(_TEST_PATHS)),
        (
            0,
            assign_to([f"for example {name}" for name in _SECRET_NAMES]),
            weak_password,
            any_path,
        ),
        (0, assign_to(_HARMLESS_NAMES), token, any_path),
        (0, assign_to(_OTHER_NAMES), rng.either(config_value, identifier), any_path),
        (0, rng.either(prose, assign_to(_OTHER_NAMES)), token, rng.word(_LOCK_PATHS)),
        (0, prose, rng.either(digest, identifier), any_path),
        (0, prose, plain_value, any_path),
        (
            0,
            f"{prose} || {url_prefix}",
            rng.either(token, f"'org/' || {identifier} || '/' || {token}"),
            any_path,
        ),
        (
            0,
            assign_to(["primary key", "FOREIGN KEY", "sort_key", "key"]),
            column_name,
            any_path,
        ),
        (
            0,
            assign_to(_SECRET_NAMES),
            rng.either(short_word, rng.phrase("' '", 3)),
            any_path,
        ),
    ]


def generate_example_findings(
    spark: SparkSession, n_per_scenario: int = EXAMPLES_PER_SCENARIO, seed: int = 0
) -> DataFrame:
    """Generate synthetic findings with `value`, `before`, `after`, `path` and `is_secret`. Output varies by `seed`."""
    rng = _RandomSqlBuilder(seed)
    scenarios = _build_scenarios(rng)
    label, before, value, path = (
        f"CASE id % {len(scenarios)} {' '.join(f'WHEN {i} THEN {sql}' for i, sql in enumerate(branches))} END"
        for branches in zip(*scenarios, strict=True)
    )
    after = "' ' || " + rng.phrase("' '", 3)
    fields = f"{value} AS value, right({before}, {CONTEXT_CHARACTERS}) AS before, {after} AS after"
    # Spark interprets expressions inside a lambda, which is much faster than codegen for so few rows.
    example = f"transform(array(id), id -> struct({fields}, {path} AS path, {label} = 1 AS is_secret))"
    return spark.range(0, n_per_scenario * len(scenarios), numPartitions=1).select(
        inline(expr(example))
    )
