"""Candidate secret detection and feature extraction for the secret classifier."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    char_length,
    coalesce,
    concat_ws,
    get,
    greatest,
    least,
    left,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from skyledger.llm.columns import let, exclusive_prefix_sums

CONTEXT_CHARACTERS = 48

# Prefix patterns for well-known credential formats.
FORMATS = {
    "private_key": r"-----BEGIN",
    "cloud_access_key": r"(?:AKIA|ASIA)[A-Z0-9]{16}$|AIza[\w-]{35}",
    "service_token": r"gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-\w{20}|npm_\w{36}",
    "web_token": r"eyJ[\w-]+\.",
}
# Keywords that indicate secrets, non-secret opaque values, and placeholders.
SECRET_WORDS = "password passwd passphrase pass pwd secret token key credential credentials auth bearer".split()
HARMLESS_WORDS = """
    checksum commit digest etag fingerprint foreign hash id integrity md5 primary public revision sha sort uuid version
""".split()
PLACEHOLDER_WORDS = "changeme dummy example fake insert placeholder redacted replace sample todo xxxx your".split()
# Common words in source code and configuration files.
DICTIONARY = """
    access account admin api application base build cache change class client code config connection content
    context controller create current data default delete demo environ error event factory field file format
    from get handler header here host http image index input internal item license list load local login
    main manager message method model module name node none null number object option output package path
    private process property provider query read request resource response result server service session
    set setting source stream string system table test text the this time type update user value with write
""".split()


def _regex_alternation(words: list[str]) -> str:
    return "(?:" + "|".join(sorted(words, key=len, reverse=True)) + ")"


# Every quantifier below is possessive or tightly bounded, so scanning is linear in the text length.
_KEY_TYPE = r"[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
# A truncated key block is matched through its last long base64 line.
_PRIVATE_KEY = rf"-----BEGIN {_KEY_TYPE}(?:[^-]*+(?:-[^-]++){{0,8}}-----END {_KEY_TYPE}|(?:\s++[\w+/=]{{16,}}+)++)"
_SECRET_NAME = f"(?i:{_regex_alternation(SECRET_WORDS)})"
_ASSIGNMENT_OPERATOR = (
    r"""["']?(?:[ \t]{0,32}+(?:=>|:=|[=:])|>| is:?(?= ))[ \t]{0,32}+"""
)
_QUOTED_VALUE = r""""[^"\n]{6,}+(?=")|'[^'\n]{6,}+(?=')"""
# An unquoted value extends to the next whitespace or assignment, excluding trailing punctuation.
_PUNCTUATION = r".,;:?()\]#&@|"
_BARE_PART = (
    rf"""(?![&;,][\w ]{{1,32}}=[^=])[{_PUNCTUATION}]*+[^\s"'<>{_PUNCTUATION}]++"""
)
_BARE_VALUE = rf"""["']?(?=[^\s"'<>]{{6}})(?:{_BARE_PART})++"""
_SECRET_ASSIGNMENT = rf"(?={_ASSIGNMENT_OPERATOR})(?<={_SECRET_NAME}){_ASSIGNMENT_OPERATOR}(?:{_QUOTED_VALUE}|(?![\"']?-----BEGIN){_BARE_VALUE})"
_URL_PASSWORD = r"(?<=:)(?=[^\s/]{1,128}@)(?<=://[^\s/:]{0,64}:)[^\s/]{1,128}(?=@)"
_LONG_TOKEN = (
    r"(?<![\w+/-])(?=[\w+/-]{16})(?![A-Z]?[a-z]++(?![\w+/-]))[\w+/-]++(?:\.[\w-]{8,}+){0,2}"
    rf"(?:(?<!{_SECRET_NAME})={{1,2}}+(?!\w))?"
)
# Deliberately high recall: matches any value assigned to a secret-like name and any long token that is not a plain word.
CANDIDATE_PATTERN = "|".join(
    [_PRIVATE_KEY, _SECRET_ASSIGNMENT, _URL_PASSWORD, _LONG_TOKEN]
)


def find_candidates(text: Column) -> Column:
    """Return a struct of the n candidate `values` in `text` and the n + 1 `gaps` around them."""
    # The match for an assigned value includes the operator and opening quote, which belong to the preceding gap.
    assignment_prefix = rf"""^{_ASSIGNMENT_OPERATOR}["']?"""

    def with_gaps(matches: Column) -> Column:
        unmatched = when(size(matches) > 0, split(text, CANDIDATE_PATTERN)).otherwise(
            array(text)
        )
        gaps = zip_with(
            unmatched,
            matches,
            lambda gap, match: concat_ws(
                "", gap, regexp_extract(match, assignment_prefix, 0)
            ),
        )
        values = transform(
            matches, lambda match: regexp_replace(match, assignment_prefix, "")
        )
        return struct(values.alias("values"), gaps.alias("gaps"))

    return let(regexp_extract_all(text, lit(CANDIDATE_PATTERN), 0), with_gaps)


def to_findings(values: Column, gaps: Column) -> Column:
    """Return each candidate's `value`, zero-based `start` offset in code points, and `before` and `after` context."""

    def build_finding(gap_offset: Column, i: Column) -> Column:
        # A long name such as `service_secret_key` is itself a candidate, but is also context for the next one.
        before = concat_ws("", get(values, i - 1), gaps[i])
        return struct(
            values[i].alias("value"),
            (gap_offset + char_length(gaps[i])).alias("start"),
            right(before, lit(CONTEXT_CHARACTERS)).alias("before"),
            left(gaps[i + 1], lit(CONTEXT_CHARACTERS)).alias("after"),
        )

    span_lengths = transform(
        values, lambda value, i: char_length(gaps[i]) + char_length(value)
    )
    return transform(exclusive_prefix_sums(span_lengths), build_finding)


def detect_format(value: Column) -> Column:
    """Return the name of the credential format that `value` matches, or `other`."""
    format_matches = (
        when(value.rlike(f"^(?:{pattern})"), lit(name))
        for name, pattern in FORMATS.items()
    )
    return coalesce(*format_matches, lit("other"))


def extract_features(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    """Return a finding's feature vector as an array of doubles. Null inputs are treated as empty strings."""
    value, before, after, path = (
        coalesce(column, lit("")) for column in (value, before, after, path)
    )
    length = greatest(char_length(value), lit(1))

    def match_ratio(pattern: str) -> Column:
        return 1 - char_length(regexp_replace(value, pattern, "")) / length

    features = [
        length,
        # Character class transitions and composition.
        regexp_count(value, lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")) / length,
        match_ratio(r"(.)(?=\1)"),
        size(array_distinct(split(value, ""))) / least(length, lit(32)),
        match_ratio("[0-9]"),
        match_ratio("[A-Z]"),
        match_ratio("[0-9A-Fa-f]"),
        match_ratio("[^A-Za-z0-9]"),
        detect_format(value) != "other",
        # Dictionary coverage.
        match_ratio(
            "(?i)" + _regex_alternation(DICTIONARY + SECRET_WORDS + PLACEHOLDER_WORDS)
        ),
        value.rlike(rf"(?i){_regex_alternation(PLACEHOLDER_WORDS)}|^[$%<\[{{]"),
        # File path.
        path.rlike(
            r"(?i)(?<![a-z])(?:tests?|specs?|fixtures?|mocks?|examples?|docs?)(?![a-z])"
        ),
        path.rlike(r"(?i)(?:[.-]lock(?:\.json)?|\.sum|\.svg|\.map)$"),
        # Surrounding context.
        before.rlike(
            rf"""(?:{_SECRET_NAME}{_ASSIGNMENT_OPERATOR}|(?i:bearer)\s|://[^\s/:]*:)\s*["']?\z"""
        ),
        before.rlike(r"(?://[^\s?:]*|;base64,)\z"),
        before.rlike(
            rf"(?i)(?<![a-z]){_regex_alternation(HARMLESS_WORDS)}\d*(?:[ _-]?key)?\W{{1,6}}\z"
        ),
        concat_ws(" ", before, after).rlike(
            rf"(?i)(?<![a-z.@]){_regex_alternation(PLACEHOLDER_WORDS)}(?![a-z])"
        ),
    ]
    return array(*(feature.cast("double") for feature in features))
