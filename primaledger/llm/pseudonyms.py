"""Format-preserving pseudonymisation of PII with a keyed Feistel network.

Each value that passes validation is encoded as an array of mixed-radix digits. Every round shifts half of the
digits by a keyed SHA-256 hash of the other half. The result is a permutation within the format, so equal values get
the same pseudonym across documents and distinct values never collide, without a lookup table or a shuffle.
Only built-in Spark functions are used.

This is not anonymisation: anyone with the key can test guessed values. The network is not a certified cipher.
"""

import hashlib
from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import DataFrame

from primaledger.llm.expressions import let, pack_row, unpack_row
from primaledger.operators.rows import with_columns_evaluated_once

FEISTEL_ROUNDS = 10
# Each attempt succeeds with probability at least 2/5, so fewer than 1 in 10 ** 20 dates exhaust all attempts.
MAX_DATE_ATTEMPTS = 100
# Country codes from the IBAN registry, keyed by IBAN length.
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

# Takes SQL expressions for the digit and radix arrays, and returns SQL for the permuted digits.
PermuteFn = Callable[[str, str], str]


class ValueFormat(NamedTuple):
    """One text format for a ``kind`` of value. ``is_valid`` and ``pseudonym`` give SQL over the matched ``value``."""

    kind: str
    pattern: str
    is_valid: str
    pseudonym: Callable[[PermuteFn], str]


def feistel_sql(key: str, digits: str, radices: str) -> str:
    """Build SQL to permute an array of ``digits``, each less than its entry in ``radices``. ``key`` is hexadecimal."""
    fixed_half = "array_join(filter(state, (d, i) -> (i + turn) % 2 = 1), ',')"
    round_hash = f"sha2(concat_ws(':', '{key}', turn, size(state), {fixed_half}), 256)"
    shifted = "transform(state, (d, i) -> IF((i + turn) % 2 = 1, d, (d + pmod(xxhash64(pad, i), radix[i])) % radix[i]))"
    initial_state = f"transform({digits}, d -> try_cast(d AS bigint))"
    round_sql = let("pad", round_hash, shifted)
    return let(
        "radix",
        radices,
        f"aggregate(sequence(1, {FEISTEL_ROUNDS}), {initial_state}, (state, turn) -> {round_sql})",
    )


def _extract_matches_sql(pattern: str, text: str = "value") -> str:
    return f"regexp_extract_all({text}, r'{pattern}', 0)"


def _replace_matches_sql(pattern: str, replacements: str, text: str = "value") -> str:
    """Build SQL to replace the matches of ``pattern`` in ``text``, in order, with the elements of an array."""
    gaps = f"split({text}, r'{pattern}')"
    return f"array_join(zip_with({gaps}, {replacements}, (gap, new) -> concat_ws('', gap, new)), '')"


_DIGITS = f"transform({_extract_matches_sql('[0-9]')}, d -> bigint(d))"
_NUMBERS = f"transform({_extract_matches_sql('[0-9]+')}, n -> bigint(n))"
_ALPHANUMERIC = r"[\p{L}\p{N}]"
_ALPHABETS = ("09", "az", "AZ", "àö", "øÿ", "ÀÖ", "Øß")


def _pseudonymise_characters(
    permute: PermuteFn, text: str, alphabets: Collection[str] = _ALPHABETS
) -> str:
    """Permute each letter or digit within its inclusive ``alphabets`` range, or else its block of 16 code points."""
    branches = [
        f"WHEN c BETWEEN '{lo}' AND '{hi}' THEN array({ord(lo)}, {ord(hi) - ord(lo) + 1})"
        for lo, hi in alphabets
    ]
    ranges = f"transform(chars, c -> CASE {' '.join(branches)} ELSE array(ascii(c) - ascii(c) % 16, 16) END)"
    permuted = permute(
        "zip_with(chars, ranges, (c, r) -> ascii(c) - r[0])",
        "transform(ranges, r -> r[1])",
    )
    decoded = f"zip_with({permuted}, ranges, (d, r) -> decode(unhex(lpad(hex(r[0] + d), 8, '0')), 'UTF-32'))"
    replacements = let(
        "chars",
        _extract_matches_sql(_ALPHANUMERIC, "part"),
        let("ranges", ranges, decoded),
    )
    return let("part", text, _replace_matches_sql(_ALPHANUMERIC, replacements, "part"))


def _replace_between_sql(
    prefix_pattern: str, suffix_pattern: str, replace: Callable[[str], str]
) -> str:
    """Build SQL to apply ``replace`` to the part of ``value`` between the prefix and suffix patterns."""
    prefix, infix, suffix = (
        f"regexp_extract(value, r'^({prefix_pattern})(.*?)({suffix_pattern})$', {group})"
        for group in (1, 2, 3)
    )
    return f"concat({prefix}, {replace(infix)}, {suffix})"


def _luhn_remainder_sql(digits: str) -> str:
    weighted = f"transform(reverse({digits}), (d, i) -> IF(i % 2 = 0, d, 2 * d % 10 + d DIV 5))"
    return f"aggregate({weighted}, 0L, (a, b) -> a + b) % 10"


def _pseudonymise_card(permute: PermuteFn) -> str:
    """Permute a card number, preserving its first digit (the network) and its Luhn remainder, even if invalid."""
    permuted = permute(
        "slice(digits, 2, size(digits) - 2)", "array_repeat(10, size(digits) - 2)"
    )
    check_digit = f"pmod({_luhn_remainder_sql('digits')} - {_luhn_remainder_sql('array_append(body, 0L)')}, 10)"
    card_digits = let(
        "body",
        f"array_prepend({permuted}, digits[0])",
        f"array_append(body, {check_digit})",
    )
    return let("digits", _DIGITS, _replace_matches_sql("[0-9]", card_digits))


def _iban_remainder_sql(iban: str) -> str:
    rotated = _extract_matches_sql(
        "[0-9A-Z]", f"concat(substr({iban}, 5), left({iban}, 4))"
    )
    return f"aggregate({rotated}, 0, (r, c) -> (r * IF(c > '9', 100, 10) + int(conv(c, 36, 10))) % 97)"


def _pseudonymise_iban(permute: PermuteFn) -> str:
    without_checksum = f"concat(left(value, 2), '00', {_pseudonymise_characters(permute, 'substr(value, 5)')})"
    return let(
        "iban",
        without_checksum,
        f"overlay(iban PLACING lpad(string(98 - {_iban_remainder_sql('iban')}), 2, '0') FROM 3)",
    )


def _pseudonymise_ipv4(permute: PermuteFn) -> str:
    """Permute an IPv4 address, preserving the number of digits in each octet."""
    lower_bound = "IF(n < 10, 0, IF(n < 100, 10, 100))"
    radix = "IF(n < 10, 10, IF(n < 100, 90, 156))"
    permuted = permute(
        f"transform(octets, n -> n - {lower_bound})", f"transform(octets, n -> {radix})"
    )
    return let(
        "octets",
        _NUMBERS,
        f"array_join(zip_with({permuted}, octets, (d, n) -> d + {lower_bound}), '.')",
    )


def _pseudonymise_ssn(permute: PermuteFn) -> str:
    """Permute an SSN within the valid ranges: areas 1 to 899 except 666, and non-zero group and serial numbers."""
    permuted = permute(
        "array(n[0] - IF(n[0] > 666, 2, 1), n[1] - 1, n[2] - 1)", "array(898, 99, 9999)"
    )
    formatted = "format_string('%03d-%02d-%04d', p[0] + IF(p[0] >= 665, 2, 1), p[1] + 1, p[2] + 1)"
    return let("n", _NUMBERS, let("p", permuted, formatted))


def _make_date_format(pattern: str, date_format: str) -> ValueFormat:
    """Create a format that permutes dates over the 17 * 4297 days from 1900 to 2099, consistently across formats.

    A slash-separated date is only recognisable as month-first when its day is after the 12th. To preserve this,
    cycle walking reapplies the network until the old and new days are on the same side of the 12th. The result is
    still a permutation.
    """
    parsed = f"try_to_date(value, '{date_format}')"

    def pseudonymise_date(permute: PermuteFn) -> str:
        permuted = permute("array(day_no DIV 4297, day_no % 4297)", "array(17, 4297)")
        permuted_date = let(
            "p", permuted, "date_add(DATE '1900-01-01', int(p[0] * 4297 + p[1]))"
        )
        next_date = let(
            "day_no", "datediff(coalesce(new, old), DATE '1900-01-01')", permuted_date
        )
        cycle_walk_step = (
            f"(new, attempt) -> IF((day(new) > 12) = (day(old) > 12), new, {next_date})"
        )
        final_date = let(
            "old",
            parsed,
            f"aggregate(sequence(1, {MAX_DATE_ATTEMPTS}), date(NULL), {cycle_walk_step})",
        )
        return f"date_format({final_date}, '{date_format}')"

    return ValueFormat(
        "date", rf"{pattern}(?![0-9])", f"{parsed} IS NOT NULL", pseudonymise_date
    )


def _make_infix_pseudonymiser(
    prefix: str, suffix: str = "", alphabets: Collection[str] = _ALPHABETS
) -> Callable[[PermuteFn], str]:
    return lambda permute: _replace_between_sql(
        prefix,
        suffix,
        lambda infix: _pseudonymise_characters(permute, infix, alphabets),
    )


def _with_number_boundaries(pattern: str) -> str:
    """Add lookarounds so that ``pattern`` does not match part of a word or of a longer dotted number."""
    return rf"(?<![0-9]\.)(?:{pattern})(?!{_ALPHANUMERIC}|\.[0-9])"


_YEAR = "(?:19|20)[0-9]{2}"
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_SHORT_MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
# Match a space-separated IBAN only up to its country's length, even if more capitals or digits follow.
_GROUPED_IBAN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[0-9A-Z]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
)
# Skip a year followed by four more groups: a match starting at the year would pass the Luhn check 10% of the time.
_GROUPED_CARD = "|".join(
    f"(?!{_YEAR}(?:{sep}[0-9]{{4}}){{4}})[0-9]{{4}}(?:{sep}[0-9]{{4}}){{3}}"
    for sep in " -"
)
_HEXADECIMAL = ("09", "af", "AF")
_HEXTETS = "[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4})"
_CREDENTIAL_PREFIX = r"(?i:password|passwd|secret|token|api[_-]?key|access[_-]?key)(?: ?= ?|[\x22\x27]?: ?)[\x22\x27]?"
# To exclude variable names, a secret must contain a digit, be quoted, or be a single word directly after "=".
_NOT_IDENTIFIER_SQL = r"value RLIKE r'[0-9]|[\x22\x27][\w/+-]+$|\w=[A-Za-z/+-]+$'"
_KEY_PREFIX = "AKIA|ASIA|gh[pousr]_"

FORMATS = (
    ValueFormat(
        "email",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
        "length(value) <= 254",
        _make_infix_pseudonymiser("", r"\.\p{L}+"),
    ),
    ValueFormat(
        "secret",
        rf"{_CREDENTIAL_PREFIX}[0-9A-Fa-f]{{16,}}+(?![\w/+-])",
        "true",
        _make_infix_pseudonymiser(_CREDENTIAL_PREFIX, "", _HEXADECIMAL),
    ),
    ValueFormat(
        "secret",
        rf"{_CREDENTIAL_PREFIX}[\w/+-]{{8,}}+",
        _NOT_IDENTIFIER_SQL,
        _make_infix_pseudonymiser(_CREDENTIAL_PREFIX),
    ),
    ValueFormat(
        "secret",
        "(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}",
        "true",
        _make_infix_pseudonymiser(_KEY_PREFIX),
    ),
    ValueFormat(
        "iban",
        _with_number_boundaries(
            f"(?=[A-Z]{{2}}[0-9]{{2}})(?:[0-9A-Z]{{15,34}}|{_GROUPED_IBAN})"
        ),
        f"{_iban_remainder_sql('value')} = 1",
        _pseudonymise_iban,
    ),
    ValueFormat(
        "card",
        _with_number_boundaries(
            f"(?=[0-9]{{4}})(?:[0-9]{{13,19}}|{_GROUPED_CARD}|[0-9]{{4}}[ -][0-9]{{6}}[ -][0-9]{{4,5}})"
        ),
        f"{_luhn_remainder_sql(_DIGITS)} = 0",
        _pseudonymise_card,
    ),
    # Mistyped card numbers and account numbers are as sensitive as valid card numbers.
    ValueFormat(
        "account",
        _with_number_boundaries("[0-9]{16}"),
        f"{_luhn_remainder_sql(_DIGITS)} != 0",
        _pseudonymise_card,
    ),
    ValueFormat(
        "ssn",
        _with_number_boundaries("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        "value NOT RLIKE '^(000|666|9)|-00-|0000$'",
        _pseudonymise_ssn,
    ),
    ValueFormat(
        "phone",
        _with_number_boundaries(
            r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?[0-9]{3}[ .-]|[0-9]{3}[ -][0-9]{3}-|[0-9]{3}\.[0-9]{3}\.)[0-9]{4}"
        ),
        "true",
        _make_infix_pseudonymiser(r"(?:\+1)?"),
    ),
    ValueFormat(
        "phone",
        _with_number_boundaries(
            "[2-9][0-9]{2} [2-9][0-9]{2} [0-9]{4}(?!(?: [0-9]{4}){3}(?! [0-9]))"
        ),
        "true",
        _make_infix_pseudonymiser(""),
    ),
    ValueFormat(
        "phone",
        _with_number_boundaries(
            r"\+[1-9](?:[ ()-]{0,2}[0-9]){7,14}(?![/-]\d|(?<= \d{3}) \d{3}[ -]\d{4})"
        ),
        "true",
        _make_infix_pseudonymiser(r"\+(?:[17]|[0-9]{1,2})"),
    ),
    ValueFormat(
        "ip",
        _with_number_boundaries(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"),
        rf"array_max({_NUMBERS}) < 256 AND value NOT RLIKE r'\b0[0-9]'",
        _pseudonymise_ipv4,
    ),
    ValueFormat(
        "ip",
        _with_number_boundaries(
            f"{_HEXTETS}{{7}}|{_HEXTETS}{{0,5}}::{_HEXTETS}{{0,5}}"
        ),
        "regexp_count(value, '[0-9]') >= 3",
        _make_infix_pseudonymiser("", "", _HEXADECIMAL),
    ),
    _make_date_format(f"{_YEAR}-[0-9]{{2}}-[0-9]{{2}}", "yyyy-MM-dd"),
    _make_date_format(f"[0-9]{{2}}/[0-9]{{2}}/{_YEAR}", "dd/MM/yyyy"),
    _make_date_format(f"[0-9]{{2}}/[0-9]{{2}}/{_YEAR}", "MM/dd/yyyy"),
    _make_date_format(f"[0-9]{{1,2}}/[0-9]{{1,2}}/{_YEAR}", "d/M/yyyy"),
    _make_date_format(f"[0-9]{{1,2}}/[0-9]{{1,2}}/{_YEAR}", "M/d/yyyy"),
    _make_date_format(rf"[0-9]{{2}}\.[0-9]{{2}}\.{_YEAR}", "dd.MM.yyyy"),
    _make_date_format(f"[0-9]{{1,2}} {_MONTH} {_YEAR}", "d MMMM yyyy"),
    _make_date_format(f"{_MONTH} [0-9]{{1,2}}, {_YEAR}", "MMMM d, yyyy"),
    _make_date_format(f"[0-9]{{1,2}} {_SHORT_MONTH} {_YEAR}", "d MMM yyyy"),
    _make_date_format(f"{_SHORT_MONTH} [0-9]{{1,2}}, {_YEAR}", "MMM d, yyyy"),
)
KINDS = tuple(dict.fromkeys(fmt.kind for fmt in FORMATS))

# Every format contains a match for this pattern and none spans lines, so this cheap check skips most lines.
_PREFILTER_PATTERN = "r'[0-9@=:_]|A[KS]IA'"


def _pseudonymise_line(combined_pattern: str, replacement_sql: str) -> str:
    """Build SQL for a struct of the pseudonymised ``line`` and the replacements made, in ``found``.

    The line is split at every candidate start position, including those inside an earlier match, so that an invalid
    match cannot hide a valid value. When valid values overlap, the leftmost is replaced.
    """
    start_pattern = f"(?<!{_ALPHANUMERIC})(?=({combined_pattern}))"
    matches = f"regexp_extract_all(' ' || line, r'{start_pattern}', 1)"
    candidates = f"transform({matches}, (value, n) -> struct({replacement_sql} AS new, value, pieces[n + 1] AS piece))"

    # Count each piece's leading characters consumed by an earlier value. Strings append faster than arrays.
    should_replace = "used = 0 AND place.new IS NOT NULL"
    replaced_length = f"IF({should_replace}, length(place.value), used)"
    carry = let(
        "used",
        "int(substring_index(counts, ',', -1))",
        f"greatest({replaced_length} - length(place.piece), 0)",
    )
    counts_csv = (
        f"aggregate(candidates, '0', (counts, place) -> concat(counts, ',', {carry}))"
    )
    consumed_counts = (
        f"CAST(slice(split({counts_csv}, ','), 1, size(candidates)) AS array<int>)"
    )

    step = f"struct(IF({should_replace}, place.new, NULL) AS new, substr(place.piece, {replaced_length} + 1) AS rest)"
    text = "concat_ws('', substr(pieces[0], 2), transform(steps, at -> concat_ws('', at.new.pseudonym, at.rest)))"
    result = f"named_struct('line', {text}, 'found', filter(steps.new, new -> new IS NOT NULL))"
    rewrite_sql = let(
        "steps",
        f"zip_with(candidates, {consumed_counts}, (place, used) -> {step})",
        result,
    )
    return let(
        "pieces",
        f"split(' ' || line, r'{start_pattern}')",
        let("candidates", candidates, rewrite_sql),
    )


def pseudonymise(
    docs: DataFrame, key: str, kinds: Collection[str] = KINDS
) -> DataFrame:
    """Replace valid values of the given ``kinds`` in ``text``, and list the replacements in order in ``pseudonyms``.

    Each entry holds the ``kind`` and ``pseudonym``, never the original value. Values that fail validation are left
    unchanged. Slash-separated dates are parsed day-first, falling back to month-first. Each row's full text is
    processed independently, so duplicate rows are preserved. Null and empty texts are returned unchanged with an
    empty list, and empty input gives empty output. Other columns are preserved, except an existing ``pseudonyms``.
    The query plan contains a value derived from ``key``, so protect Spark's event logs as you would the key.
    """
    if not key or not kinds or set(kinds) - set(KINDS):
        raise ValueError(
            f"A key and some of these kinds are needed: {', '.join(KINDS)}"
        )
    formats = [fmt for fmt in FORMATS if fmt.kind in kinds]

    def build_when_clause(fmt: ValueFormat) -> str:
        derived_key = hashlib.sha256(f"{fmt.kind}:{key}".encode()).hexdigest()
        pseudonym = fmt.pseudonym(
            lambda digits, radices: feistel_sql(derived_key, digits, radices)
        )
        is_valid_match = (
            f"IF(value RLIKE r'^(?:{fmt.pattern})$', {fmt.is_valid}, false)"
        )
        return f"WHEN {is_valid_match} THEN named_struct('kind', '{fmt.kind}', 'pseudonym', {pseudonym})"

    combined_pattern = "|".join(dict.fromkeys(fmt.pattern for fmt in formats))
    replacement_sql = f"CASE {' '.join(map(build_when_clause, formats))} END"
    passthrough_sql = "named_struct('line', line, 'found', array())"
    line_sql = f"IF(line RLIKE {_PREFILTER_PATTERN}, {_pseudonymise_line(combined_pattern, replacement_sql)}, {passthrough_sql})"
    lines = with_columns_evaluated_once(
        pack_row(docs, "text"),
        lines=rf"transform(split(text, '\n'), line -> {line_sql})",
    )
    results = lines.selectExpr(
        "row",
        r"array_join(lines.line, '\n') AS text",
        "coalesce(flatten(lines.found), array()) AS pseudonyms",
    )
    return unpack_row(results, "text", "pseudonyms")
