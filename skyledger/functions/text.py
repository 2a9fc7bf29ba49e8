"""Normalize station identifiers and catalog text for comparison."""

import unicodedata
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    collate,
    concat,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    rtrim,
    translate,
    upper,
    when,
)

COLLATION_SETTING = "spark.skyledger.catalog.collation"

_ALPHABET_CODE_POINT_LIMIT = 0x2000


def _base_letters() -> dict[str, str]:
    """Map each accented lowercase letter to its unaccented base letter."""
    letters = filter(str.islower, map(chr, range(_ALPHABET_CODE_POINT_LIMIT)))
    base_by_letter = {
        letter: unicodedata.normalize("NFD", letter)[0] for letter in letters
    }
    # Sigma has a second lowercase form, which `lower` uses at the end of a word.
    base_by_letter["ς"] = "σ"
    return {letter: base for letter, base in base_by_letter.items() if letter != base}


_BASE_LETTERS = _base_letters()


def clean_wsi(wsi: Column | str) -> Column:
    """Remove the spurious spaces that WSIs contain in metadata snapshots."""
    return replace(wsi, lit(" "))


def _is_ascii(text: Column) -> Column:
    """Check whether text is ASCII. Nearly all keys are and can skip Unicode case tables, which take seconds to load."""
    return octet_length(text) == length(text)


def station_key(wsi: Column | str) -> Column:
    """Normalize a WSI into a join key by uppercasing it and trimming trailing spaces."""
    wsi = rtrim(wsi)
    return when(
        _is_ascii(wsi), translate(wsi, ascii_lowercase, ascii_uppercase)
    ).otherwise(upper(wsi))


def catalog_key(text: Column | str) -> Column:
    """Build the catalog's comparison and sort key, ignoring case, accents and trailing spaces.

    By default the key is a plain string with accents stripped by Unicode decomposition. If the session's
    `spark.skyledger.catalog.collation` is set to an ICU collation, the key uses that collation instead.
    `UNICODE_CI_AI` also equates `ø` with `o`, `ł` with `l` and `ß` with `ss`; `cs_CI_AI` uses Czech sort order.
    """
    text = rtrim(text)
    if collation := SparkSession.active().conf.get(COLLATION_SETTING, None):
        return collate(text, collation)
    unaccented = translate(
        lower(text), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return when(
        _is_ascii(text), translate(text, ascii_uppercase, ascii_lowercase)
    ).otherwise(regexp_replace(unaccented, r"\p{Mn}", ""))


def measurement_label(name: Column | str, unit: Column | str) -> Column:
    """Format a label as `name [unit]`, returning null if either input is null."""
    return concat(name, lit(" ["), unit, lit("]"))
