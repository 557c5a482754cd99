"""Column expressions that clean and reconcile territory names.

Place names arrive in many spellings: with a legal suffix (`` kommun``,
`` stad``), in the genitive (``Ekbys kommun``), upper case, hyphenated,
padded with blanks.  Each sheet needs its own cleaner, so each is a separate
function with its word lists as arguments.  All are built-in expressions.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() sees it: ASCII controls
# \t \n \v \f \r, the separators \x1c-\x1f, next-line \x85 and every Unicode
# space or line/paragraph separator (no-break space included).  Spark's trim
# removes the ASCII space only.
WHITESPACE = r"[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]"

# Municipalities whose own name ends in "s"; the genitive rules must keep it.
PROTECTED_NAMES: tuple[str, ...] = (
    "Alingsås", "Bengtsfors", "Bollnäs", "Borås", "Degerfors", "Grums", "Hagfors",
    "Hofors", "Hällefors", "Höganäs", "Kramfors", "Munkfors", "Mönsterås",
    "Robertsfors", "Sotenäs", "Storfors", "Strängnäs", "Torsås", "Tranås",
    "Vännäs", "Västerås",
)
# Protected names that carry " stad" rather than " kommun" as their legal suffix.
CITY_SUFFIX_NAMES: tuple[str, ...] = ("Borås", "Västerås")

# Whole-value aliases for the plan and survey sheets.
PLAN_ALIASES: dict[str, str] = {
    "Falu kommun": "Falun",
    "Region Gotland (kommun)": "Gotland",
}
# Whole-value aliases for the political-rule sheet.
POLITICAL_ALIASES: dict[str, str] = {
    "Falu kommun": "Falun",
    "Region Gotland (kommun)": "Gotland",
    "Stockholms stad": "Stockholm",
}
# Alternative spellings in the cycle-path sheet.
CYCLE_PATH_ALIASES: dict[str, str] = {
    "Malung": "Malung-Sälen",
    "Upplands-Väsby": "Upplands Väsby",
}

# Legal suffixes, with and without a genitive s, anywhere in the text.
_SUFFIX_ANYWHERE = r"s? kommun|s? stad"
# The same, only at the very end of the text.
_SUFFIX_AT_END = r"(?:s kommun|s stad| kommun| stad)\z"
# Search labels may also end in English " municipality", in any case.
_LABEL_SUFFIX_AT_END = r"(?i)(?:s kommun|s stad| kommun| stad| municipality)\z"


def strip_ws(text: Column) -> Column:
    """Trim Unicode white space at both ends (``str.strip``)."""
    return F.regexp_replace(text, rf"\A{WHITESPACE}+|{WHITESPACE}+\z", "")


def _alias_lookup(text: Column, aliases: Mapping[str, str]) -> Column:
    """The alias for a whole value, or null when it has none."""
    if not aliases:
        return F.lit(None).cast("string")
    pairs: list[Column] = []
    for raw, target in aliases.items():
        pairs.extend([F.lit(raw), F.lit(target)])
    return F.create_map(*pairs)[text]


def apply_aliases(text: Column, aliases: Mapping[str, str] = CYCLE_PATH_ALIASES) -> Column:
    """Replace a value that equals an alias exactly; leave anything else unchanged."""
    return F.coalesce(_alias_lookup(text, aliases), text)


def canonical_name(text: Column,
                   aliases: Mapping[str, str] = PLAN_ALIASES,
                   protected: Iterable[str] = PROTECTED_NAMES,
                   city_names: Iterable[str] = CITY_SUFFIX_NAMES) -> Column:
    """Canonical municipality name for the plan and survey sheets.

    Trim, apply whole-value aliases, drop the legal suffix of a protected name,
    then remove every `` kommun``, `` stad``, ``s kommun`` or ``s stad``
    (leftmost first), so ``Ekbys kommun`` becomes ``Ekby``.
    """
    city = set(city_names)
    protected_full = [f"{n} stad" if n in city else f"{n} kommun" for n in protected]
    trimmed = strip_ws(text)
    aliased = _alias_lookup(trimmed, aliases)
    return (
        F.when(aliased.isNotNull(), aliased)
        .when(trimmed.isin(protected_full), F.regexp_replace(trimmed, r" (?:kommun|stad)\z", ""))
        .otherwise(F.regexp_replace(trimmed, _SUFFIX_ANYWHERE, ""))
    )


def canonical_name_genitive(text: Column,
                            aliases: Mapping[str, str] = POLITICAL_ALIASES,
                            protected: Iterable[str] = PROTECTED_NAMES) -> Column:
    """Canonical municipality name for the political-rule sheet.

    No trimming.  Apply whole-value aliases; otherwise remove every
    `` kommun`` and then every `` stad``, and drop one final ``s`` unless the
    result is a protected name.
    """
    aliased = _alias_lookup(text, aliases)
    bare = F.regexp_replace(F.regexp_replace(text, " kommun", ""), " stad", "")
    dropped = F.when(bare.endswith("s") & ~bare.isin(list(protected)),
                     bare.substr(F.lit(1), F.length(bare) - 1)).otherwise(bare)
    return F.when(aliased.isNotNull(), aliased).otherwise(dropped)


def normalize_label(text: Column) -> Column:
    """Search label prepared for exact comparison.

    Trim, remove one trailing municipality suffix in any case (the earliest
    starting match, so ``Ekbys kommun`` gives ``Ekby``), trim again.
    """
    return strip_ws(F.regexp_replace(strip_ws(text), _LABEL_SUFFIX_AT_END, ""))


def strip_suffix(text: Column) -> Column:
    """A name without one trailing legal suffix (case-sensitive), then trimmed."""
    return strip_ws(F.regexp_replace(text, _SUFFIX_AT_END, ""))


def title_case_name(text: Column) -> Column:
    """Display case: ``DALS-ED`` becomes ``Dals-Ed``, ``MALUNG-SÄLEN`` ``Malung-Sälen``.

    Trims, then upper-cases a letter at the start or right after any
    non-letter and lower-cases every other letter.  Spark's ``initcap`` only
    starts words at white space, so the text is first split after every
    non-letter and each piece is capitalised on its own.
    """
    pieces = F.split(strip_ws(text), r"(?<=\P{L})")
    return F.array_join(F.transform(pieces, lambda piece: F.initcap(piece)), "")


def region_display_name(text: Column) -> Column:
    """Region display name: title case, but a final `` Län`` stays lower case."""
    return F.regexp_replace(title_case_name(text), r" Län\z", " län")


def code_prefix(label: Column) -> Column:
    """The leading run of digits of a ``<code> <name>`` label, null if none."""
    code = F.regexp_extract(label, r"\A([0-9]+)", 1)
    return F.when(code != "", code)


def strip_code_prefix(label: Column) -> Column:
    """A ``<code> <name>`` label without its leading digits and the space after them."""
    return F.regexp_replace(label, r"\A[0-9]+ ?", "")


def blank_to_null(text: Column) -> Column:
    """An empty string becomes null; anything else, white space included, is kept."""
    return F.when(text != "", text)


def split_list(text: Column) -> Column:
    """Split on commas, trim each piece, drop empty pieces; null gives ``[]``."""
    pieces = F.transform(F.split(text, ","), lambda piece: strip_ws(piece))
    kept = F.filter(pieces, lambda piece: piece != "")
    return F.coalesce(kept, F.array().cast("array<string>"))
