"""Street name normalization for matching different spellings of the same street."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented uppercase letters and their ASCII equivalents.
_ACCENTED_CHARS = "ÀÁÂÄÇČÈÉÊËÌÍÎÏÒÓÔÖŠÙÚÛÜŽ"
_UNACCENTED_CHARS = "AAAACCEEEEIIIIOOOOSUUUUZ"

# Street types, titles and other common words, mapped to their abbreviations.
_ABBREVIATIONS = {
    "BORGO": ("BGO",),
    "CARDINALE": ("CARD",),
    "CAVALIERE": ("CAV",),
    "COMUNALE": ("COMLE",),
    "CONTRADA": ("CDA", "CONTR"),
    "CORSO": ("CSO",),
    "DOTTOR": ("DOTT",),
    "FRATELLI": ("FLLI",),
    "FRAZIONE": ("FRAZ",),
    "GENERALE": ("GEN", "GENLE"),
    "LARGO": ("LGO",),
    "LOCALITA": ("LOC",),
    "MONSIGNOR": ("MONS",),
    "MONTE": ("MTE",),
    "NAZIONALE": ("NAZ", "NAZLE"),
    "PIAZZA": ("PZA", "PZZA"),
    "PIAZZALE": ("PLE", "PZLE"),
    "PONTE": ("PTE",),
    "PORTA": ("PTA",),
    "PROFESSOR": ("PROF",),
    "PROVINCIALE": ("PROV", "PROVLE"),
    "SANTA": ("STA",),
    "STRADA": ("STR",),
    "TRAVERSA": ("TRAV",),
    "VIALE": ("VLE",),
    "VICOLO": ("VIC", "VLO"),
}
# These letters abbreviate a street type only at the start of a name; elsewhere they are initials.
_STREET_TYPE_INITIALS = {"P": "PIAZZA", "V": "VIA"}

# Street types in the country's other languages: German, French, Ladin and Slovene.
_FOREIGN_STREET_TYPE_PATTERN = (
    r"(?:ALLEE|GASSE|PLATZ|STEIG|STRASSE|WEG"
    r"|\b(?:AVENUE|CHEMIN|PLACE|ROUTE|RUE|PLAZA|STR[EË]DA|CESTA|TRG|ULICA))\b"
)

# Numbering tokens: digits, Roman numerals up to 39, and single letters.
_NUMBERING_PATTERN = r"[0-9]+|\b(?:(?=[IVX])X{0,3}(?:IX|IV|V?I{0,3})(?<=[IVX])|\p{L})\b"

_MAX_GIVEN_NAMES = 3


def split_multilingual_name(name: Column) -> Column:
    """All parts of a name that is given in several languages, such as ``VIA LUNGA / LANGGASSE``.

    A slash next to a digit or ahead of a single letter is part of a number and separates nothing.
    A dash separates only if the name has a foreign kind of street: mostly it joins the two ends of
    a road, or a street and its branch.
    """
    slash = r"(?<![0-9])/(?= *\p{L}\S)"
    is_foreign = F.upper(name).rlike(_FOREIGN_STREET_TYPE_PATTERN)
    return F.when(is_foreign, F.split(name, f"{slash}| - ")).otherwise(
        F.split(name, slash)
    )


def spelling(name: Column) -> Column:
    """Normalize a name to single-spaced, unaccented uppercase words and expand abbreviations."""
    unaccented = F.translate(F.upper(name), _ACCENTED_CHARS, _UNACCENTED_CHARS)
    suffixes = "DA|GO|LE|LLI|LO|SO|TA|TE|ZA|ZLE|ZZA"
    cleaned = F.regexp_replace(
        unaccented, rf"\b([BCFLMPSV]|COM|GEN|NAZ|PROV)\.({suffixes})\b", "$1$2"
    )
    expansions = _map_literal(
        {abbr: word for word, abbrs in _ABBREVIATIONS.items() for abbr in abbrs}
    )

    def expand_abbreviation(word: Column, index: Column) -> Column:
        return F.coalesce(
            F.when(index == 0, _map_literal(_STREET_TYPE_INITIALS)[word]),
            expansions[word],
            word,
        )

    words = F.regexp_extract_all(cleaned, F.lit(r"[\p{L}0-9]+"), 0)
    return F.array_join(F.transform(words, expand_abbreviation), " ")


def sort_words(normalized_name: Column | str) -> Column:
    """Sort the words of a normalized name alphabetically for order-insensitive matching."""
    return F.array_join(F.sort_array(F.split(normalized_name, " ")), " ")


def initial_variants(words: Column) -> Column:
    """Generate name variants with one to three candidate given names abbreviated to initials.

    Given names may follow the first word, precede the last word, or end the name. The first word,
    at least one other word, and all numbering tokens are left unabbreviated.
    """
    num_words = F.size(words)

    def build_variant(start: Column | int, count: int) -> Column:
        def abbreviate(word: Column, index: Column) -> Column:
            is_given_name = index.between(start, start + count - 1) & ~word.rlike(
                _NUMBERING_PATTERN
            )
            return F.when(is_given_name, F.substring(word, 1, 1)).otherwise(word)

        return F.when(
            num_words >= count + 2, F.array_join(F.transform(words, abbreviate), " ")
        )

    counts = range(1, _MAX_GIVEN_NAMES + 1)
    variants = (
        build_variant(start, n)
        for n in counts
        for start in (1, num_words - 1 - n, num_words - n)
    )
    return F.array_distinct(F.array_compact(F.array(*variants)))


def extract_numbering(normalized_name: Column | str) -> Column:
    """Return sorted numbering tokens, which distinguish ``TRAVERSA II`` from ``TRAVERSA III``."""
    return F.sort_array(
        F.regexp_extract_all(normalized_name, F.lit(_NUMBERING_PATTERN), 0)
    )


def _map_literal(entries: dict[str, str]) -> Column:
    return F.map_from_arrays(F.lit(list(entries)), F.lit(list(entries.values())))
