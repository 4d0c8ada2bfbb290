"""Text cleaning and tokenising of post text.

``clean_text`` reproduces the cleaning used for topic extraction, as native
Spark expressions over the whole column:

1. ``tokenize_text``: drop white-space separated words starting with ``@`` or
   ``#``; lower-case; turn ASCII punctuation other than ``@`` and ``#``, the
   inverted question mark, and control or format characters into spaces; make
   separate tokens of ``@ # « » “ ” ‘ ’ „``; split ``cannot gimme gonna gotta
   lemme wanna`` after their third letter (as NLTK's word tokenizer does).
2. ``fold_ascii``: transliterate Latin, Greek and Cyrillic letters, ligatures,
   raised and full-width characters and typographic punctuation to ASCII, and drop
   accents written as marks of their own and pictographic symbols.  Other scripts
   are left as they are.
3. Drop noise tokens, stop words, single letters and tokens containing a
   digit, then join the rest with single spaces.  Stop words are matched after
   folding and are not folded themselves, so ``más`` survives as ``mas``.
"""

from __future__ import annotations

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from postgrain.functions.stopwords import default_stop_words

# Python's notion of white space: Unicode White_Space plus the separators \x1c-\x1f.
WHITESPACE = r"(?U)[\s\x1c-\x1f]+"

# Noise tokens removed from cleaned text, besides stop words and single letters.
NOISE_TOKENS = ("http", "www", "com", "ly", "bit", "u", "li", "ht", "’", "rt", "co",
                "...", "https", "'", '"', ",", " ", "", "gt")

# Characters that become spaces: ASCII punctuation except @ and #, ¿, and control and format characters.
_PUNCTUATION_CLASS = r"[\p{Punct}¿\p{Cc}\p{Cf}&&[^@#]]"

# Symbols the word tokenizer splits off as tokens of their own; ranges are matched faster than lists.
_SPLIT_SYMBOLS = "[@#«»‘-’“-„]"

# Words the word tokenizer splits after the third letter (can not, gon na, ...).
_CONTRACTIONS = r"(?i)\b(can(?=not\b)|gim(?=me\b)|gon(?=na\b)|got(?=ta\b)|lem(?=me\b)|wan(?=na(\s|$)))"

# Letters that Unicode decomposition does not reduce to ASCII, with their
# transliterations.
_EXTRA_LETTERS = {
    "ß": "ss", "ẞ": "SS", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE",
    "ø": "o", "Ø": "O", "đ": "d", "Đ": "D", "ð": "d", "Ð": "D", "þ": "th", "Þ": "Th",
    "ł": "l", "Ł": "L", "ħ": "h", "Ħ": "H", "ı": "i", "ŧ": "t", "Ŧ": "T",
    "ŋ": "ng", "Ŋ": "NG", "ĸ": "q",
}

# Typographic punctuation and its ASCII form.
_PUNCTUATION_FOLDS = {
    "‘": "'", "’": "'", "‚": "'", "‛": "'", "“": '"', "”": '"', "„": '"', "‟": '"',
    "…": "...", "–": "-", "—": "-", "«": "<<", "»": ">>", "¡": "!", "¿": "?",
}

# Letters of other scripts in alphabetical order, with their transliterations.
_GREEK = ("α a β b γ g δ d ε e ζ z η e θ th ι i κ k λ l μ m ν n ξ x ο o π p ρ r σ s ς s τ t υ u φ ph χ kh ψ ps ω o").split()
_CYRILLIC = ("а a б b в v г g д d е e ж zh з z и i к k л l м m н n о o п p р r с s т t у u ф f х kh ц ts ч ch ш sh "
             "щ shch ы y э e ю iu я ia ђ dj є ie і i ј j љ lj њ nj ћ c џ dz ґ g").split()

# Pictographic and modifier symbols and emoji joiners, removed when folding.
_DROPPED_SYMBOLS = r"[\p{So}\p{Sk}\x{FE0E}\x{FE0F}\x{200D}]"


def _latin_folds() -> dict[str, str]:
    """Fold table built from Unicode decomposition: Latin letters, raised and lowered
    characters, letter-like symbols, ligatures and full-width forms."""
    folds = {}
    blocks = ((0x00A0, 0x0250), (0x02B0, 0x02E5), (0x1D2C, 0x1DC0), (0x1E00, 0x1F00), (0x2070, 0x209D), (0x2100, 0x2140),
              (0xFB00, 0xFB07), (0xFF01, 0xFF5F))
    for cp in (cp for first, end in blocks for cp in range(first, end)):
        ch = chr(cp)
        base = "".join(c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c))
        if base and base.isascii() and (base.isalnum() or cp >= 0xFF00):
            folds[ch] = base
    folds.update(_EXTRA_LETTERS)
    folds.update(_PUNCTUATION_FOLDS)
    return folds


def _script_folds() -> dict[str, str]:
    """Fold table for Greek and Cyrillic, accented letters and capitals included."""
    letters = dict(zip(_GREEK[::2] + _CYRILLIC[::2], _GREEK[1::2] + _CYRILLIC[1::2]))
    folds = {"ъ": "", "ь": "", "Ъ": "", "Ь": ""}
    for cp in (*range(0x0370, 0x0530), *range(0x1F00, 0x2000)):
        ch = chr(cp)
        base = unicodedata.normalize("NFKD", ch)[0]
        if base.lower() in letters:
            out = letters[base.lower()]
            folds[ch] = out if base == base.lower() else out.capitalize()
    return folds


# Folded characters lie in two ranges of code points: letters and symbols up to the letter-like
# ones, and ligatures and full-width forms.
_FOLD_RANGES = ((0x0000, 0x2140), (0xFB00, 0xFF5F))


def _fold_table() -> str:
    """The folded form of every character of the two ranges in order, separated by U+FFFF."""
    folds = _latin_folds() | _script_folds()
    return "\uffff".join(folds.get(chr(cp), chr(cp)) for first, end in _FOLD_RANGES for cp in range(first, end))


_FOLD_TABLE = _fold_table()
# Accents that stand after their letter.
_ACCENT_MARKS = r"(?<=[A-Za-z])\p{Mn}+"


def _folded_character(ch: Column) -> Column:
    (_, end), (second, last) = _FOLD_RANGES
    code = F.ascii(ch)
    place = F.when(code < end, code).when(code.between(second, last - 1), code - (second - end))
    return F.coalesce(F.get(F.split(F.lit(_FOLD_TABLE), "\uffff"), place), ch)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_tagged_words(text: str | Column) -> Column:
    """The text without white-space separated words starting with @ or #,
    words joined by single spaces; null text gives an empty string."""
    words = F.split(F.coalesce(_col(text), F.lit("")), WHITESPACE)
    kept = F.filter(words, lambda w: (w != "") & ~w.startswith("@") & ~w.startswith("#"))
    return F.array_join(kept, " ")


def separated_text(text: str | Column) -> Column:
    """Lower-cased text with punctuation turned into spaces and tokenizer
    symbols and contractions split off, ready to split on white space."""
    t = F.lower(drop_tagged_words(text))
    t = F.regexp_replace(t, _PUNCTUATION_CLASS, " ")
    t = F.regexp_replace(t, _SPLIT_SYMBOLS, " $0 ")
    return F.regexp_replace(t, _CONTRACTIONS, "$1 ")


def split_tokens(text: str | Column) -> Column:
    return F.filter(F.split(F.trim(_col(text)), WHITESPACE), lambda w: w != "")


def tokenize_text(text: str | Column) -> Column:
    """Lower-case word tokens of post text (step 1 of cleaning)."""
    return split_tokens(separated_text(text))


def _fold_word(word: Column) -> Column:
    folded = F.array_join(F.transform(F.split(word, ""), _folded_character), "")
    folded = F.regexp_replace(F.regexp_replace(folded, _ACCENT_MARKS, ""), _DROPPED_SYMBOLS, "")
    # Most words are ASCII already: as many bytes as characters.
    return F.when(F.octet_length(word) == F.char_length(word), word).otherwise(folded)


def fold_tokens(tokens: str | Column) -> Column:
    """The tokens in ASCII, without those of which nothing is left."""
    return F.filter(F.transform(_col(tokens), _fold_word), lambda w: w != "")


def fold_ascii(text: str | Column) -> Column:
    """Transliterate letters and typographic punctuation to ASCII."""
    # Within an array the text is computed once, however often folding refers to it.
    return F.get(F.transform(F.array(_col(text)), _fold_word), F.lit(0))


def cleaning_stop_set(stop_words=None, extra_stop_words=()) -> list[str]:
    words = list(NOISE_TOKENS) + list(stop_words if stop_words is not None else default_stop_words())
    words += list(string.ascii_lowercase) + list(extra_stop_words)
    return sorted(set(words))


def clean_tokens(text: str | Column, stop_words=None, extra_stop_words=()) -> Column:
    """Folded tokens without noise, stop words, single letters or digits."""
    stop = cleaning_stop_set(stop_words, extra_stop_words)
    return F.filter(fold_tokens(tokenize_text(text)), lambda w: ~w.isin(stop) & ~w.rlike(r"\p{Nd}"))


def clean_text(text: str | Column, stop_words=None, extra_stop_words=()) -> Column:
    """The cleaned text of a post: its kept tokens joined by single spaces."""
    return F.array_join(clean_tokens(text, stop_words, extra_stop_words), " ")


# Terms for topic weights: runs of two or more Unicode word characters.
WORD_RUN = r"[\p{L}\p{N}_]{2,}"


def word_runs(text: str | Column) -> Column:
    """Runs of 2+ word characters (letters, digits, underscore) in lower-cased text."""
    return F.regexp_extract_all(F.lower(F.coalesce(_col(text), F.lit(""))), F.lit(WORD_RUN), 0)


def unigrams_and_bigrams(tokens: str | Column) -> Column:
    """The tokens followed by each adjacent pair joined by one space."""
    t = _col(tokens)
    pairs = F.zip_with(t, F.slice(t, 2, F.greatest(F.size(t) - 1, F.lit(0))),
                       lambda a, b: F.concat_ws(" ", a, b))
    pairs = F.filter(F.slice(pairs, 1, F.greatest(F.size(t) - 1, F.lit(0))), lambda p: p.isNotNull())
    return F.concat(t, pairs)
