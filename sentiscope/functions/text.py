"""Text cleaning and tokenization as built-in Spark SQL expressions.

Cleaning a post runs six ordered steps:

1. Unicode lower-case;
2. delete ``www.``, ``http://`` or ``https://`` with the non-white-space run
   after it, wherever it starts (``awww.cute`` becomes ``a``);
3. delete ``@`` with the non-white-space run after it (e-mail domains too);
4. replace ``#`` and the non-white-space run after it by the run, which keeps
   its own marks (``##x`` becomes ``#x``, ``a#b#c`` becomes ``ab#c``);
5. expand negative contractions (ASCII apostrophe only, at word boundaries):
   ``won't`` -> ``will not``, ``can't`` -> ``can not``, ``Xn't`` -> ``X not``;
6. replace every code point outside ``a-zA-Z`` by one space.

Tokenizing splits the result at spaces, splits six colloquial words
(``gonna`` -> ``gon na`` ...), and drops stop words and ``rt``. Order and
repeats are kept.

Everything is written once as SQL text, so the same expression runs in
DataFrame jobs (via ``F.expr``) and inside a saved model (as a
``SQLTransformer`` stage); it never leaves the JVM. White space is Unicode
white space (``(?U)``), so a no-break space separates words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English stop words removed from tokens: the letters-only entries of the
# common English list (it includes no, nor and not), without "cannot",
# "could", "ought" and "would", plus contraction stems such as "didn" and
# "won". 153 words.
STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves he him his himself "
    "she her hers herself it its itself they them their theirs themselves what which who whom this "
    "that these those am is are was were be been being have has had having do does did doing a an "
    "the and but if or because as until while of at by for with about against between into through "
    "during before after above below to from up down in out on off over under again further then "
    "once here there when where why how all any both each few more most other some such no nor not "
    "only own same so than too very s t can will just don should now d ll m o re ve y ain aren "
    "couldn didn doesn hadn hasn haven isn ma mightn mustn needn shan shouldn wasn weren won wouldn"
).split()

# Retweet marker, dropped like a stop word.
RETWEET_MARK = "rt"

# Negation words that ``keep_negations=True`` keeps.
NEGATIONS = ("no", "nor", "not")

# Words the tokenizer splits in two.
COLLOQUIAL_SPLITS = {
    "cannot": ("can", "not"),
    "gimme": ("gim", "me"),
    "gonna": ("gon", "na"),
    "gotta": ("got", "ta"),
    "lemme": ("lem", "me"),
    "wanna": ("wan", "na"),
}

# Auxiliaries whose "n't" form expands to "<aux> not".
NOT_CONTRACTIONS = ("is", "are", "was", "were", "have", "has", "had", "would", "do", "does", "did",
                    "could", "should", "might", "must")

# Regular expressions (Java syntax) of steps 2 to 6. \x27 is the ASCII apostrophe.
URL_RUN = r"(?U)(?:www\.|https?://)\S+"
MENTION_RUN = r"(?U)@\S+"
HASH_RUN = r"(?U)#(\S+)"
AUX_NOT = r"(?U)\b(" + "|".join(NOT_CONTRACTIONS) + r")n\x27t\b"
WONT = r"(?U)\bwon\x27t\b"
CANT = r"(?U)\bcan\x27t\b"
NON_LETTER = r"[^a-zA-Z]"


def _raw(pattern: str) -> str:
    """A Spark SQL raw string literal."""
    assert "'" not in pattern
    return f"r'{pattern}'"


def _sql_list(words) -> str:
    return ", ".join(f"'{w}'" for w in words)


def normalize_sql(text_sql: str) -> str:
    """SQL text of the six cleaning steps applied to ``text_sql``."""
    e = f"lower({text_sql})"
    e = f"regexp_replace({e}, {_raw(URL_RUN)}, '')"
    e = f"regexp_replace({e}, {_raw(MENTION_RUN)}, '')"
    e = f"regexp_replace({e}, {_raw(HASH_RUN)}, '$1')"
    e = f"regexp_replace({e}, {_raw(AUX_NOT)}, '$1 not')"
    e = f"regexp_replace({e}, {_raw(WONT)}, 'will not')"
    e = f"regexp_replace({e}, {_raw(CANT)}, 'can not')"
    return f"regexp_replace({e}, {_raw(NON_LETTER)}, ' ')"


def dropped_words(keep_negations: bool = False) -> list[str]:
    words = [w for w in STOP_WORDS if not (keep_negations and w in NEGATIONS)]
    return words + [RETWEET_MARK]


def tokens_from_normalized_sql(normalized_sql: str, keep_negations: bool = False) -> str:
    """SQL text: split a normalized string into tokens and drop stop words."""
    cases = " ".join(f"WHEN '{w}' THEN array('{a}', '{b}')" for w, (a, b) in COLLOQUIAL_SPLITS.items())
    pieces = f"filter(split({normalized_sql}, ' ', -1), x -> x != '')"
    split_words = f"flatten(transform({pieces}, x -> CASE x {cases} ELSE array(x) END))"
    return f"filter({split_words}, x -> NOT x IN ({_sql_list(dropped_words(keep_negations))}))"


def tokens_sql(text_sql: str, keep_negations: bool = False) -> str:
    """SQL text of the full tokenizer applied to ``text_sql``."""
    return tokens_from_normalized_sql(normalize_sql(text_sql), keep_negations)


def normalize_text(col_name: str) -> Column:
    return F.expr(normalize_sql(f"`{col_name}`"))


def tokenize(col_name: str, keep_negations: bool = False) -> Column:
    """Column of cleaned tokens of a text column (null text gives null)."""
    return F.expr(tokens_sql(f"`{col_name}`", keep_negations))


# Emoji code point ranges deleted by ``strip_emoji``: pictographs and symbols
# U+1F000-U+1FAFF, U+2600-U+27BF, U+2B00-U+2BFF, U+2300-U+23FF, the emoji
# variation selector U+FE0F, zero-width joiner U+200D, keycap U+20E3 and tag
# characters U+E0020-U+E007F.
EMOJI_CLASS = (r"[\x{1F000}-\x{1FAFF}\x{2600}-\x{27BF}\x{2B00}-\x{2BFF}\x{2300}-\x{23FF}"
               r"\x{FE0F}\x{200D}\x{20E3}\x{E0020}-\x{E007F}]")


def strip_emoji(text: Column) -> Column:
    """Delete emoji code points; everything else, white space included, stays."""
    return F.regexp_replace(text, EMOJI_CLASS, "")


# Literal six-character escapes of Turkish letters and the letters they stand for.
TURKISH_ESCAPES = (
    ("\\u00e7", "ç"), ("\\u00c7", "Ç"), ("\\u011f", "ğ"), ("\\u011e", "Ğ"),
    ("\\u0131", "ı"), ("\\u0130", "İ"), ("\\u00f6", "ö"), ("\\u00d6", "Ö"),
    ("\\u015f", "ş"), ("\\u015e", "Ş"), ("\\u00fc", "ü"), ("\\u00dc", "Ü"),
)


def repair_escapes(text: Column) -> Column:
    """Repair literal escapes in text dumps.

    Turkish letter escapes are decoded, a literal backslash-n becomes a space,
    and any other backslash-u is deleted with up to four characters after it.
    Texts without a backslash are returned as they are.
    """
    e = text
    for escape, letter in TURKISH_ESCAPES:
        e = F.replace(e, F.lit(escape), F.lit(letter))
    e = F.replace(e, F.lit("\\n"), F.lit(" "))
    e = F.regexp_replace(e, r"(?s)\\u.{0,4}", "")
    return F.when(F.instr(text, "\\") == 0, text).otherwise(e)
