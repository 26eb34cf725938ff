"""Column expressions for lines, tokens and word pairs.

All patterns are Java regular expressions evaluated by Spark's built-in
``regexp_*``/``rlike``/``split`` functions, so tokenizing stays inside the JVM and
whole-stage code generation.  The same patterns are accepted by RE2, which lets the
DuckDB reference SQL in ``corpusflow.plans`` reuse them verbatim.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace that separates words: space, tab, vertical tab and form feed.  A
# no-break space is not whitespace, and CR/LF never occur inside a line.
SPACE = r"[ \t\x0B\f]"
SPACE_RUN = SPACE + "+"

# Word characters (Unicode letters, decimal digits, underscore), their complement,
# and the complement without whitespace ("punctuation").
WORD_CHAR = r"[\p{L}\p{Nd}_]"
NON_WORD_CHAR = r"[^\p{L}\p{Nd}_]"
PUNCT_CHAR = r"[^\p{L}\p{Nd}_ \t\x0B\f]"

# One token of the word-boundary tokenizer.  Splitting a line at "whitespace around
# a word boundary" keeps runs of word characters, and keeps every other run minus the
# whitespace that touches a word: a run inside the line spans first to last
# punctuation character, a run at the start of the line keeps its leading
# whitespace, one at the end keeps its trailing whitespace, and a line without any
# word character is a single token.
BOUNDARY_TOKEN = (
    f"{WORD_CHAR}+"
    f"|^{NON_WORD_CHAR}+$"
    f"|^{NON_WORD_CHAR}*{PUNCT_CHAR}"
    f"|{PUNCT_CHAR}{NON_WORD_CHAR}*$"
    f"|{PUNCT_CHAR}(?:{NON_WORD_CHAR}*{PUNCT_CHAR})?"
)

# A clean pair word consists only of ASCII letters and digits.  \A and \z anchor
# at the very ends; Java's $ would also match before a final line separator.
CLEAN_WORD = r"\A[A-Za-z0-9]+\z"

# A clean pair found in place: a clean piece that starts after whitespace (or at the
# line start) and is followed by whitespace, then, looked ahead at, a clean piece
# that ends at whitespace or the line end.  Group 1 is the word, group 2 the next
# word; matching resumes at the next word, so every adjacent clean pair is found.
CLEAN_PAIR = (
    r"(?<![^ \t\x0B\f])([A-Za-z0-9]+)[ \t\x0B\f]+(?=([A-Za-z0-9]+)(?![^ \t\x0B\f]))"
)

# A token that holds at least one Unicode letter or digit, and its first such
# character (the token's initial).
ALNUM_CHAR = r"[\p{L}\p{Nd}]"

# Line terminators of a text file: CRLF, lone CR or LF.
LINE_BREAK = r"\r\n|\r|\n"
BOM = "\ufeff"


def strip_bom(line: Column) -> Column:
    """Remove one leading byte-order mark; null stays null, other marks stay."""
    return F.when(line.startswith(BOM), F.substring(line, 2, 2147483647)).otherwise(line)


def boundary_tokens(line: Column) -> Column:
    """Array of word-boundary tokens of a line (words and punctuation runs)."""
    return F.regexp_extract_all(line, F.lit(BOUNDARY_TOKEN), 0)


def whitespace_tokens(line: Column) -> Column:
    """Array of the non-empty pieces of a line split at runs of ASCII whitespace."""
    return F.array_remove(F.split(line, SPACE_RUN, -1), "")


def is_clean_word(word: Column) -> Column:
    return word.rlike(CLEAN_WORD)


def has_alnum(token: Column) -> Column:
    return token.rlike(ALNUM_CHAR)


def folded_words(text: Column) -> Column:
    """Lower-cased runs of word characters that hold a letter or digit, in order."""
    runs = F.regexp_extract_all(F.lower(text), F.lit(f"{WORD_CHAR}+"), 0)
    return F.filter(runs, has_alnum)


def initial(token: Column) -> Column:
    """First Unicode letter or digit of a token, '' when it has none."""
    return F.regexp_extract(token, ALNUM_CHAR, 0)


def clean_pairs(tokens: Column) -> Column:
    """Array of struct(pos, word, next_word) for adjacent clean tokens.

    ``pos`` is the 1-based position of ``word`` among the tokens.  Pairs are formed
    first and filtered after, so a rejected token breaks the chain on both sides.
    """
    marked = F.transform(tokens, lambda t: F.when(is_clean_word(t), t))
    n_pairs = F.greatest(F.size(tokens) - 1, F.lit(0))
    zipped = F.arrays_zip(
        F.slice(marked, 1, n_pairs).alias("word"),
        F.slice(marked, 2, n_pairs).alias("next_word"),
    )
    numbered = F.transform(
        zipped,
        lambda p, i: F.struct(
            (i + 1).cast("long").alias("pos"),
            p["word"].alias("word"),
            p["next_word"].alias("next_word"),
        ),
    )
    return F.filter(numbered, lambda p: p["word"].isNotNull() & p["next_word"].isNotNull())


def clean_pair_structs(line: Column) -> Column:
    """Array of struct(word, next_word) of the clean adjacent pairs of a line, in order.

    Equal to ``clean_pairs`` without positions, by two regular-expression scans.
    """
    return F.arrays_zip(
        F.regexp_extract_all(line, F.lit(CLEAN_PAIR), 1).alias("word"),
        F.regexp_extract_all(line, F.lit(CLEAN_PAIR), 2).alias("next_word"),
    )


def body_lines(body: Column) -> Column:
    """Lines of a file body as an array.

    A body splits at LF, CR or CRLF; a final terminator adds no line; a leading BOM
    is not part of the first line; an empty body has no lines.
    """
    text = strip_bom(body)
    pieces = F.split(text, LINE_BREAK, -1)
    ends_with_break = body.endswith("\n") | body.endswith("\r")
    return (
        F.when(body == "", F.array().cast("array<string>"))
        .when(ends_with_break, F.slice(pieces, 1, F.greatest(F.size(pieces) - 1, F.lit(0))))
        .otherwise(pieces)
    )


def body_breaks(body: Column) -> Column:
    """Array of the line terminators of a body, in order ('\\r\\n', '\\r' or '\\n')."""
    return F.regexp_extract_all(body, F.lit(f"({LINE_BREAK})"), 1)


def running_sums(values: Column) -> Column:
    """Sums of an array of longs up to and including each element.

    Every pass adds the value ``2^k`` places before, so ``n`` elements take ``log2(n)`` passes.
    """
    passes = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + 1)).cast("int"))
    return F.aggregate(
        passes,
        values,
        lambda sums, k: F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - F.call_function("shiftleft", F.lit(1), k)), F.lit(0).cast("long"))
        ),
    )


def line_starts(body: Column, lines: Column) -> Column:
    """Byte offset of each of a body's ``lines`` in UTF-8, terminators and a leading mark counted.

    The first line starts at 0, as its mark is part of the file and not of the line.
    """
    spans = F.zip_with(
        lines, body_breaks(body), lambda line, brk: (F.octet_length(line) + F.coalesce(F.length(brk), F.lit(0))).cast("long")
    )
    mark = F.when(body.startswith(BOM), F.lit(3)).otherwise(F.lit(0)).cast("long")
    first = F.array(F.lit(0).cast("long"))
    return F.concat(first, F.transform(running_sums(spans), lambda x: x + mark))


def lf_lines(text: Column) -> Column:
    """Lines of a text split at LF only; a final LF adds no line; null or '' gives none."""
    pieces = F.split(text, "\n", -1)
    return (
        F.when(text.isNull() | (text == ""), F.array().cast("array<string>"))
        .when(text.endswith("\n"), F.slice(pieces, 1, F.greatest(F.size(pieces) - 1, F.lit(0))))
        .otherwise(pieces)
    )
