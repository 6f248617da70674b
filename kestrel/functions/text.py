"""Text expressions: tokens, stop words and n-grams.

Tokens are the text lower-cased with full Unicode rules and cut at every
character that is not an ASCII letter, digit or underscore (Java's ``\\W``),
so accented letters split words.  This is the same rule as Spark ML's
``RegexTokenizer(pattern="\\\\W")``, written as built-in expressions so it
runs inside generated code and on streams.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NON_WORD = "[^A-Za-z0-9_]+"

# Spark ML's default English stop list (StopWordsRemover, 'english'), 181 words.
ENGLISH_STOP_WORDS = tuple("""
i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she
her hers herself it its itself they them their theirs themselves what which who whom this that
these those am is are was were be been being have has had having do does did doing a an the and
but if or because as until while of at by for with about against between into through during
before after above below to from up down in out on off over under again further then once here
there when where why how all any both each few more most other some such no nor not only own same
so than too very s t can will just don should now i'll you'll he'll she'll we'll they'll i'd
you'd he'd she'd we'd they'd i'm you're he's she's it's we're they're i've we've you've they've
isn't aren't wasn't weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't shan't
shouldn't mustn't can't couldn't cannot could here's how's let's ought that's there's what's
when's where's who's why's would
""".split())


def tokens(text: str | Column) -> Column:
    """Lower-case word tokens; NULL or empty text gives an empty array."""
    c = F.col(text) if isinstance(text, str) else text
    parts = F.split(F.lower(F.coalesce(c, F.lit(""))), NON_WORD)
    return F.filter(parts, lambda t: t != F.lit(""))


def without_stop_words(toks: str | Column, stop_words: Sequence[str] = ENGLISH_STOP_WORDS) -> Column:
    """Tokens that are not stop words, compared without regard to case."""
    c = F.col(toks) if isinstance(toks, str) else toks
    stop = F.array(*[F.lit(w.lower()) for w in stop_words])
    return F.filter(c, lambda t: ~F.array_contains(stop, F.lower(t)))


def bigrams(toks: str | Column) -> Column:
    """Neighbouring token pairs joined by one space; fewer than two tokens
    give an empty array."""
    c = F.col(toks) if isinstance(toks, str) else toks
    n = F.size(c)
    idx = F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1)))
    pairs = F.transform(idx, lambda i: F.concat(F.element_at(c, i), F.lit(" "),
                                                F.element_at(c, i + 1)))
    return F.when(n >= 2, pairs).otherwise(F.array().cast("array<string>"))


def word_runs(text: str | Column) -> Column:
    """Maximal runs of Unicode letters and digits, lower-cased."""
    c = F.col(text) if isinstance(text, str) else text
    return F.transform(F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(r"[\p{L}\p{Nd}]+"), 0), F.lower)


def words(text: str | Column) -> Column:
    """Maximal runs of Unicode letters and digits, lower-cased, at least two
    characters long and not made of digits only."""
    return F.filter(word_runs(text), lambda w: (F.length(w) >= 2) & ~w.rlike(r"^\p{Nd}+$"))
