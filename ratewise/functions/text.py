"""Column expressions that turn review text into word tokens.

Everything here runs in the JVM: lower-casing, splitting, stripping clitics and
the letter test are native array expressions, so tokenizing a 100 TB archive
never ships text to Python.  Only stemming (``ratewise.functions.stemmer``)
needs Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word tokenizer rule, an approximation of a standard English word tokenizer:
# split the lower-cased text on runs of white space and these punctuation
# characters, on "--" and on runs of two or more dots ...
TOKEN_SPLIT = r"""[\s\p{Z},:;@#$%&?!*()\[\]{}<>"`«»“”‘’„]+|--|\.{2,}"""
# ... strip one trailing clitic (n't 's 'm 'd 'll 're 've or a bare
# apostrophe), then one trailing dot ...
TOKEN_STRIP = r"(n't|'s|'m|'d|'ll|'re|'ve|')?\.?\z"
# ... and keep what is left only when it is made wholly of letters.
TOKEN_KEEP = r"^\p{L}+\z"

# The classic 153-word English stop list, in its usual order.  Tokens are
# all letters, so the list's contracted forms ("don't", "it's") never match
# and are left out; "not", "no" and "nor" are stop words here.
ENGLISH_STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves "
    "he him his himself she her hers herself it its itself they them their "
    "theirs themselves what which who whom this that these those am is are "
    "was were be been being have has had having do does did doing a an the "
    "and but if or because as until while of at by for with about against "
    "between into through during before after above below to from up down "
    "in out on off over under again further then once here there when where "
    "why how all any both each few more most other some such no nor not only "
    "own same so than too very s t can will just don should now d ll m o re "
    "ve y ain aren couldn didn doesn hadn hasn haven isn ma mightn mustn "
    "needn shan shouldn wasn weren won wouldn"
).split()


def word_tokens(text: Column) -> Column:
    """Lower-case word tokens of ``text``, in order with repeats.

    NULL text gives an empty list.  ``don't`` gives ``do``, ``café`` stays,
    and ``well-made``, ``mp3`` and ``and/or`` give nothing.
    """
    pieces = F.split(F.lower(F.coalesce(text, F.lit(""))), TOKEN_SPLIT, -1)
    # Only a piece with an apostrophe or a trailing dot has anything to strip.
    ending = lambda p: p.contains("'") | p.endswith(".")
    stripped = F.transform(pieces, lambda p: F.when(ending(p), F.regexp_replace(p, TOKEN_STRIP, "")).otherwise(p))
    return F.filter(stripped, lambda p: p.rlike(TOKEN_KEEP))


def without_stop_words(tokens: Column, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """Tokens without stop words, the others keeping order and repeats."""
    return F.filter(tokens, lambda t: ~t.isin(*stop_words))

