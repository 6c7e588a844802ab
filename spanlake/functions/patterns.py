"""Patterns and labels that fix the meaning of the built-in extractors."""

# Three single-space-separated runs of ASCII word characters; matches do not overlap.
TRIGRAM_PATTERN = r"\w+ \w+ \w+"

# The same shape with words as runs of non-white-space characters (a negative
# control for splitting: such words can swallow sentence punctuation).
WHITESPACE_TRIGRAM_PATTERN = r"\S+ \S+ \S+"

# A sentence starts at a non-white-space character and runs, shortest first, to
# the first '.', '!' or '?' followed by a space, to a newline, or to the end of text.
SENTENCE_PATTERN = r"\S[^\n]*?(?:[.!?] |\n|\z)"

# Lower-case ASCII letter runs are the tokens that sentiment lexicons are matched against.
SENTIMENT_TOKEN_PATTERN = r"[a-z]+"

# An e-mail address with its local part and domain as named groups.
EMAIL_PARTS_PATTERN = r"(?<local>[\w.+-]+)@(?<domain>[\w-]+(?:\.[\w-]+)+)"

# Sentiment labels for the values 0 to 4.
SENTIMENT_LABELS = ("very negative", "negative", "neutral", "positive", "very positive")

# White space removed from the end of a sentence: space, tab, LF, CR, FF and VT.
TRAILING_SPACE = " \t\n\r\f\v"

# Patterns with a cheaper form that finds exactly the same matches.  A match of
# either trigram pattern can only start where a word starts (a greedy run must
# end at the run's end to be followed by a space), so a look-behind that rejects
# starts inside a word prunes only failing attempts and avoids quadratic work on
# very long words.
_EQUIVALENT_FAST_FORMS = {
    TRIGRAM_PATTERN: r"(?<!\w)" + TRIGRAM_PATTERN,
    WHITESPACE_TRIGRAM_PATTERN: r"(?<!\S)" + WHITESPACE_TRIGRAM_PATTERN,
}


def fast_form(pattern: str) -> str:
    """Return an equivalent, cheaper spelling of a known pattern, or the pattern itself."""
    return _EQUIVALENT_FAST_FORMS.get(pattern, pattern)
