"""Text column functions: name matching, labels, markup removal, keys and money.

All are native Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented capitals folded to plain letters by name matching; Ü and Ñ are kept on purpose.
FOLD_FROM = "ÁÀÃÂÉÈÊÍÌÎÓÒÕÔÚÙÛÇ"
FOLD_TO = "AAAAEEEIIIOOOOUUUC"

# Literal markup tokens removed from closing notes, in this order (case-sensitive).
NOTE_REPLACEMENTS = (
    ("<P>", ""), ("<BR>", ""), ("</P>", " "), ("<P>", " "), ("&GT;", ""), ("&NBSP;", ""),
    ("</U>;", ""), ("</U>", ""), ("<U>", ""), (">", ""), ("<B", ""), ("</B", ""),
    ("<!STARTFRAGMENT", ""), ("<!ENDFRAGMENT", ""),
)


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_name(c) -> Column:
    """Upper-case and trim spaces: the 'clean' strength of name equality."""
    return F.upper(F.trim(_c(c)))


def fold_name(c) -> Column:
    """Clean, then fold accented capitals to plain letters: the 'folded' strength."""
    return F.translate(clean_name(c), FOLD_FROM, FOLD_TO)


def title_label(c, acronyms=("NIP", "GIH")) -> Column:
    """Display label of a free-typed text.

    Trims spaces, upper-cases the first character of each space-separated word and
    lower-cases the rest, then restores whole-word acronyms. Inner double spaces stay.
    """
    t = F.initcap(F.trim(_c(c)))
    for a in acronyms:
        cap = a[0] + a[1:].lower()
        t = F.regexp_replace(t, f"(?<=^| ){cap}(?= |$)", a)
    return t


def strip_markup(c, unknown="NAO INFORMADO") -> Column:
    """Closing note with the fixed literal markup tokens removed; the placeholder gives NULL."""
    t = _c(c)
    out = t
    for old, new in NOTE_REPLACEMENTS:
        out = F.replace(out, F.lit(old), F.lit(new))
    return F.when(t == F.lit(unknown), F.lit(None).cast("string")).otherwise(out)


def plain_text(c) -> Column:
    """Complaint text as plain words.

    NULL gives ''. Each tag (a '<' up to the nearest '>') becomes a space, tag by tag; then
    everything but ASCII letters, Latin-1 letters, digits and whitespace becomes a space;
    whitespace runs collapse to one space and the ends are trimmed.
    """
    t = F.coalesce(_c(c), F.lit(""))
    t = F.regexp_replace(t, "<[^>]*>", " ")
    t = F.regexp_replace(t, "[^A-Za-zÀ-ÖØ-öø-ÿ0-9\\s]", " ")
    t = F.regexp_replace(t, "\\s+", " ")
    return F.trim(t)


def strip_zeros(c) -> Column:
    """Customer key without leading zeros, '0' when nothing is left; never trimmed or cut."""
    s = F.regexp_replace(_c(c), "^0+", "")
    return F.when(_c(c).isNull(), None).when(s == "", F.lit("0")).otherwise(s)


def pad_key(stripped, width: int = 9) -> Column:
    """Left-pads a stripped key with zeros to ``width``; longer keys stay whole."""
    s = _c(stripped)
    return F.when(F.length(s) >= width, s).otherwise(F.lpad(s, width, "0"))


def parse_money(c) -> Column:
    """Brazilian money text ('1.234,56') as a decimal; blank or malformed text gives NULL."""
    s = F.replace(F.trim(_c(c)), F.lit("."), F.lit(""))
    s = F.replace(s, F.lit(","), F.lit("."))
    return s.try_cast("decimal(18,2)")


def not_blank(c) -> Column:
    return _c(c).isNotNull() & (F.trim(_c(c)) != "")


def first_token(c) -> Column:
    """First token of a line: skips leading non-letters, ends at whitespace or one of :;,-."""
    return F.regexp_extract(_c(c), "^[^\\p{L}]*([^\\s:;,\\-]*)", 1)


def has_whole_word(c, words) -> Column:
    """True when an upper-cased text contains one of ``words`` as a whole word."""
    alt = "|".join(words)
    return F.upper(_c(c)).rlike(f"(^|[^\\p{{L}}\\p{{N}}])({alt})([^\\p{{L}}\\p{{N}}]|$)")
