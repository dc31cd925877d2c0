"""Column expressions for cleaning and comparing free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` alone removes only spaces."""
    whitespace = F.lit(WHITE_SPACE)
    # Few values are padded, and checking the first and last characters is much cheaper than btrim.
    is_padded = whitespace.contains(F.substring(text, 1, 1)) | whitespace.contains(
        F.substring(text, -1, 1)
    )
    return F.when(is_padded, F.btrim(text, whitespace)).otherwise(text)


def clean_text(text: Column, max_length: int) -> Column:
    """Strip ``text`` and truncate it to ``max_length`` characters. Blank strings become null."""
    return F.nullif(F.substring(strip(text), 1, max_length), F.lit(""))


def fold_case(text: Column | str) -> Column:
    """Lowercase each character independently, so a substring folds the same way as in the full string.

    Plain ``lower`` expands a dotted capital I to two characters and maps sigma based on its position in the word.
    """
    return F.lower(F.translate(text, "İΣς", "iσσ"))
