"""Phone masking and the search tokenizer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HAN = r"\p{IsHan}"

# Chinese is written without spaces, so each Han character is a token; so is each run of other letters
# and numbers.
TOKEN = rf"{HAN}|[\p{{L}}\p{{N}}&&[^{HAN}]]+"


def mask_phone(phone: Column | str, stars: int = 4) -> Column:
    """Mask characters 4 to 7: `10012345678` becomes `100****5678`. Nulls are preserved."""
    return F.concat(
        F.substring(phone, 1, 3), F.lit("*" * stars), F.substr(phone, F.lit(8))
    )


def tokens(text: Column | str, whole_words: Column | None = None) -> Column:
    """Split text into lowercase tokens, preserving order and duplicates.

    `whole_words` is an array of Han words to treat as single tokens, using the longest match at each position.
    """
    pattern = F.lit(TOKEN)
    if whole_words is not None:
        # Regex alternation takes the first match, so sort descending to put each word before its prefixes.
        pattern = F.concat_ws("|", F.sort_array(whole_words, asc=False), pattern)
    return F.regexp_extract_all(F.lower(text), pattern, 0)
