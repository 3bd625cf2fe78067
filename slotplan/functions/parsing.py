"""Parsing rules for the raw eligibility text.

The eligibility drop is a CSV export, so every field arrives as text. These expressions decide what
counts as a usable customer id, product and valid-day flag.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A customer id is an optional sign followed by ASCII digits (after trimming spaces).
CUSTOMER_ID_PATTERN = r"^[+-]?[0-9]+$"
# A valid-day flag is an optional plus sign and digits whose value is exactly 1.
FLAG_ONE_PATTERN = r"^[+]?0*1\z"


def parse_customer_id(text: Column) -> Column:
    """Signed 64-bit customer id from text, or NULL when it is not an integer in range.

    Spaces around the digits and leading zeros are ignored; decimals such as ``123.0``, words
    and values beyond the 64-bit range give NULL.
    """
    t = F.trim(text)
    # The cast checks digits, sign and range, but also ignores tabs and other control characters at both
    # ends. So the text must begin with a sign or digit (by its first byte) and end with a digit.
    bare = (t >= "+") & (t < ":") & F.substring(t, -1, 1).between("0", "9")
    return F.when(bare, t.try_cast("bigint"))


def product_present(text: Column) -> Column:
    """True when the product text is neither NULL nor blank after trimming spaces."""
    return text.isNotNull() & (F.length(F.trim(text)) > 0)


def parse_flag(text: Column) -> Column:
    """1 when the trimmed text is ``1`` (optionally ``+`` and leading zeros), else 0.

    NULL, empty text, ``1.0``, ``2`` and any other text are all 0.
    """
    # Almost every flag is exactly '0' or '1'; only other texts reach the pattern.
    slow = F.when(F.trim(text).rlike(FLAG_ONE_PATTERN), F.lit(1)).otherwise(F.lit(0))
    return F.when(text == "1", F.lit(1)).when(text == "0", F.lit(0)).otherwise(slow)


def is_plain_flag(text: Column) -> Column:
    """True when a flag is exactly ``0`` or ``1`` as received."""
    return F.coalesce(text.isin("0", "1"), F.lit(False))
