"""One rule for white space around texts: Unicode separators, tabs and line breaks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character class that Java and RE2 read alike.
SPACE = r"[\t-\r\x{85}\p{Z}]"


def trimmed(c: Column | str) -> Column:
    """A text without surrounding white space."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, rf"^{SPACE}+|{SPACE}+$", "")
