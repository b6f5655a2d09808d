"""String column expressions for codes and names."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import translate


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters only, so the length of a code never changes."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)
