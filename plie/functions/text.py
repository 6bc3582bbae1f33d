"""Text rules of the academy's forms: whitespace, lengths and email shapes.

Form input is checked the way a browser-side JavaScript runtime sees it:
whitespace is the ECMAScript set and lengths count UTF-16 code units.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plie.functions.columns import col

# ECMAScript whitespace and line terminators, as a regex character-class body.
JS_SPACE = r"\t\n\x0B\f\r \u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000\uFEFF"

# Availability-check email shape: no whitespace or '@' except one '@' before a dotted domain.
AVAILABILITY_EMAIL_REGEX = rf"^[^{JS_SPACE}@]+@[^{JS_SPACE}@]+\.[^{JS_SPACE}@]+\z"


def js_trim(c: Column | str) -> Column:
    """Strip leading and trailing ECMAScript whitespace."""
    return F.regexp_replace(col(c), rf"^[{JS_SPACE}]+|[{JS_SPACE}]+\z", "")


def utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units (a character outside the BMP counts 2)."""
    return (F.octet_length(F.encode(col(c), "UTF-16BE")) / 2).cast("int")


def normalized_email(c: Column | str) -> Column:
    """Lower-cased, trimmed email, as sign-up stores it."""
    return js_trim(F.lower(col(c)))
