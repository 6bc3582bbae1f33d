"""Reusable column expressions."""

from plie.functions.columns import (ACADEMY_TZ, bool_true, html_escape, instant_to_utc, int_div, local_start_utc,
                                    month_year, new_id, pct_hundredths, utc_to_instant, whole_pct)
from plie.functions.text import js_trim, normalized_email, utf16_length

__all__ = ["ACADEMY_TZ", "bool_true", "html_escape", "instant_to_utc", "int_div", "js_trim", "local_start_utc",
           "month_year", "new_id", "normalized_email", "pct_hundredths", "utc_to_instant", "utf16_length",
           "whole_pct"]
