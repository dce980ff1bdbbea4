"""Column expressions: unit conversion, window bounds and display labels."""

from eventide.functions.celsius import CELSIUS_FACTOR, exact_mean, to_celsius
from eventide.functions.labels import record_label, window_text

__all__ = [
    "CELSIUS_FACTOR",
    "exact_mean",
    "record_label",
    "to_celsius",
    "window_text",
]
