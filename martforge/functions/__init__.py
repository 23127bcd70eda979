"""Column-level rules: cleansing of raw values and general column operators."""

from martforge.functions import cleanse, columns

__all__ = ["cleanse", "columns"]
