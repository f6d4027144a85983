"""Column expressions shared by the jobs. Every helper returns a ``Column``."""

from lanevault.functions.text import (
    all_ascii_digits,
    base_name,
    drop_ascii_digits,
    parent_path,
    strip_ascii_space,
)

__all__ = [
    "all_ascii_digits",
    "base_name",
    "drop_ascii_digits",
    "parent_path",
    "strip_ascii_space",
]
