"""Column expressions shared by the operators; all run inside the JVM."""

from fleetlens.functions.text import (
    jvm_split, trim_controls, utf16_length, scrub, text_or_null, split_words,
)
