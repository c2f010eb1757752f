"""Chat template column expressions for formatting turns as text with a loss mask and parsing them back."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    r"""Template that formats each turn as ``opener``, role, ``divider``, text, ``closer``.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of every
    delimiter: ``</turn>`` becomes ``<\/turn>``. This is reversible and prevents text from injecting a turn.
    """

    opener: str = "### "
    divider: str = ":\n"
    closer: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        for delimiter in (self.opener, self.divider, self.closer):
            overlaps_itself = any(
                delimiter.startswith(delimiter[offset:])
                for offset in range(1, len(delimiter))
            )
            if len(delimiter) < 2 or "\\" in delimiter or overlaps_itself:
                raise ValueError(
                    f"{delimiter!r} needs two characters, no backslash, and must not end as it begins"
                )

    def header(self, role: Column) -> Column:
        """Return the prefix of a turn: opener, escaped role and divider."""
        return F.concat(F.lit(self.opener), self.escaped(role), F.lit(self.divider))

    def footer(self) -> Column:
        """Return the suffix of a turn: closer and newline."""
        return F.lit(self.closer + "\n")

    def escaped(self, text: Column) -> Column:
        """Escape backslashes and delimiters in ``text``, treating null as an empty string."""
        patterns = (
            f"{_quote_regex(d[0])}(?={_quote_regex(d[1:])})"
            for d in (self.opener, self.divider, self.closer)
        )
        return F.regexp_replace(
            F.coalesce(text, F.lit("")), "|".join([r"\\", *patterns]), r"$0\\"
        )

    def unescaped(self, text: Column) -> Column:
        """Reverse the escaping applied by ``escaped``."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of structs with ``role`` and ``text``."""

        def parse_turn(turn: Column) -> Column:
            body = F.substr(turn, F.lit(len(self.opener) + 1))
            role = F.substring_index(body, self.divider, 1)
            text = F.substr(body, F.length(role) + len(self.divider) + 1)
            return F.struct(
                self.unescaped(role).alias("role"), self.unescaped(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, _quote_regex(self.closer + "\n")), ""),
            parse_turn,
        )

    def trained_text(self, formatted: Column, loss_mask: Column) -> Column:
        """Concatenate the spans selected by ``loss_mask`` in order and unescape the result."""
        parts = F.transform(
            loss_mask,
            lambda span: F.substr(formatted, span["start"] + 1, span["length"]),
        )
        return self.unescaped(F.array_join(parts, ""))


def _quote_regex(literal: str) -> str:
    return rf"\Q{literal}\E"
