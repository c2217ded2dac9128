"""Chat formatting: turns of typed parts become one training string with a loss mask.

Everything here is a Column expression.  A formatted conversation is a list of
``segments`` (``text``, ``loss``); their texts joined are the training string.
Turns look like ``<turn:assistant>`` newline, text, ``</turn>`` newline.
``&`` and ``<`` inside texts are written ``&amp;`` and ``&lt;``, so no text can
contain a control string and the writing can be undone exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

CLOSE = "</turn>\n"
PART = ("struct<kind: string, text: string, uri: string, width: int, height: int, "
        "seconds: double, pages: int>")


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


class PartVisitor:
    """Turns one part into a segment; a method for each kind gives its expanded token count.

    Override a method, or add one named after a new kind, to change how an
    attachment is counted.
    """

    kinds = ("image", "audio", "document")

    def image(self, part: Column) -> Column:
        tiles = F.ceil(part["width"] / 512) * F.ceil(part["height"] / 512)
        return 85 + 170 * F.coalesce(tiles, F.lit(1))

    def audio(self, part: Column) -> Column:
        return F.ceil(25 * F.coalesce(part["seconds"], F.lit(0.0)))

    def document(self, part: Column) -> Column:
        return 600 * F.coalesce(part["pages"], F.lit(1))

    def tokens(self, part: Column) -> Column:
        """Expanded tokens of an attachment; null for text."""
        count = F.lit(None).cast("long")
        for kind in self.kinds:
            count = F.when(part["kind"] == kind, getattr(self, kind)(part).cast("long")).otherwise(count)
        return count

    def visit(self, part: Column, turn: Column, place: Column, learned: Column) -> Column:
        tokens = self.tokens(part)
        mark = F.concat(F.lit("<"), part["kind"], F.lit(":"), turn.cast("string"), F.lit("."),
                        place.cast("string"), F.lit(">"))
        text = escape(F.coalesce(part["text"], F.lit("")))
        return F.struct(F.when(tokens.isNull(), text).otherwise(mark).alias("text"),
                        (tokens.isNull() & learned).alias("loss"),
                        F.when(tokens.isNotNull(), part["uri"]).alias("uri"), tokens.alias("tokens"))


def text_part(text: Column) -> Column:
    """A list with one text part, for tables whose turns are plain text."""
    fields = [F.lit("text").alias("kind"), text.cast("string").alias("text")]
    return F.array(F.struct(
        *fields, *[F.lit(None).cast(kind).alias(name) for name, kind in
                   (("uri", "string"), ("width", "int"), ("height", "int"),
                    ("seconds", "double"), ("pages", "int"))]).cast(PART))


def format_chat(turns: DataFrame, visitor: PartVisitor | None = None,
                learned_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id`` with ``segments``, ``attachments`` and ``attachment_tokens``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``parts`` (a list of
    ``PART``).  Turns are ordered by ``turn``, nulls first, then by role and
    parts.  A null role is empty, a null text is empty, and a part of unknown
    kind counts as text.  Only text parts of ``learned_role`` are under the
    loss.  Attachments are listed in order with the placeholder that stands for
    each; other columns of the input are ignored.
    """
    visitor = visitor or PartVisitor()
    role = F.coalesce("role", F.lit(""))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct("turn", role.alias("role"), F.coalesce("parts", F.array()).alias("parts")))).alias("turns"))

    def mark(text: Column) -> Column:
        return F.struct(text.alias("text"), F.lit(False).alias("loss"),
                        F.lit(None).cast("string").alias("uri"), F.lit(None).cast("long").alias("tokens"))

    def segments(turn: Column, at: Column) -> Column:
        opening = F.concat(F.lit("<turn:"), F.replace(escape(turn["role"]), F.lit(">"), F.lit("&gt;")),
                           F.lit(">\n"))
        body = F.transform(turn["parts"],
                           lambda part, j: visitor.visit(part, at, j, turn["role"] == learned_role))
        return F.concat(F.array(mark(opening)), body, F.array(mark(F.lit(CLOSE))))

    laid = grouped.select("conv_id", F.flatten(F.transform("turns", segments)).alias("all"))
    attached = F.filter("all", lambda s: s["tokens"].isNotNull())
    return laid.select(
        "conv_id",
        F.transform("all", lambda s: F.struct(s["text"].alias("text"), s["loss"].alias("loss"))).alias("segments"),
        F.transform(attached, lambda s: F.struct(s["text"].alias("placeholder"), s["uri"].alias("uri"),
                                                 s["tokens"].alias("tokens"))).alias("attachments"),
        F.aggregate(attached, F.lit(0).cast("long"), lambda n, s: n + s["tokens"]).alias("attachment_tokens"))


def formatted(segments: Column) -> Column:
    """The training string."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """The original text under the loss mask."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]),
                                    lambda s: unescape(s["text"])), "")


def read_turns(text: Column) -> Column:
    """Parse a training string back to its turns (``role``, ``text``)."""
    pieces = F.split(text, CLOSE, -1)
    whole = F.slice(pieces, F.lit(1), F.size(pieces) - 1)

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, ">", 1)
        body = F.substr(piece, F.length(role) + 3)
        return F.struct(unescape(F.replace(F.substr(role, F.lit(len("<turn:") + 1)), F.lit("&gt;"),
                                           F.lit(">"))).alias("role"), unescape(body).alias("text"))

    return F.transform(whole, turn)


def chat_digest(turns: DataFrame) -> DataFrame:
    """Format conversations of plain text and state what can be read back from the result.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Returns per
    conversation the number and SHA-256 of the turns parsed from the training
    string, length and SHA-256 of the text under the loss, and the length of
    the string.
    """
    laid = format_chat(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    read = laid.select("conv_id", formatted(F.col("segments")).alias("string"),
                       learned_text(F.col("segments")).alias("loss"))
    read = read.select("*", read_turns(F.col("string")).alias("turns"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("string").cast("long").alias("formatted_chars"))
