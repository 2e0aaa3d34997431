r"""Chat formatting: typed content parts become one string per conversation, with a loss mask.

A turn is written as ``<|turn|>role<|text|>content<|end|>``. Every control string starts with
``<|``. In roles and texts a backslash is doubled and ``<`` becomes ``<\``, so no text, nor
two that meet, can pass for a control string, and the original can be read back exactly. Only DataFrame
functions are used. A conversation is one string, so its turns meet in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
PART_TYPE = "struct<type: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"


@dataclass(frozen=True)
class TokenCosts:
    """How many tokens of a model's input an attachment's placeholder expands to."""

    image_patch: int = 28
    audio_per_second: float = 25.0
    document_per_page: int = 1024


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<"), F.lit("<\\"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\"), F.lit("<")), F.lit("\\\\"), F.lit("\\"))


def text_part(text: Column) -> Column:
    """A list of one text part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"))).cast(
        "array<struct<type: string, text: string>>"
    )


def _field(part: Column, known: set[str], name: str, kind: str) -> Column:
    return part[name].cast(kind) if name in known else F.lit(None).cast(kind)


def flatten_parts(parts: Column, fields: set[str], costs: TokenCosts = TokenCosts()) -> tuple[Column, Column]:
    """The content string of typed parts, in order, and the list of attachments.

    Text parts are escaped; image, audio and document parts become ``<|image|>``,
    ``<|audio|>`` and ``<|document|>``. Parts of any other type become ``<|unknown|>``.
    An attachment holds its ``type``, its reference and its expanded number of tokens.
    ``fields`` names the fields that the parts have; missing sizes count as zero tokens.
    """
    kinds = F.array(F.lit("image"), F.lit("audio"), F.lit("document"))

    def kind(p: Column) -> Column:
        return F.when(F.array_contains(kinds, F.coalesce(p["type"], F.lit(""))), p["type"]).otherwise("unknown")

    def content(p: Column) -> Column:
        mark = F.concat(F.lit("<|"), kind(p), F.lit("|>"))
        return F.when(p["type"] == "text", escape(F.coalesce(p["text"], F.lit("")))).otherwise(mark)

    def attachment(p: Column) -> Column:
        size = {name: _field(p, fields, name, "double") for name in ("width", "height", "seconds", "pages")}
        tokens = (
            F.when(p["type"] == "image", F.ceil(size["width"] / costs.image_patch) * F.ceil(size["height"] / costs.image_patch))
            .when(p["type"] == "audio", F.ceil(size["seconds"] * costs.audio_per_second))
            .when(p["type"] == "document", (size["pages"] * costs.document_per_page).cast("long"))
        )
        return F.struct(kind(p).alias("type"), _field(p, fields, "ref", "string").alias("ref"), F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens"))

    parts = F.coalesce(parts, F.array())
    others = F.filter(parts, lambda p: ~F.coalesce(p["type"] == "text", F.lit(False)))
    return F.array_join(F.transform(parts, content), ""), F.transform(others, attachment)


def format_conversations(
    turns: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    parts_col: str = "parts",
    learn_from: str = "assistant",
    costs: TokenCosts = TokenCosts(),
) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``loss_spans``, ``attachments``.

    ``parts_col`` holds either text or an array of typed parts (see ``PART_TYPE``; ``type``
    and ``text`` are required). ``loss_spans`` lists the ``start`` (from 1) and ``length``, in
    characters, of each content of the role ``learn_from``. Turns are ordered by number, null
    first, and on ties by role and content; repeated rows stay. Null roles and texts
    count as empty; rows without a conversation form one of their own. An empty table gives
    an empty result.
    """
    parts = turns[f"`{parts_col}`"]
    kind = turns.schema[parts_col].dataType
    fields = {"type", "text"}
    if kind.typeName() == "array":
        fields = set(kind.elementType.names)
    else:
        parts = text_part(F.coalesce(parts, F.lit("")))
    content, attachments = flatten_parts(parts, fields, costs)
    role = F.coalesce(turns[f"`{role_col}`"], F.lit(""))
    flat = turns.select(
        turns[f"`{conv_col}`"].alias("conv_id"),
        F.struct(turns[f"`{turn_col}`"].alias("turn"), role.alias("role"), content.alias("content"), attachments.alias("attachments")).alias("t"),
    )
    whole = flat.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def written(t: Column) -> Column:
        return F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT), t["content"], F.lit(END))

    around = len(TURN) + len(TEXT)

    def spans(state: Column, t: Column) -> Column:
        """Adds a turn's span to the list and moves on by the turn's length."""
        head, size = F.char_length(escape(t["role"])) + around, F.char_length(t["content"])
        span = F.struct((state["at"] + head).alias("start"), size.alias("length"))
        return F.struct(
            (state["at"] + head + size + len(END)).alias("at"),
            F.when(t["role"] == learn_from, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
        )

    start = F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("spans"))
    return whole.select(
        "conv_id",
        F.array_join(F.transform("turns", written), "").alias("formatted"),
        F.aggregate("turns", start, spans)["spans"].alias("loss_spans"),
        F.flatten(F.transform("turns", lambda t: t["attachments"])).alias("attachments"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""
    written = F.filter(F.split(formatted, r"<\|turn\|>"), lambda t: t != "")
    return F.transform(
        written,
        lambda t: F.struct(
            unescape(F.substring_index(t, TEXT, 1)).alias("role"),
            unescape(F.replace(F.substring_index(t, TEXT, -1), F.lit(END), F.lit(""))).alias("text"),
        ),
    )


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, in order and without escapes."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"], s["length"]))), "")


def conversation_digests(turns: DataFrame, text_col: str = "text") -> DataFrame:
    """Format conversations, read them back and digest what was read, to prove the round trip."""
    whole = format_conversations(turns, parts_col=text_col)
    read = whole.select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
