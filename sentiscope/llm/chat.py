"""Chat formatting by schema fingerprint.

Chat records arrive as JSON in many layouts: lists of messages, prompts with
answers, instructions with inputs. The nested field paths of a record, hashed,
select the declarative mapping that turns it into canonical turns. Turns are
written with control strings around them; text that looks like a control
string is escaped and comes back unchanged when read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Layout name: field paths as fingerprinted, and where the turns are. A list
#: of messages names its path, role and text fields; other layouts name the
#: role and the fields (joined by a blank line where there are several) of each turn.
LAYOUTS = {
    "messages": ("OBJECT<messages: ARRAY<OBJECT<content, role>>>", ("messages", "role", "content")),
    "conversations": ("OBJECT<conversations: ARRAY<OBJECT<from, value>>>", ("conversations", "from", "value")),
    "completion": ("OBJECT<completion, prompt>", [("user", ["prompt"]), ("assistant", ["completion"])]),
    "response": ("OBJECT<prompt, response>", [("user", ["prompt"]), ("assistant", ["response"])]),
    "instruction": ("OBJECT<instruction, output>", [("user", ["instruction"]), ("assistant", ["output"])]),
    "instruction_input": ("OBJECT<input, instruction, output>",
                          [("user", ["instruction", "input"]), ("assistant", ["output"])]),
    "system_prompt": ("OBJECT<prompt, response, system>",
                      [("system", ["system"]), ("user", ["prompt"]), ("assistant", ["response"])]),
}

#: Other names of the canonical roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant"}

TURN, TEXT, END = "<turn>", "<text>", "</turn>"

TURNS = "array<struct<role: string, text: string>>"

#: Texts may be as long as Spark's strings; by default, JSON with one of over 20 million characters counts as malformed.
JSON_OPTIONS = {"maxStringLen": str(2 ** 31 - 1)}


def fingerprint(record: Column) -> Column:
    """Hash of the nested field paths of a variant, whatever the types of the values."""
    paths = F.regexp_replace(F.schema_of_variant(record), r": (?!OBJECT<|ARRAY<)[A-Z]+(\([0-9,]+\))?", "")
    return F.sha2(paths, 256)


def _turns(record: Column, layout) -> Column:
    if isinstance(layout, tuple):
        path, role, text = layout
        messages = F.variant_get(record, f"$.{path}", f"array<struct<`{role}`: string, `{text}`: string>>")
        known = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
        return F.transform(messages, lambda m: F.struct(
            F.coalesce(F.element_at(known, m[role]), m[role], F.lit("")).alias("role"),
            F.coalesce(m[text], F.lit("")).alias("text")))
    return F.array(*[F.struct(F.lit(role).alias("role"), F.concat_ws(
        "\n\n", *[F.coalesce(F.variant_get(record, f"$.{f}", "string"), F.lit("")) for f in fields]).alias("text"))
        for role, fields in layout])


def escape(text: Column) -> Column:
    """Without ``<``, so that no text can hold a control string."""
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def format_chats(records: DataFrame) -> DataFrame:
    """Add ``layout``, ``segments`` and ``formatted`` to rows with a JSON ``record``.

    ``segments`` are the pieces of the formatted text in order, each with a
    flag that says whether a model learns from it; only the texts of assistant
    turns are flagged. Null roles and texts count as empty. A record that is
    null, no JSON or of an unknown layout (also an empty list of messages)
    stays, with nulls in the three columns. Columns of these names are
    replaced; all others are carried along, whatever they are called.
    """
    paths, turns = F.col("fingerprint"), F.lit(None).cast(TURNS)
    layout = F.lit(None).cast("string")
    for name, (fields, where) in LAYOUTS.items():
        found = paths == F.sha2(F.lit(fields), 256)
        layout = F.when(found, name).otherwise(layout)
        turns = F.when(found, _turns(F.col("parsed"), where)).otherwise(turns)
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(F.concat(F.lit(TURN), escape(t.role), F.lit(TEXT)).alias("piece"), F.lit(False).alias("loss")),
        F.struct(escape(t.text).alias("piece"), (t.role == "assistant").alias("loss")),
        F.struct(F.lit(END).alias("piece"), F.lit(False).alias("loss")))))
    own = F.struct(*[F.col(f"`{c}`") for c in records.columns if c not in ("layout", "segments", "formatted")])
    return (records.select(own.alias("own"), F.from_json("record", "variant", JSON_OPTIONS).alias("parsed"))
            .withColumn("fingerprint", fingerprint(F.col("parsed")))
            .withColumn("layout", layout).withColumn("turns", turns)
            .withColumn("segments", segments)
            .select("own.*", "layout", "segments", F.array_join("segments.piece", "").alias("formatted")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of role and text."""
    marked = F.slice(F.split(formatted, TURN), F.lit(2), F.greatest(F.size(F.split(formatted, TURN)) - 1, F.lit(0)))
    return F.transform(marked, lambda t: F.struct(
        unescape(F.substring_index(t, TEXT, 1)).alias("role"),
        unescape(F.replace(F.substring_index(t, TEXT, -1), F.lit(END), F.lit(""))).alias("text")))


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, in order."""
    return unescape(F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: s.piece), ""))


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted chats back and sum each one up: conv_id, turns, digests and lengths.

    A chat without a formatted text has no turns and empty texts.
    """
    turns = F.coalesce(read_turns(F.col("formatted")), F.array().cast(TURNS))
    return (formatted.withColumn("turns", turns)
            .withColumn("learned", F.coalesce(learned_text(F.col("segments")), F.lit("")))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))),
                                        ""), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.coalesce(F.length("formatted"), F.lit(0)).cast("long").alias("formatted_chars")))
