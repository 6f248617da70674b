"""Chat records of any known layout, rendered with one turn template.

Records arrive as JSON text in different layouts.  The hash of a record's
nested field paths (its fingerprint) selects a declarative mapping, an SQL
expression that turns that layout into ``array<struct<role, text>>``.  The
template then marks the turns, and texts that hold its control strings are
escaped so that the rendered text can be read back exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role string, text string>>"


class Layout(NamedTuple):
    """``turns`` reads the variant column ``record``; ``example`` shows the fields."""

    name: str
    example: str
    turns: str


def _single(**roles: str) -> str:
    """Turns from one field for each role; a missing field gives no turn."""
    turns = ", ".join(f"named_struct('role', '{role}', 'text', variant_get(record, '$.{field}', 'string'))"
                      for role, field in roles.items())
    return f"array({turns})"


def _listed(field: str, role: str, text: str) -> str:
    return (f"transform(variant_get(record, '$.{field}', 'array<struct<{role} string, {text} string>>'), "
            f"m -> named_struct('role', m.{role}, 'text', m.{text}))")


LAYOUTS = (
    Layout("messages", '{"messages": [{"role": "", "content": ""}]}', _listed("messages", "role", "content")),
    Layout("conversations", '{"conversations": [{"from": "", "value": ""}]}',
           "transform(" + _listed("conversations", "from", "value") + ", t -> named_struct('role', "
           "CASE t.role WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE t.role END, 'text', t.text))"),
    Layout("prompt", '{"prompt": "", "completion": ""}', _single(user="prompt", assistant="completion")),
    Layout("instruction", '{"instruction": "", "response": ""}',
           _single(user="instruction", assistant="response")),
    Layout("instruction with system", '{"system": "", "instruction": "", "response": ""}',
           _single(system="system", user="instruction", assistant="response")),
    Layout("instruction with input", '{"instruction": "", "input": "", "output": ""}',
           "array(named_struct('role', 'user', 'text', concat_ws('\\n\\n', "
           "variant_get(record, '$.instruction', 'string'), nullif(variant_get(record, '$.input', 'string'), ''))), "
           "named_struct('role', 'assistant', 'text', variant_get(record, '$.output', 'string')))"),
)


def fingerprint(record: Column) -> Column:
    """Hash of the nested field paths of a variant; the types of the values don't count."""
    paths = F.regexp_replace(F.schema_of_variant(record),
                             r"\b(STRING|VOID|BIGINT|BOOLEAN|DOUBLE|DECIMAL\(\d+,\s*\d+\))(?=[,>]|$)", "_")
    return F.xxhash64(paths)


def canonical_turns(records: DataFrame, record: str = "record",
                    layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Add ``layout`` and ``turns``; both are null for a layout that no mapping knows,
    and for a null record or one that is not JSON.

    The mapping table has one row for each known layout and is a constant of
    the plan.  A null role or text becomes an empty string.
    """
    spark = records.sparkSession
    known = spark.createDataFrame([(x.name, x.example) for x in layouts], "name string, example string")
    prints = {r.name: r.print for r in known.select(
        "name", fingerprint(F.parse_json("example")).alias("print")).collect()}
    parsed = (records.withColumn("_record", F.try_parse_json(record))
              .withColumn("_print", fingerprint(F.col("_record"))))
    layout, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for x in layouts:
        chosen = F.col("_print") == prints[x.name]
        layout = F.when(chosen, F.lit(x.name)).otherwise(layout)
        turns = F.when(chosen, F.expr(x.turns.replace("(record,", "(_record,"))).otherwise(turns)
    filled = F.transform(turns, lambda t: F.struct(
        F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    return parsed.withColumns({"layout": layout, "turns": filled}).drop("_record", "_print")


# A turn is rendered as <s>[INST]role[/INST]text</s>.
START, OPEN, CLOSE, END = "<s>", "[INST]", "[/INST]", "</s>"

_CONTROL = r"(<(?=/?s>)|\[(?=/?INST\]))"
_ESCAPED = r"([<\[])\\(?=/?(?:s>|INST\]))"


def escaped(text: Column) -> Column:
    """Double every backslash, then break each control string after its first character."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.replace(F.regexp_replace(text, _ESCAPED, "$1"), F.lit("\\\\"), F.lit("\\"))


def render(chats: DataFrame) -> DataFrame:
    """Replace ``turns`` by ``segments``, whose texts joined in order are the formatted chat.

    ``loss`` marks the segments to train on: the texts of the assistant's
    turns, without the marks around them.  No turns give no segments.
    """
    def segments(turn: Column) -> Column:
        head = F.concat(F.lit(START + OPEN), escaped(turn["role"]), F.lit(CLOSE))
        return F.array(*(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in (
            (head, F.lit(False)), (escaped(turn["text"]), turn["role"] == "assistant"),
            (F.lit(END), F.lit(False)))))

    return chats.withColumn("segments", F.flatten(F.transform("turns", segments))).drop("turns")


def formatted(segments: str | Column = "segments") -> Column:
    """The formatted chat as one text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def parse(text: Column) -> Column:
    """The turns of a formatted chat."""
    def turn(part: Column) -> Column:
        at = F.instr(part, F.lit(CLOSE))
        return F.struct(
            unescaped(F.substring(part, F.lit(len(START + OPEN) + 1), at - len(START + OPEN) - 1)).alias("role"),
            unescaped(F.substring(part, at + len(CLOSE), F.length(part))).alias("text"))

    return F.transform(F.filter(F.split(text, END), lambda p: p != ""), turn)


def digests(rendered: DataFrame) -> DataFrame:
    """Sizes and digests of rendered chats, read back from the formatted text and the loss mask."""
    turns = F.transform("parsed", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"]))
    return (rendered.withColumns({"formatted": formatted(), "trained": F.array_join(loss, "")})
            .withColumn("parsed", parse(F.col("formatted")))
            .select("conv_id", F.size("parsed").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
                    F.length("trained").cast("long").alias("loss_chars"),
                    F.sha2("trained", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))


def format_records(records: DataFrame) -> DataFrame:
    """Read, render and digest chat records (conv_id, record)."""
    return digests(render(canonical_turns(records).filter("turns IS NOT NULL")))
