"""Chat records of different layouts as canonical turns, and turns as training text.

Each record is a variant. Those of its nested field paths that layouts use are
hashed, and the hash selects the declarative mapping of its layout, which names
where roles and texts lie. Other fields, such as ids and sources, do not matter. The template puts control strings around every turn. The same
strings inside a text are escaped, so a text can neither end its turn nor begin
another, and reading the output back gives every text unchanged. Everything
here is built from Spark's own functions.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqsync.llm.labels import free_name

TURNS = "array<struct<role:string,text:string>>"
BEGIN, END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"


@dataclass(frozen=True)
class Layout:
    """An example that shows the field paths, and SQL for the turns of a record ``r``."""

    name: str
    example: str
    turns: str


def _pairs(*fields: tuple[str, str]) -> str:
    """Turns from top-level fields, each with a fixed role; absent texts give no turn."""
    turns = ", ".join(f"named_struct('role', '{role}', 'text', try_variant_get(r, '$.{field}', "
                      "'string'))" for role, field in fields)
    return f"filter(array({turns}), t -> t.text is not null)"


def _listed(field: str, role: str, text: str) -> str:
    """Turns from a list of objects, with other names of the two speakers made canonical."""
    items = f"try_variant_get(r, '$.{field}', 'array<struct<`{role}`:string,`{text}`:string>>')"
    name = f"case m.`{role}` when 'human' then 'user' when 'gpt' then 'assistant' else m.`{role}` end"
    return f"transform({items}, m -> named_struct('role', {name}, 'text', m.`{text}`))"


LAYOUTS = (
    Layout("turn", '{"role": "", "text": ""}',
           "array(named_struct('role', try_variant_get(r, '$.role', 'string'), "
           "'text', try_variant_get(r, '$.text', 'string')))"),
    Layout("messages", '{"messages": [{"role": "", "content": ""}]}',
           _listed("messages", "role", "content")),
    Layout("conversations", '{"conversations": [{"from": "", "value": ""}]}',
           _listed("conversations", "from", "value")),
    Layout("instruction", '{"instruction": "", "output": ""}',
           _pairs(("user", "instruction"), ("assistant", "output"))),
    Layout("instruction with input", '{"instruction": "", "input": "", "output": ""}',
           "array(named_struct('role', 'user', 'text', concat_ws('\\n\\n', "
           "try_variant_get(r, '$.instruction', 'string'), "
           "nullif(try_variant_get(r, '$.input', 'string'), ''))), "
           "named_struct('role', 'assistant', 'text', try_variant_get(r, '$.output', 'string')))"),
    Layout("prompt and completion", '{"prompt": "", "completion": ""}',
           _pairs(("user", "prompt"), ("assistant", "completion"))),
    Layout("prompt and response", '{"prompt": "", "response": ""}',
           _pairs(("user", "prompt"), ("assistant", "response"))),
    Layout("system, prompt and response", '{"system": "", "prompt": "", "response": ""}',
           _pairs(("system", "system"), ("user", "prompt"), ("assistant", "response"))),
)


def field_paths(example, at: str = "$") -> list[str]:
    """Paths of all fields in a parsed record; a list is known by its first item."""
    if isinstance(example, list):
        return field_paths(example[0], f"{at}[0]") if example else []
    if not isinstance(example, dict):
        return [at]
    return [path for name, value in example.items() for path in field_paths(value, f"{at}.{name}")]


def used_paths(record: Column, layouts: tuple[Layout, ...]) -> Column:
    """Paths that some layout uses and ``record`` has, if only with a null, in order."""
    every = sorted({path for layout in layouts for path in field_paths(json.loads(layout.example))})
    return F.array_compact(F.array(*(
        F.when(F.try_variant_get(record, path, "variant").isNotNull(), path) for path in every)))


def fingerprint(paths: Column) -> Column:
    """Hash that stands for a set of field paths."""
    return F.xxhash64(F.array_join(paths, "\n"))


def _layout_hash(layout: Layout) -> Column:
    return fingerprint(F.array(*map(F.lit, sorted(field_paths(json.loads(layout.example))))))


def canonical_turns(records: DataFrame, record: str, into: str = "turns",
                    layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``records`` with an array of turns (``role``, ``text``) taken from the variant ``record``.

    A record that is null, or that has not all fields of one layout and none that
    only others use, has null turns; ``unmatched_records`` tells why.
    """
    found = free_name(records, "layout")
    hashed = records.withColumn(found, fingerprint(used_paths(F.col(f"`{record}`"), layouts)))
    turns = F.lit(None).cast(TURNS)
    for layout in reversed(layouts):
        mapped = F.expr(layout.turns.replace("(r,", f"(`{record}`,")).cast(TURNS)
        turns = F.when(F.col(found) == _layout_hash(layout), mapped).otherwise(turns)
    return hashed.withColumn(into, turns).drop(found)


def unmatched_records(records: DataFrame, record: str, into: str = "reason",
                      layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """The records that get no turns, each with the reason in ``into``."""
    paths = used_paths(F.col(f"`{record}`"), layouts)
    matched = fingerprint(paths).isin(*map(_layout_hash, layouts))
    reason = (F.when(F.col(f"`{record}`").isNull(), "no record")
              .when(F.size(paths) == 0, "no field of any layout")
              .otherwise(F.concat(F.lit("fields of no single layout: "), F.array_join(paths, ", "))))
    return records.where(~matched).withColumn(into, reason)


def escape(text: Column) -> Column:
    """Put a backslash before the bar of every ``<|``, behind those that are there already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One training text per conversation, with the parts that the loss is taken over.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``. Turns are
    ordered by ``turn``, and those with an equal number by role and text; a null
    role or text counts as empty, and rows without a ``conv_id`` form one
    conversation. Returns ``conv_id``, ``formatted`` and ``loss_mask``, an array
    of ``start`` and ``size`` in UTF-8 bytes of ``formatted``, one per assistant
    text.
    """
    role = F.url_encode(F.coalesce("role", F.lit("")))
    text = escape(F.coalesce("text", F.lit("")))
    before = (Window.partitionBy("conv_id").orderBy("turn", "role", "text")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    head = F.concat(F.lit(BEGIN), "head", F.lit("\n"))
    size = F.octet_length("body").cast("long")
    placed = (turns.select("conv_id", "turn", "role", "text", role.alias("head"), text.alias("body"))
              .withColumn("head", head)
              .withColumn("place", F.row_number().over(before))
              .withColumn("stop", F.sum(F.octet_length("head") + size + len(END)).over(before))
              .select("conv_id", F.struct(
                  "place", F.concat("head", "body", F.lit(END)).alias("piece"),
                  (F.col("stop") - len(END) - size).alias("start"), size.alias("size"),
                  F.coalesce(F.col("role") == LEARNED_ROLE, F.lit(False)).alias("learned"))
                  .alias("part")))
    parts = F.col("parts")
    return (placed.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"))
            .select("conv_id", F.array_join(parts["piece"], "").alias("formatted"), F.transform(
                F.filter(parts, lambda p: p["learned"]),
                lambda p: F.struct(p["start"].alias("start"), p["size"].alias("size")))
                .alias("loss_mask")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, with roles and texts as they were."""
    # Nothing stands before the first control string.
    pieces = F.filter(F.split(formatted, r"<\|im_start\|>", -1), lambda _, k: k > 0)

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        body = F.substr(piece, F.length(role) + 2, F.length(piece) - F.length(role) - 1 - len(END))
        return F.struct(F.url_decode(role).alias("role"), unescape(body).alias("text"))

    return F.transform(pieces, turn)


def conversation_report(rows: DataFrame) -> DataFrame:
    """Format conversations that are stored one turn per row, and read the output back.

    Returns per conversation the number of turns, a digest of all turns, and
    length and digest of the text under the loss mask, all from the formatted text.
    """
    record = F.to_variant_object(F.struct("role", "text"))
    turns = (canonical_turns(rows.select("conv_id", "turn", record.alias("record")), "record")
             .select("conv_id", "turn", F.inline("turns")))
    output = format_conversations(turns).select(
        "*", F.encode("formatted", "UTF-8").alias("bytes"), read_turns(F.col("formatted")).alias("turns"))
    learned = F.transform("loss_mask", lambda m: unescape(F.substr(
        "bytes", (m["start"] + 1).cast("int"), m["size"].cast("int")).cast("string")))
    told = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return output.withColumn("learned", F.array_join(learned, "")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(told, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
