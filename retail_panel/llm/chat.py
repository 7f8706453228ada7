"""Chat formatting: recognise a record's layout by its field paths and write it in one template."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_panel.llm.lines import let

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

#: Known layouts: the field paths of a record, sorted, and how its turns are read.
LAYOUTS = {
    "messages[].content messages[].role": "transform(r.messages, m -> named_struct('role', m.role, 'text', m.content))",
    "messages[].role messages[].text": "transform(r.messages, m -> named_struct('role', m.role, 'text', m.text))",
    "conversations[].from conversations[].value":
        "transform(r.conversations, m -> named_struct('role', CASE m.`from` WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.`from` END, 'text', m.value))",
    "completion prompt": "array(named_struct('role', 'user', 'text', r.prompt), named_struct('role', 'assistant', 'text', r.completion))",
    "prompt response": "array(named_struct('role', 'user', 'text', r.prompt), named_struct('role', 'assistant', 'text', r.response))",
    "instruction output": "array(named_struct('role', 'user', 'text', r.instruction), named_struct('role', 'assistant', 'text', r.output))",
    "input instruction output":
        "array(named_struct('role', 'user', 'text', concat_ws('\\n\\n', r.instruction, nullif(r.input, ''))), named_struct('role', 'assistant', 'text', r.output))",
}
#: All fields that the layouts read.
FIELDS = ("messages array<struct<role string, content string, text string>>, conversations array<struct<`from` string, value string>>, "
          "prompt string, completion string, response string, instruction string, input string, output string")


def field_paths(record: Column) -> Column:
    """Sorted paths of a JSON record's fields, one level into lists and objects."""
    def paths(key):
        inner = lambda value, mark: F.transform(F.json_object_keys(value), lambda name: F.concat(key, F.lit(mark), name))
        value = F.call_function("get_json_object", record, F.concat(F.lit("$['"), key, F.lit("']")))
        return let(value, lambda v: F.coalesce(
            F.when(v.startswith("["), inner(F.get_json_object(v, "$[0]"), "[].")),
            F.when(v.startswith("{"), inner(v, ".")), F.array(key)))

    return F.array_join(F.sort_array(F.flatten(F.transform(F.json_object_keys(record), paths))), " ")


def canonical_turns(records: DataFrame, record: str = "record") -> DataFrame:
    """Add ``turns``, a list of (role, text), read from JSON records of any known layout.

    The hash of a record's field paths selects the mapping.  ``turns`` is null
    for records that are null, malformed or of an unknown layout; null roles
    and texts become empty.
    """
    chosen = None
    for paths, mapping in LAYOUTS.items():
        is_this = F.col("layout_hash") == F.xxhash64(F.lit(paths))
        chosen = F.when(is_this, F.expr(mapping)) if chosen is None else chosen.when(is_this, F.expr(mapping))
    parsed = (records.drop("r", "layout_hash").withColumn("layout_hash", F.xxhash64(field_paths(F.col(record))))
              .withColumn("r", F.from_json(record, FIELDS, {"maxStringLen": str(2**31 - 1)})))
    empty = lambda value: F.coalesce(value, F.lit(""))
    return parsed.withColumn("turns", F.transform(chosen, lambda t: F.struct(
        empty(t["role"]).alias("role"), empty(t["text"]).alias("text")))).drop("r", "layout_hash")


def escaped(text: Column) -> Column:
    """Text in which no control string can occur: a backslash before each backslash and each bar after ``<``."""
    return F.regexp_replace(text, r"\\|(?<=<)\|", r"\\$0")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(records: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """Add ``segments``, (text, loss) pieces of the formatted chat, and ``formatted``, their concatenation.

    ``loss`` marks the pieces to learn from: the texts of ``learn_role``,
    without the marks around them.  Both are null where ``turns`` is null.
    """
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    pieces = lambda t: F.array(
        piece(F.concat(F.lit(START), escaped(t["role"]), F.lit(MIDDLE)), F.lit(False)),
        piece(escaped(t["text"]), t["role"] == learn_role), piece(F.lit(END), F.lit(False)))
    return (records.withColumn("segments", F.flatten(F.transform("turns", pieces)))
            .withColumn("formatted", F.when(F.col("segments").isNotNull(), F.array_join("segments.text", ""))))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted chat."""
    def turn(part):
        both = F.split(F.substr(part, F.lit(len(START) + 1)), r"<\|im_sep\|>")
        return let(both, lambda b: F.struct(unescaped(b[0]).alias("role"), unescaped(b[1]).alias("text")))

    return F.transform(F.filter(F.split(formatted, r"<\|im_end\|>"), lambda part: part != ""), turn)


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped and joined without a gap."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def records_of_turn_rows(rows: DataFrame) -> DataFrame:
    """One JSON record per ``conv_id`` from rows of (conv_id, turn, role, text).

    Turns follow ``turn``; rows with equal ``turn`` follow role and text, and
    repeated rows all stay.  Rows without a ``conv_id`` form one record.
    """
    message = F.struct(F.col("turn").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = F.transform(F.sort_array(F.collect_list(message)), lambda m: F.struct(m["role"].alias("role"), m["text"].alias("text")))
    return rows.groupBy("conv_id").agg(turns.alias("messages")).select("conv_id", F.to_json(F.struct("messages")).alias("record"))


def chat_digests(rows: DataFrame) -> DataFrame:
    """Format turn rows and digest what is read back from the output, one row per conversation."""
    chats = format_chats(canonical_turns(records_of_turn_rows(rows)))
    back = chats.withColumns({"back": read_turns(F.col("formatted")), "learned": loss_text(F.col("segments"))})
    lines = F.array_join(F.transform("back", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("back").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
