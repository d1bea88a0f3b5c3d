r"""Conversations of any known layout as one formatted text with a loss mask.

Chat data comes as rows of turns, lists of messages, or prompts with answers,
and a table read from mixed records holds the columns of several layouts, most
of them null in any one row.  The nested field paths that a row fills are
hashed to a fingerprint, which selects the mapping to canonical turns.

The template writes a turn as ``<s>role``, a line break, the text, ``</s>``.
Control strings inside a text get a backslash after their bracket, one more if
some are there already, so that they can be told from the template's own and
read back unchanged."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BEGIN, END = "<s>", "</s>"
#: A bracket, the backslashes that hide it, and the rest of a control string.
_CONTROL = r"(/?s>|/?INST\]|/?SYS\]|/?SYS>>)"
HIDE, SHOW = rf"([<\[])(\\*){_CONTROL}", rf"([<\[])\\(\\*){_CONTROL}"


def hidden(text: Column) -> Column:
    return F.regexp_replace(text, HIDE, r"$1\\$2$3")


def shown(text: Column) -> Column:
    return F.regexp_replace(text, SHOW, "$1$2$3")


@dataclass(frozen=True)
class Layout:
    """Field paths of a kind of record, and its turns as (role, text): a
    literal role or ``@path``, and the path of the text.  ``each`` is a list
    whose items hold the paths, ``order`` the column that sorts rows which are
    single turns."""

    required: tuple[str, ...]
    turns: tuple[tuple[str, str], ...]
    optional: tuple[str, ...] = ()
    each: str = ""
    order: str = ""

    def paths(self) -> list[str]:
        return sorted((*self.required, *self.optional))

    def fingerprints(self) -> list[str]:
        """Of the required paths with any choice of the optional ones."""
        return [fingerprint(self.required + more) for n in range(len(self.optional) + 1)
                for more in combinations(self.optional, n) if self.required + more]


#: Where a row fits several layouts, the first one counts.
LAYOUTS = (
    Layout(("messages[].role", "messages[].content"), (("@role", "content"),), each="messages"),
    Layout(("conversations[].from", "conversations[].value"), (("@from", "value"),), each="conversations"),
    Layout((), (("@role", "text"),), ("turn", "role", "text"), order="turn"),
    Layout(("instruction", "output"), (("user", "instruction"), ("user", "input"), ("assistant", "output")), ("input",)),
    Layout(("prompt", "completion"), (("system", "system"), ("user", "prompt"), ("assistant", "completion")), ("system",)),
)
TURNS = "array<struct<role:string,text:string>>"


def fingerprint(paths: tuple[str, ...]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def has_path(df: DataFrame, path: str) -> bool:
    column, _, item = path.partition("[].")
    kind = next((f.dataType for f in df.schema if f.name == column), None)
    return kind is not None and (not item or item in getattr(getattr(kind, "elementType", None), "names", ()))


def row_fingerprint(df: DataFrame, layout: Layout) -> Column:
    """Hash of the layout's paths that a row fills."""
    filled = [F.when(F.col(p.partition("[]")[0]).isNotNull(), F.lit(p)) for p in layout.paths() if has_path(df, p)]
    return F.sha2(F.concat_ws("\n", *filled), 256)


def layout_turns(df: DataFrame, layout: Layout) -> Column:
    """The row's turns, read as the layout says."""
    def turn(role: str, text: str, item: Column | None = None) -> Column:
        def value(path: str) -> Column:
            if item is not None:
                return item[path].cast("string")
            return F.col(path).cast("string") if has_path(df, path) else F.lit(None).cast("string")
        return F.struct((value(role[1:]) if role[0] == "@" else F.lit(role)).alias("role"), value(text).alias("text"))

    if layout.each:
        return F.transform(layout.each, lambda item: turn(*layout.turns[0], item))
    turns = F.array(*[turn(*t) for t in layout.turns])
    return turns if layout.order else F.filter(turns, lambda t: t["text"].isNotNull())


def canonical_turns(df: DataFrame, conversation: str = "conv_id", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """(conv_id, turn, part, role, text) of every row; role and text are never
    null.  Columns of no layout are ignored.  A row without a known layout or
    without turns gives one row whose part is null.  In a table of single turns
    a row that is null throughout is an empty turn."""
    turns, order = F.lit(None).cast(TURNS), F.lit(None).cast("long")
    for layout in reversed(layouts):
        needed = [layout.order] if layout.order else layout.required
        if all(has_path(df, p) for p in needed):
            own, position = layout_turns(df, layout), F.col(layout.order).cast("long") if layout.order else F.lit(0).cast("long")
            fits = row_fingerprint(df, layout).isin(layout.fingerprints())
            turns = F.when(fits, own).otherwise(F.coalesce(turns, own) if layout.order else turns)
            order = F.when(fits, position).otherwise(order)
    return (df.select(F.col(conversation).alias("conv_id"), order.alias("turn"), F.posexplode_outer(turns).alias("part", "_turn"))
            .select("conv_id", "turn", "part", F.translate(F.coalesce("_turn.role", F.lit("")), "\n", " ").alias("role"),
                    F.coalesce("_turn.text", F.lit("")).alias("text")))


def formatted_chats(turns: DataFrame, trained: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """(conv_id, formatted, loss): the text of each conversation, and the spans
    (start, length in code points) that count for the loss, those of the texts
    of ``trained`` roles.

    Turns follow their number; ties are ordered by role and text, and repeated
    rows are turns of their own.  A line break in a role becomes a blank.  A
    conversation is one value of the result and so has to fit in one task."""
    order = Window.partitionBy("conv_id").orderBy("turn", "part", "role", "text")
    head, body = F.concat(F.lit(BEGIN), hidden("role"), F.lit("\n")), hidden("text")
    placed = (turns.withColumn("head", head).withColumn("body", body).withColumn("piece", F.when(F.col("part").isNull(), "").otherwise(F.concat("head", "body", F.lit(END))))
              .withColumn("end", F.sum(F.length("piece")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("row", F.row_number().over(order)))
    span = F.struct((F.col("end") - len(END) - F.length("body")).alias("start"), F.length("body").cast("long").alias("length"))
    return (placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("row", "piece"))).alias("pieces"),
                                          F.array_sort(F.collect_list(F.when(F.col("part").isNotNull() & F.col("role").isin(*trained), span))).alias("loss"))
            .select("conv_id", F.array_join("pieces.piece", "").alias("formatted"), "loss"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of (role, text)."""
    pieces = F.filter(F.split(formatted, END, -1), lambda p: p != "")

    def turn(piece: Column) -> Column:
        inner = F.substr(piece, F.lit(len(BEGIN) + 1))
        at = F.instr(inner, "\n")
        return F.struct(shown(F.substr(inner, F.lit(1), at - 1)).alias("role"), shown(F.substr(inner, at + 1)).alias("text"))

    return F.transform(pieces, turn)


def read_loss(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, in order."""
    return F.transform(loss, lambda s: shown(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back from each: its
    turns, and the text that counts for the loss."""
    chats = formatted_chats(canonical_turns(conversations)).withColumn("turns", read_turns(F.col("formatted")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(read_loss(F.col("formatted"), F.col("loss")), "")
    return (chats.withColumn("_learned", learned)
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                    F.length("_learned").cast("long").alias("loss_chars"), F.sha2("_learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars"), "formatted", "loss"))
