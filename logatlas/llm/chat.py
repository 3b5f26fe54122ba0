r"""Format conversations as training windows within a token budget.

Template: a turn is `<|role|>`, a line break, its text, `<|end|>` and a line
break.  Where a text itself holds `<|`, a backslash is put between the two
characters (one more if there are some), so markers can't be forged and texts
can be read back exactly.

Windows: running sums of the turns' tokens place each turn.  A window takes the
turns that lie in one stretch of the conversation; a turn across the border of
two stretches gets a window of its own, unless it fits into the first.  Each window starts with the
conversation's system turn and repeats the latest turns before it, up to
`history` tokens.  Only assistant turns at their own place are targets: what is
repeated is context, so every answer is learned once.

By the token counts given, a window exceeds the budget only if the system turn and
a single turn do.  The default counts are estimates that err high.
Running sums are taken per stretch of turn numbers first, then over stretches,
so a conversation of any length is spread over tasks.

Everything is built from DataFrame functions.  Defined results: null roles and
texts are empty ones.  Turns are ordered by turn (nulls first), role and text,
and each row is a turn, repeated rows included.  Rows without a conversation id
form one conversation.  Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET_TOKENS = 1024
HISTORY_TOKENS = 192
MARKER_TOKENS = 11  # of a turn, with the role's name
_TURNS_PER_STRETCH = 512

TURN = r"(?s)<\|(.*?)\|>\n(.*?)<\|end\|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    return F.regexp_replace(escape(role), r"\|(\\*)>", r"|$1\\>")


def _unescape_role(role: Column) -> Column:
    return unescape(F.regexp_replace(role, r"\|(\\*)\\>", r"|$1>"))


def estimated_tokens(text: Column) -> Column:
    """A high estimate of a byte-level vocabulary's tokens: two letters make one, all
    other characters count by their bytes, and blanks belong to the word after them."""
    beyond_ascii = F.octet_length(text) - F.char_length(text)
    return F.regexp_count(text, F.lit(r"[A-Za-z]{1,2}|[^A-Za-z ]| (?= )")) + beyond_ascii


def _numbered(conversations: DataFrame, tokens) -> DataFrame:
    """Each turn with its place, the tokens before it, and the system turn that
    opens its conversation, if one does."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.select(
        F.col("conv_id").alias("conv"), "turn", role.alias("role"), text.alias("text"),
        (tokens(escape(text)) + MARKER_TOKENS).cast("bigint").alias("tokens"),
        F.coalesce(F.floor(F.col("turn") / _TURNS_PER_STRETCH), F.lit(-(1 << 62))).alias("stretch"),
    )
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, 0)
    stretches = (
        turns.groupBy(F.col("conv").alias("conv_id"), F.col("stretch").alias("part"))
        .agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows"),
             F.min(F.struct("turn", "role", "text", "tokens")).alias("first"))
        .withColumnRenamed("part", "stretch")
        .select(
            "conv_id", F.col("stretch").alias("part"),
            F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("tokens_before"),
            F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
            F.first("first").over(so_far).alias("first"),
        )
    )
    here = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    opens = F.col("first.role") == "system"
    return turns.join(stretches, F.col("conv").eqNullSafe(F.col("conv_id")) & (F.col("stretch") == F.col("part"))).select(
        "conv_id", "role", "text", turns["tokens"],
        (F.col("rows_before") + F.row_number().over(here) - 1).alias("place"),
        (F.col("tokens_before") + F.sum(turns["tokens"]).over(here.rowsBetween(Window.unboundedPreceding, 0)) - turns["tokens"]).alias("before"),
        F.when(opens, F.col("first.text")).alias("system"),
        F.when(opens, F.col("first.tokens")).otherwise(0).alias("system_tokens"),
    )


def format_conversations(
    conversations: DataFrame, budget: int = BUDGET_TOKENS, history: int = HISTORY_TOKENS, tokens=estimated_tokens
) -> DataFrame:
    """(conv_id, window, text, repeated, targets): the formatted windows, how many
    turns at the start of each are repeated, and the stretches to learn (start and
    end in characters, end exclusive).  Window numbers rise but may leave gaps.

    `conversations` has conv_id, turn, role and text; `tokens` gives the token
    count of a text column.
    """
    turns = _numbered(conversations, tokens)
    is_system = F.col("system").isNotNull() & (F.col("place") == 0)
    room = F.greatest(F.lit(budget - history) - F.col("system_tokens"), F.lit(1))
    placed = turns.select(
        "*", is_system.alias("is_system"), room.alias("room"),
        F.when(is_system, 0).otherwise(F.col("before") - F.col("system_tokens")).alias("start"),
    )
    stretch = F.floor(F.col("start") / F.col("room"))
    crosses = (F.floor((F.col("start") + F.col("tokens") - 1) / F.col("room")) > stretch) & (F.col("start") % F.col("room") != 0)
    # A turn across the border stays with those before it if there is room for all.
    placed = placed.withColumn("stretch", stretch)
    begun = F.sum(F.when(F.col("is_system"), 0).otherwise(F.col("tokens"))).over(Window.partitionBy("conv_id", "stretch"))
    own = F.when(F.col("is_system"), 0).otherwise(2 * F.col("stretch") + (crosses & (begun > F.col("room"))).cast("int"))
    last = F.when(F.col("is_system"), 0).otherwise(2 * F.floor((F.col("start") + history) / F.col("room")) + 1)
    shown = placed.withColumn("own", own).withColumn("last", last).withColumn("window", F.explode(F.sequence("own", "last")))

    together = Window.partitionBy("conv_id", "window")
    is_own = F.col("own") == F.col("window")
    opening = F.min(F.when(is_own, F.col("start"))).over(together)
    left = F.lit(budget) - F.col("system_tokens") - F.sum(F.when(is_own & ~F.col("is_system"), F.col("tokens"))).over(together)
    turn = F.struct("place", is_own.alias("own"), "role", "text")
    windows = (
        shown.withColumn("opening", opening).withColumn("left", left)
        .where(is_own | (F.col("opening") - F.col("start") <= F.least(F.lit(history), F.col("left"))))
        .groupBy("conv_id", "window")
        .agg(F.array_sort(F.collect_list(turn)).alias("turns"), F.first("system").alias("system"))
    )
    again = F.struct(F.lit(0).cast("bigint").alias("place"), F.lit(False).alias("own"), F.lit("system").alias("role"), F.col("system").alias("text"))
    turns_shown = F.when((F.col("window") > 0) & F.col("system").isNotNull(), F.concat(F.array(again), "turns")).otherwise(F.col("turns"))
    marked = F.transform(turns_shown, lambda t: F.struct(
        F.concat(F.lit("<|"), _escape_role(t["role"]), F.lit("|>\n")).alias("head"), escape(t["text"]).alias("body"),
        t["own"].alias("own"), (t["own"] & (t["role"] == "assistant")).alias("target")))
    end = "<|end|>\n"
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("targets"))

    def measure(done: Column, t: Column) -> Column:
        start = done["at"] + F.char_length(t["head"])
        stop = start + F.char_length(t["body"])
        return F.struct((stop + len(end)).alias("at"), F.when(
            t["target"], F.array_append(done["targets"], F.struct(start.alias("start"), stop.alias("end")))
        ).otherwise(done["targets"]).alias("targets"))

    return windows.select("conv_id", "window", marked.alias("marked")).select(
        "conv_id", "window",
        F.array_join(F.transform("marked", lambda t: F.concat(t["head"], t["body"], F.lit(end))), "").alias("text"),
        F.size(F.filter("marked", lambda t: ~t["own"])).alias("repeated"),
        F.aggregate("marked", nothing, measure, lambda done: done["targets"]).alias("targets"),
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """Formatted windows with what they say: `turns` (role, text), those repeated
    left out, and `learned`, the texts under the targets."""
    both = F.arrays_zip(
        F.regexp_extract_all("text", F.lit(TURN), F.lit(1)).alias("role"),
        F.regexp_extract_all("text", F.lit(TURN), F.lit(2)).alias("text"),
    )
    new = F.slice(both, F.col("repeated") + 1, F.greatest(F.size(both), F.lit(1)))
    return windows.select(
        "*",
        F.transform(new, lambda t: F.struct(_unescape_role(t["role"]).alias("role"), unescape(t["text"]).alias("text"))).alias("turns"),
        F.transform("targets", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"]))).alias("learned"),
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    """(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars):
    each conversation as read back from its windows."""
    whole = read_windows(windows).groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("window", "turns", "learned"))).alias("w"),
        F.sum(F.char_length("text")).cast("bigint").alias("formatted_chars"),
    )
    turns = F.flatten(F.transform("w", lambda w: w["turns"]))
    loss = F.array_join(F.flatten(F.transform("w", lambda w: w["learned"])), "")
    lines = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return whole.select(
        "conv_id", F.size(turns).cast("bigint").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length(loss).cast("bigint").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars",
    )
