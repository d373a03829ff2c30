"""Format conversations into training windows that fit a token budget, using only DataFrame functions.

Prefix sums of per-turn token counts split each conversation at turn boundaries. Every window starts with the system turn
and overlaps the previous window by a short history. Each turn is new in exactly one window, and assistant text is
included in the loss mask only in that window.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    greatest,
    inline_outer,
    least,
    lit,
    nullif,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    zip_with,
)

from shoplake.llm.prefix_sums import with_exclusive_prefix_sums
from shoplake.operators.joins import join_null_safe
from shoplake.scratch import materialize


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``after_role``, text, ``closing``.

    The markers and the ``reserved`` strings are control strings. When one appears in a role or text, its first
    character is escaped as a character reference such as ``&#60;``, so content can never open or close a turn.
    """

    opening: str = "<|"
    after_role: str = "|>\n"
    closing: str = "</s>\n"
    reserved: tuple[str, ...] = (
        "<s>",
        "<unk>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )

    def __post_init__(self):
        for control in self.controls:
            if not control or control[0].isalnum() or set(control) & set("&#;\\"):
                raise ValueError(
                    f"A control string starts with a sign and holds none of & # ; \\, unlike {control!r}."
                )
        for marker in (self.after_role, self.closing):
            if any(
                marker.endswith(marker[:length]) for length in range(1, len(marker))
            ):
                raise ValueError(
                    f"{marker!r} ends as it begins, so a text before it could not be told from it."
                )

    @property
    def controls(self) -> list[str]:
        markers = (self.opening, self.after_role, self.closing, *self.reserved)
        return [marker.strip() or marker for marker in markers]

    def escape(self, text: Column) -> Column:
        text = replace(text, lit("&#"), lit("&#38;#"))
        for first_char in sorted({control[0] for control in self.controls}):
            lookahead = "|".join(
                rf"\Q{control}\E"
                for control in self.controls
                if control[0] == first_char
            )
            text = regexp_replace(
                text, rf"(?={lookahead})\Q{first_char}\E", f"&#{ord(first_char)};"
            )
        return text

    def unescape(self, text: Column) -> Column:
        for first_char in (*sorted({control[0] for control in self.controls}), "&"):
            text = replace(text, lit(f"&#{ord(first_char)};"), lit(first_char))
        return text

    def header(self, role: Column) -> Column:
        return concat(lit(self.opening), self.escape(role), lit(self.after_role))

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into the original ``role`` and ``text`` of each turn."""

        def parse_turn(rendered: Column) -> Column:
            parts = split(
                substr(rendered, lit(len(self.opening) + 1)),
                rf"\Q{self.after_role}\E",
                2,
            )
            return struct(
                self.unescape(parts[0]).alias("role"),
                self.unescape(parts[1]).alias("text"),
            )

        return transform(
            array_remove(split(formatted, rf"\Q{self.closing}\E"), ""), parse_turn
        )


def estimate_tokens(text: Column) -> Column:
    """Estimate the token count: one per run of up to four letters, plus one per other character except spaces."""
    return regexp_count(text, lit(r"\p{L}{1,4}|[^\p{L} ]"))


def format_chats(
    turns: DataFrame,
    *,
    template: ChatTemplate = ChatTemplate(),
    budget: int = 2048,
    history_turns: int = 2,
    history_tokens: int = 512,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
    learn_closing: bool = False,
    stretch_turns: int = 256,
) -> DataFrame:
    """Build training windows from ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Each window has ``conv_id``, ``first_turn`` (the zero-based position of its first new turn), ``text``, ``n_tokens``,
    ``n_repeated`` (the number of leading turns repeated from earlier windows), ``n_new`` and ``loss_spans``. A loss
    span holds the zero-based ``start`` and ``end`` code point offsets of a new assistant text, including its closing
    marker if ``learn_closing`` is set.

    History is limited to ``history_turns`` turns and ``history_tokens`` tokens, and is trimmed to fit the first new
    turn. Turns are never truncated: one that does not fit alongside the system turn gets its own window, flagged
    ``over_budget``. A new window also starts every ``stretch_turns`` turns, so a very long conversation can be split
    across tasks.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and text. Duplicate rows are kept as separate
    turns. A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Only the
    first turn can be the system turn. Empty input produces no windows.
    """
    if budget < 1 or not 0 <= history_turns < stretch_turns:
        raise ValueError(
            "The budget must be positive, and the history shorter than a stretch."
        )
    cleaned = turns.select(
        "conv_id",
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    rendered_turns = (
        _chunk_conversations(cleaned, history_turns, stretch_turns)
        .withColumns(
            {
                "header": template.header(col("role")),
                "body": template.escape(col("text")),
            }
        )
        .withColumn(
            "tokens",
            count_tokens(concat("header", "body", lit(template.closing))).cast("long"),
        )
    )
    windows = _plan_windows(
        _collect_turns(rendered_turns), budget, history_turns, history_tokens
    )
    return _render_windows(windows, template, learn_closing).withColumn(
        "over_budget", col("n_tokens") > budget
    )


def loss_texts(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text of each loss span in a :func:`format_chats` row."""
    return transform(
        "loss_spans",
        lambda span: template.unescape(
            substr("text", span["start"] + 1, span["end"] - span["start"])
        ),
    )


def _chunk_conversations(
    turns: DataFrame, history_turns: int, stretch_turns: int
) -> DataFrame:
    """Assign turns to chunks, adding ``origin`` (the chunk's start position) and ``carried`` (copied in as context).

    Positions are computed only for conversations longer than ``stretch_turns``. Their system turn is copied into every
    chunk, and the last turns of each chunk into the next, so chunks can be formatted independently.
    """
    lengths = turns.groupBy("conv_id").agg(count("*").alias("length"))
    long_convs = materialize(lengths.filter(col("length") > stretch_turns))
    defaults = {
        "origin": lit(0).cast("long"),
        "carried": lit(False),
        "opens": lit(True),
    }
    if long_convs.isEmpty():
        return turns.withColumns(defaults)

    sort_keys = [col("turn").asc_nulls_last(), "role", "text"]
    long_conv_turns = materialize(
        join_null_safe(turns, long_convs, ["conv_id"], "inner")
    )
    numbered = with_exclusive_prefix_sums(
        long_conv_turns, ["conv_id"], sort_keys, place=lit(1)
    )
    pos = col("place")
    last_pos = col("length") - 1
    stop = when((pos == 0) & (col("role") == "system"), last_pos).otherwise(
        least(pos + history_turns, last_pos)
    )
    chunked = (
        numbered.withColumn(
            "origin",
            explode(sequence(pos - pos % stretch_turns, stop, lit(stretch_turns))),
        )
        .withColumns({"carried": pos < col("origin"), "opens": pos == 0})
        .drop("place", "length")
    )
    return (
        join_null_safe(turns, long_convs, ["conv_id"], "left_anti")
        .withColumns(defaults)
        .unionByName(chunked)
    )


def _prefix_sums(values: Column) -> Column:
    """Return the cumulative sums of an array, with a leading 0."""
    initial = array(lit(0).cast("long"))
    return aggregate(
        values, initial, lambda acc, x: array_append(acc, element_at(acc, -1) + x)
    )


def _collect_turns(rendered_turns: DataFrame) -> DataFrame:
    """Aggregate to one row per chunk, with its sorted ``turns``, token prefix ``sums`` and context turn counts."""
    sort_keys = (col("turn").isNull().alias("unnumbered"), "turn", "role", "text")
    escaped = nullif("body", "text").alias("escaped")
    turn = struct(
        *sort_keys, (~col("opens")).alias("later"), "header", escaped, "tokens"
    )
    chunks = rendered_turns.groupBy("conv_id", "origin").agg(
        sort_array(collect_list(turn)).alias("turns"),
        count_if("carried").cast("int").alias("n_carried"),
    )
    first_turn = col("turns")[0]
    has_system = (first_turn["role"] == "system") & ~first_turn["later"]
    return chunks.withColumns(
        {"sums": _prefix_sums(col("turns.tokens")), "n_system": has_system.cast("int")}
    )


def _plan_windows(
    chunks: DataFrame, budget: int, history_turns: int, history_tokens: int
) -> DataFrame:
    """Split chunks into one row per window. History starts at index ``since`` and new turns at index ``first``."""
    token_sums = col("sums")
    n_system = col("n_system")
    n_turns = size("turns")

    def fits_budget(start: Column, last: Column) -> Column:
        return token_sums[n_system] + token_sums[last + 1] - token_sums[start] <= budget

    def start_window(first_new: Column) -> Column:
        latest_start = greatest(first_new, n_system)
        valid_starts = F.filter(
            sequence(greatest(first_new - history_turns, n_system), latest_start),
            lambda start: fits_budget(start, first_new)
            & (token_sums[first_new] - token_sums[start] <= history_tokens),
        )
        return struct(
            coalesce(array_min(valid_starts), latest_start).alias("since"),
            first_new.alias("first"),
        )

    def add_turn(spans: Column, turn_index: Column) -> Column:
        last_span = try_element_at(spans, lit(-1))
        extends_last = last_span.isNotNull() & (
            fits_budget(last_span["since"], turn_index) | (turn_index == n_system)
        )
        return when(extends_last, spans).otherwise(
            array_append(spans, start_window(turn_index))
        )

    def add_end_indices(spans: Column) -> Column:
        ends = array_append(F.slice(spans["first"], 2, n_turns), n_turns)
        return zip_with(spans, ends, lambda span, end: span.withField("end", end))

    empty_spans = array().cast("array<struct<since: int, first: int>>")
    spans = aggregate(
        sequence("n_carried", n_turns - 1), empty_spans, add_turn, add_end_indices
    )
    start = col("since")
    first_new = col("first")
    end = col("end")
    return chunks.select("*", inline_outer(spans)).select(
        "conv_id",
        (col("origin") + first_new - col("n_carried")).alias("first_turn"),
        concat(
            F.slice("turns", 1, n_system), F.slice("turns", start + 1, end - start)
        ).alias("turns"),
        (token_sums[n_system] + token_sums[end] - token_sums[start]).alias("n_tokens"),
        (n_system + first_new - start).alias("n_repeated"),
        (end - first_new).alias("n_new"),
    )


def _render_windows(
    windows: DataFrame, template: ChatTemplate, learn_closing: bool
) -> DataFrame:
    def render_turn(turn: Column) -> Column:
        return concat(
            turn["header"],
            coalesce(turn["escaped"], turn["text"]),
            lit(template.closing),
        )

    def get_loss_span(turn: Column, i: Column) -> Column:
        start = col("offsets")[i] + F.length(turn["header"])
        end = col("offsets")[i + 1] - (0 if learn_closing else len(template.closing))
        is_target = (turn["role"] == "assistant") & (i >= col("n_repeated"))
        return when(is_target, struct(start.alias("start"), end.alias("end")))

    return (
        windows.withColumn("parts", transform("turns", render_turn))
        .withColumn(
            "offsets", _prefix_sums(transform("parts", lambda part: F.length(part)))
        )
        .select(
            "conv_id",
            "first_turn",
            array_join("parts", "").alias("text"),
            array_compact(transform("turns", get_loss_span)).alias("loss_spans"),
            "n_tokens",
            "n_repeated",
            "n_new",
        )
    )


def audit_chats(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted windows and compute per-conversation checksums for reconciliation with the source.

    ``turns_sha256`` hashes role, newline, text, newline for each of the ``n_turns`` new turns. ``loss_sha256`` hashes
    the ``loss_chars`` characters in the loss spans. Partial SHA-256 digests cannot be merged, so unlike formatting,
    this requires each conversation's full text in a single task.
    """
    new_turns = F.slice(
        template.parse(col("text")), col("n_repeated") + 1, F.length("text")
    )
    transcript = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parsed_window = struct(
        "first_turn",
        array_join(transcript, "").alias("turns"),
        array_join(loss_texts(template), "").alias("loss"),
    )
    conversations = (
        windows.withColumn("turns", new_turns)
        .groupBy("conv_id")
        .agg(
            sort_array(collect_list(parsed_window)).alias("read"),
            F.sum(size("turns")).alias("n_turns"),
            F.sum(F.length("text")).alias("formatted_chars"),
            count("*").alias("n_windows"),
            F.max("n_tokens").alias("max_tokens"),
        )
    )
    loss_text = array_join("read.loss", "")
    return conversations.select(
        *("conv_id", "n_turns"),
        sha2(array_join("read.turns", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        *("formatted_chars", "n_windows", "max_tokens"),
    )
