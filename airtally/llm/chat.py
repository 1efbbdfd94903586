"""Convert conversations into training examples using only built-in column functions."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.llm.columns import id_column, let, clean_text_column

EXAMPLES_PER_BATCH = 64


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``opening``, role, ``separator``, text, ``closing``.

    The three delimiters and the ``reserved`` strings are control strings. Inside a role or text,
    each is escaped by inserting a backslash after its first character, even if backslashes are
    already there. Escaping is fully reversible and leaves all other text unchanged.
    """

    opening: str = "<s>"
    separator: str = "<|says|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self):
        suffixes = "".join(control[1:] for control in self.controls)
        if any(
            len(control) < 2 or "\\" in control or control[0] in suffixes
            for control in self.controls
        ):
            raise ValueError(
                "control strings need two characters, no backslash, "
                "and first characters that occur nowhere else in them"
            )
        if sum(a.startswith(b) for a in self.controls for b in self.controls) > len(
            self.controls
        ):
            raise ValueError("no control string may begin with another")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.opening, self.separator, self.closing, *self.reserved)

    def _first_characters(self) -> str:
        """Return a regex that captures the first character of a control string, escaped or not."""
        patterns = (
            rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
            for control in self.controls
        )
        first_chars = re.escape(
            "".join(sorted({control[0] for control in self.controls}))
        )
        return f"(?=[{first_chars}])({'|'.join(patterns)})"

    def escape(self, text: Column) -> Column:
        """Escape every control string in ``text``."""
        return F.regexp_replace(text, self._first_characters(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Undo ``escape``."""
        unescaped = F.regexp_replace(text, self._first_characters() + r"\\", "$1")
        return F.when(text.contains("\\"), unescaped).otherwise(text)

    def render(self, role: Column, escaped_text: Column) -> Column:
        """Format a single turn from its role and already escaped text."""
        header = F.concat(F.lit(self.opening), self.escape(role), F.lit(self.separator))
        return F.concat(header, escaped_text, F.lit(self.closing))

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of the original ``role, text`` structs."""

        def parse_turn(fields: Column) -> Column:
            role = F.substr(fields[0], F.lit(len(self.opening) + 1))
            return F.struct(
                self.unescape(role).alias("role"),
                self.unescape(fields[1]).alias("text"),
            )

        turns = F.filter(
            F.split(formatted, re.escape(self.closing)), lambda turn: turn != ""
        )
        separator = re.escape(self.separator)
        return F.transform(
            turns, lambda turn: let(F.split(turn, separator), parse_turn)
        )


def _build_transcripts(
    turns: DataFrame, template: ChatTemplate, assistant: str
) -> DataFrame:
    """Collect each conversation's rendered turns in order, with each reply's escaped length."""

    def render_turn(turn: Column) -> Column:
        return let(
            template.escape(turn.text),
            lambda text: F.struct(
                template.render(turn.role, text).alias("text"),
                F.when(turn.role == assistant, F.length(text)).alias("reply_length"),
            ),
        )

    sortable_turn = F.struct(
        F.isnull("turn"),
        "turn",
        clean_text_column("role").alias("role"),
        clean_text_column().alias("text"),
    )
    conversations = turns.groupBy(id_column("conv_id")).agg(
        F.collect_list(sortable_turn).alias("turns"), F.count("*").alias("n_turns")
    )
    return conversations.withColumn(
        "turns", F.transform(F.sort_array("turns"), render_turn)
    )


def _example_end_positions(keep_unanswered: bool) -> Column:
    """Return the index in ``turns`` of each example's last turn."""

    def index_if_example_end(turn: Column, index: Column) -> Column:
        is_unanswered_end = F.lit(keep_unanswered) & (index == F.size("turns") - 1)
        return F.when(turn.reply_length.isNotNull() | is_unanswered_end, index)

    return F.array_compact(F.transform("turns", index_if_example_end))


def _distribute_example_batches(transcripts: DataFrame) -> DataFrame:
    """Repartition each conversation's examples in batches, each with only the turns it needs."""
    batch_starts = F.sequence(F.lit(0), F.size("ends") - 1, F.lit(EXAMPLES_PER_BATCH))
    return (
        transcripts.filter(F.size("ends") > 0)
        .withColumn("first", F.explode(batch_starts))
        .withColumn("ends", F.slice("ends", F.col("first") + 1, EXAMPLES_PER_BATCH))
        .withColumn("turns", F.slice("turns", 1, F.element_at("ends", -1) + 1))
        .repartition("conv_id", "first")
    )


def _build_examples(batches: DataFrame, template: ChatTemplate) -> DataFrame:
    """Build one example per index in ``ends``, numbered starting at ``first``."""
    last_index = F.col("last")
    examples = batches.select("*", F.posexplode("ends").alias("place", "last")).select(
        "conv_id",
        (F.col("first") + F.col("place")).alias("example"),
        F.concat_ws("", F.slice("turns", 1, last_index + 1).text).alias("text"),
        F.coalesce(F.col("turns")[last_index].reply_length, F.lit(0)).alias(
            "reply_length"
        ),
        (last_index == F.col("n_turns") - 1).alias("is_whole"),
    )
    return examples.withColumn(
        "loss_end", F.length("text") - len(template.closing)
    ).select(
        "conv_id",
        "example",
        "text",
        (F.col("loss_end") - F.col("reply_length")).alias("loss_start"),
        "loss_end",
        "is_whole",
    )


def _expand_by_length(
    turns: DataFrame, template: ChatTemplate, assistant: str, keep_unanswered: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of ``expand_conversations`` separately for short and long conversations.

    A short conversation's examples stay in one partition, so per-conversation work needs no further
    shuffle. A long conversation's output grows quadratically, so its examples are repartitioned.
    """
    transcripts = _build_transcripts(turns, template, assistant).withColumns(
        {"ends": _example_end_positions(keep_unanswered), "first": F.lit(0)}
    )
    is_short = F.col("n_turns") <= EXAMPLES_PER_BATCH
    short_batches = transcripts.filter(is_short)
    long_batches = _distribute_example_batches(transcripts.filter(~is_short))
    return _build_examples(short_batches, template), _build_examples(
        long_batches, template
    )


def expand_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    assistant: str = "assistant",
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build one training example per assistant turn from ``conv_id, turn, role, text`` rows.

    Returns ``conv_id, example, text, loss_start, loss_end, is_whole``. ``text`` is all preceding
    turns followed by the reply. The loss mask covers only the reply text, as zero-based code point
    offsets with an exclusive end. ``is_whole`` marks an example that contains every turn. With
    ``keep_unanswered``, a conversation that ends without a reply also gets such an example, with
    an empty mask.

    Nothing is truncated. A conversation must fit in a single Spark value, as must its last example.
    Null roles and texts are treated as empty, null turn numbers sort last, and ties are broken by
    role and text. Duplicate rows are kept, and rows with a null id form one conversation. Other
    columns are ignored. Empty input produces no examples, nor by default does a conversation
    without a reply.
    """
    short_examples, long_examples = _expand_by_length(
        turns, template, assistant, keep_unanswered
    )
    return short_examples.union(long_examples)


def audit_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Summarise examples as one row per conversation, for reconciliation with the input.

    ``n_turns`` and ``turns_sha256`` (over role, newline, text, newline for each turn) come from
    parsing the ``is_whole`` example, and are null if there is none. ``loss_chars`` and
    ``loss_sha256`` describe the unescaped text covered by the loss masks, in example order.
    ``formatted_chars`` is the total length of all ``n_examples`` examples.
    """
    loss_text = F.substring(
        "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
    )

    def summarize_turns(turns: Column) -> Column:
        lines = F.transform(
            turns, lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
        )
        digest = F.sha2(F.concat_ws("", lines), 256)
        return F.struct(
            F.size(turns).cast("long").alias("n_turns"), digest.alias("turns_sha256")
        )

    parsed = examples.select(
        "conv_id",
        F.when(
            F.col("is_whole"), let(template.parse(F.col("text")), summarize_turns)
        ).alias("whole"),
        F.struct("example", let(loss_text, template.unescape).alias("text")).alias(
            "reply"
        ),
        F.length("text").alias("chars"),
    )
    conversations = parsed.groupBy("conv_id").agg(
        F.max("whole").alias("whole"),
        F.concat_ws("", F.sort_array(F.collect_list("reply")).text).alias("trained"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    return conversations.select(
        "conv_id",
        "whole.n_turns",
        "whole.turns_sha256",
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def audit_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    assistant: str = "assistant",
) -> DataFrame:
    """Expand every conversation, answered or not, and run ``audit_examples`` on the result.

    Short and long conversations are audited separately so that only long ones are shuffled again.
    """
    short_examples, long_examples = _expand_by_length(
        turns, template, assistant, keep_unanswered=True
    )
    return audit_examples(short_examples, template).union(
        audit_examples(long_examples, template)
    )
