"""Build training conversations from reply trees using only DataFrame operations.

Messages have the columns ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. Self-joins
use pointer jumping to sum the scores along every root-to-leaf path, and the same jump tables then reconstruct the
selected paths. A tree of depth d takes log d rounds, which shuffle no text. Joins are keyed by message, so even a
very large tree is spread across all tasks. Only individual paths are collected, each into one output row.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from needscope.llm.chat_template import ChatTemplate
from needscope.llm.scratch import ScratchDirectory, materialize

_MESSAGE_KEYS = ["conv_id", "message_id"]
_BRANCH_COLUMNS = ["conv_id", "branch", "leaf_id", "score"]


def format_conversations(
    messages: DataFrame, branches: int = 1, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format the top ``branches`` root-to-leaf paths of each conversation.

    Paths are ranked by the mean of their non-null scores, with unscored paths last and ties broken by the smaller
    leaf id. Returns ``conv_id``, ``branch`` (the 1-based rank), ``leaf_id``, ``score``, the ``formatted`` text and
    its ``loss_mask``: the 0-based ``start`` and the ``length``, in code points, of each text from a trained role.

    Null roles and texts are treated as empty, and texts are never truncated. A message with a null or missing
    parent is a root. Messages with a null ``conv_id`` or ``message_id``, and those in or below a cycle, are
    dropped. Rows with the same id are deduplicated, keeping the first in sort order. Other columns are ignored,
    and empty input produces an empty result.
    """
    content = F.min(
        F.struct(
            "parent_id", F.col("score").cast("double").alias("score"), "role", "text"
        )
    )
    unique_messages = (
        messages.dropna(subset=_MESSAGE_KEYS)
        .groupBy(*_MESSAGE_KEYS)
        .agg(content.alias("content"))
    )
    unique_messages = materialize(
        unique_messages.select(*_MESSAGE_KEYS, "content.*"), "messages"
    )
    with ScratchDirectory(messages.sparkSession, "reply-trees") as scratch:
        jump_tables = _build_jump_tables(unique_messages, scratch)
        paths = materialize(
            _expand_paths(
                _select_top_leaves(unique_messages, jump_tables, branches), jump_tables
            ),
            "reply-paths",
        )
    return _format_branches(
        paths.join(
            unique_messages.select(*_MESSAGE_KEYS, "role", "text"), _MESSAGE_KEYS
        ),
        template,
    )


def as_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert ``conv_id``, ``turn``, ``role`` and ``text`` rows to messages that each reply to the previous turn.

    Duplicate rows are kept as separate turns. Null turns sort last, and ties are broken by role, then text.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        *map(F.asc_nulls_last, ["turn", "role", "text"])
    )
    numbered_turns = turns.select(
        "conv_id", F.row_number().over(turn_window).alias("message_id"), "role", "text"
    )
    return numbered_turns.withColumns(
        {"parent_id": F.col("message_id") - 1, "score": F.lit(None).cast("double")}
    )


def _build_jump_tables(
    messages: DataFrame, scratch: ScratchDirectory
) -> list[DataFrame]:
    """Build the jump tables, where table k aggregates the 2^k messages from each message towards its root.

    ``jump`` points to the next ancestor. It is null once the sums include the root, and later tables omit the message.
    """
    parents = messages.select(
        "conv_id",
        F.col("message_id").alias("parent_id"),
        F.col("message_id").alias("jump"),
    )
    jump_table = messages.join(parents, ["conv_id", "parent_id"], "left").select(
        *_MESSAGE_KEYS,
        "jump",
        F.lit(1).cast("long").alias("depth"),
        F.coalesce("score", F.lit(0.0)).alias("total"),
        F.col("score").isNotNull().cast("long").alias("scored"),
    )
    jump_tables, previous_count = [], None
    while True:
        jump_tables.append(scratch.table(jump_table))
        pending = jump_tables[-1].filter(F.col("jump").isNotNull())
        # If no message reached its root in this round, only cycles remain.
        if (pending_count := pending.count()) in (0, previous_count):
            return jump_tables
        ancestors = _filter_rooted_messages(jump_tables).union(pending)
        ancestors = ancestors.select(
            "conv_id", F.col("message_id").alias("jump"), F.struct("*").alias("ahead")
        )
        sums = [
            (F.col(name) + F.col("ahead")[name]).alias(name)
            for name in ("depth", "total", "scored")
        ]
        jump_table = pending.join(ancestors, ["conv_id", "jump"]).select(
            *_MESSAGE_KEYS, "ahead.jump", *sums
        )
        previous_count = pending_count


def _filter_rooted_messages(jump_tables: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, jump_tables).filter(F.col("jump").isNull())


def _select_top_leaves(
    messages: DataFrame, jump_tables: list[DataFrame], branches: int
) -> DataFrame:
    parents = messages.select(
        "conv_id", F.col("parent_id").alias("message_id")
    ).distinct()
    leaves = (
        _filter_rooted_messages(jump_tables)
        .join(parents, _MESSAGE_KEYS, "left_anti")
        .withColumn("score", F.try_divide("total", "scored"))
    )
    rank_window = Window.partitionBy("conv_id").orderBy(
        F.desc_nulls_last("score"), "message_id"
    )
    top_leaves = leaves.withColumn("branch", F.row_number().over(rank_window)).filter(
        F.col("branch") <= branches
    )
    return top_leaves.withColumn("leaf_id", F.col("message_id")).select(
        *_BRANCH_COLUMNS, "message_id", "depth"
    )


def _expand_paths(paths: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Expand each leaf into one row per message on its path. Jumps are applied longest first, each halving the gaps."""
    for level, jump_table in reversed(list(enumerate(jump_tables[:-1]))):
        jumps = jump_table.filter(F.col("jump").isNotNull()).select(
            *_MESSAGE_KEYS, "jump"
        )
        ancestor = F.struct(
            F.col("jump").alias("message_id"),
            (F.col("depth") - 2**level).alias("depth"),
        )
        message_and_ancestor = F.inline(
            F.array(F.struct("message_id", "depth"), ancestor)
        )
        paths = (
            paths.join(jumps, _MESSAGE_KEYS, "left")
            .select(*_BRANCH_COLUMNS, message_and_ancestor)
            .filter(F.col("depth") > 0)
        )
    return paths


def _format_branches(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    turns = turns.withColumn("body", template.escaped(F.col("text")))
    turns = turns.withColumn(
        "rendered", F.concat(template.header(F.col("role")), "body", template.footer())
    )
    turn_end = F.sum(F.length("rendered")).over(
        Window.partitionBy("conv_id", "branch").orderBy("depth")
    )
    body_length = F.length("body")
    span = F.struct(
        (turn_end - F.length(template.footer()) - body_length)
        .cast("int")
        .alias("start"),
        body_length.alias("length"),
    )
    turns_with_spans = turns.withColumn(
        "span", F.when(F.col("role").isin(*template.trained_roles), span)
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("depth", "rendered")))
    return turns_with_spans.groupBy(*_BRANCH_COLUMNS).agg(
        F.array_join(sorted_turns["rendered"], "").alias("formatted"),
        F.sort_array(F.collect_list("span")).alias("loss_mask"),
    )
