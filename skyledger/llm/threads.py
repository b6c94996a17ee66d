"""Reconstruct email and forum threads from quoted text and format them as chats.

Quoted passages are joined by hash to the message where they first appeared, producing a reply
tree. The first reply to a message continues its thread, and each later reply starts a new one.
Every turn in a thread therefore replies to the previous turn, and each message appears exactly once.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.numbers import quotient
from skyledger.llm.corpus import edition
from skyledger.llm.quote_parsing import parse_quotes
from skyledger.operators.joins import add_stage_boundary, force_sort_merge_join
from skyledger.operators.keys import assign_ordered_ids
from skyledger.operators.reshape import union_all
from skyledger.scratch import Workspace, materialize

MESSAGE_COLUMNS = ["conv_id", "turn", "role", "text"]
CHAT_TURN_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
UNKNOWN_ROLE = "unknown"
TURNS_PER_CHAT = 256
BLOCK_BITS = 7


def link_replies(messages: DataFrame) -> DataFrame:
    """Strip quotes from each message and assign its parent, thread and position.

    `messages` must have `conv_id`, `turn` (any chronological sort key), `role` and `text`. Adds a
    unique `message` ID, the `parent` it replies to, its `thread` (the ID of the thread's first
    message) and its `position` in that thread. The parent is the earlier message in the
    conversation that it quotes most, at the shallowest depth with a matching source; ties go to
    the later message. `quote_depth` is that depth. If no quote has a source, `quote_depth` is
    null and the parent defaults to the previous message.

    Input rows are deduplicated. Ties on `turn` are broken by role, then text hash, with nulls
    first. Null `conv_id`s form one conversation, null text is treated as empty, and empty input
    returns no rows. Texts are not truncated, and conversations can be any length because no step
    collects a whole conversation. Other columns are ignored regardless of name.
    """
    deduplicated_df = (
        messages.select(*MESSAGE_COLUMNS).distinct().select("*", edition())
    )
    indexed_df = assign_ordered_ids(
        deduplicated_df, ["conv_id", "turn", "role", "edition"], "message"
    )
    parsed_df = materialize(parse_quotes(indexed_df.drop("edition")))
    parents_df = materialize(_resolve_parents(parsed_df))
    return parsed_df.drop("passages").join(_assign_threads(parents_df), "message")


def format_chats(
    threaded_df: DataFrame,
    template: str = CHAT_TURN_TEMPLATE,
    turns_per_chat: int = TURNS_PER_CHAT,
) -> DataFrame:
    """Render threads from `link_replies` by formatting `template` with each turn's role and text.

    Threads longer than `turns_per_chat` are split into multiple `part`s. Each part has `conv_id`,
    `thread`, `turns` in reply order, `n_quoting` (messages linked by a quote) and the rendered `text`.
    """
    rendered_turn = F.format_string(
        template, F.coalesce("role", F.lit(UNKNOWN_ROLE)), "text"
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("position", "turn", rendered_turn.alias("text")))
    )
    part = quotient(F.col("position"), turns_per_chat).alias("part")
    chats_df = threaded_df.groupBy("conv_id", "thread", part).agg(
        sorted_turns.alias("said"), F.count("quote_depth").alias("n_quoting")
    )
    output_columns = {
        "turns": F.col("said.turn"),
        "text": F.array_join("said.text", ""),
    }
    return chats_df.withColumns(output_columns).drop("said")


def _resolve_parents(parsed_df: DataFrame) -> DataFrame:
    """Resolve each message's parent from its quoted passages, falling back to the previous
    message, or to null for the first message in a conversation."""
    passages_df = parsed_df.select(
        "message", F.struct("conv_id").alias("scope"), F.inline("passages")
    )
    unquoted_by_hash = passages_df.filter("depth = 0").groupBy("scope", "hash")
    sources_df = unquoted_by_hash.agg(F.min("message").alias("parent"))
    quotes_df = force_sort_merge_join(passages_df.filter("depth > 0"))
    matched_df = quotes_df.join(
        add_stage_boundary(sources_df), ["scope", "hash"]
    ).filter("parent < message")
    scores_df = matched_df.groupBy("message", "depth", "parent").agg(
        F.sum("size").alias("size")
    )
    candidate_dfs = [
        parsed_df.select("message", (F.col("message") - 1).alias("parent")),
        parsed_df.groupBy("conv_id").agg(F.min("message").alias("message")),
        scores_df,
    ]
    ranked_df = union_all(
        df.withColumn("rank", F.lit(rank)) for rank, df in enumerate(candidate_dfs)
    )
    best_candidate = F.max(
        F.struct("rank", -F.col("depth"), "size", "parent", "depth")
    ).alias("best")
    resolved_df = ranked_df.groupBy("message").agg(best_candidate)
    return resolved_df.select(
        "message", "best.parent", F.col("best.depth").alias("quote_depth")
    )


def _assign_threads(parents_df: DataFrame) -> DataFrame:
    """Add each message's `thread` and `position`.

    Most messages reply to the previous one, so a window over fixed-size blocks collapses these
    chains in one pass. The remaining links are resolved by pointer doubling in log(length) passes.
    """
    first_replies_df = (
        parents_df.dropna(subset="parent").groupBy("parent").agg(F.min("message"))
    )
    message_id = F.col("message")
    predecessor_id = F.col("follows")
    block_window = Window.partitionBy(F.shiftright(message_id, BLOCK_BITS)).orderBy(
        message_id
    )
    continues_run = (predecessor_id == message_id - 1) & (
        message_id % 2**BLOCK_BITS > 0
    )
    run_start = F.max(
        F.when(continues_run, None).otherwise(F.struct(message_id, predecessor_id))
    ).over(block_window)
    links_df = parents_df.join(
        first_replies_df.toDF("follows", "message"), "message", "left"
    )
    links_df = links_df.withColumn("run", run_start).selectExpr(
        *parents_df.columns,
        "coalesce(run.follows, run.message) AS thread",
        "message - run.message + int(run.follows IS NOT NULL) AS position",
        "run.follows IS NULL AS settled",
    )
    with Workspace() as workspace:
        pointers_df = workspace.store(links_df)
        while not (unresolved_df := pointers_df.filter(~F.col("settled"))).isEmpty():
            targets_df = pointers_df.select("message", "thread", "position", "settled")
            joined_df = unresolved_df.join(
                targets_df.toDF("thread", "onward", "distance", "arrived"), "thread"
            )
            updated_df = joined_df.selectExpr(
                *parents_df.columns, "onward", "position + distance", "arrived"
            )
            pointers_df = workspace.store(
                pointers_df.filter("settled").union(updated_df), replacing=pointers_df
            )
        return workspace.keep(pointers_df).drop("settled")
