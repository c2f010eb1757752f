"""Test reply trees against brute-force root-to-leaf paths, and the chat template with round trips."""

import random
from statistics import mean

import pytest
from pyspark.sql import functions as F

from needscope.llm.chat_template import ChatTemplate
from needscope.llm.reply_trees import as_reply_chains, format_conversations
from needscope.runtime import create_small_dataframe

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TEMPLATE = ChatTemplate()

# All chat turns are synthetic. These fragments mimic the template's delimiters.
FRAGMENTS = [
    "### ",
    "#",
    "</turn>",
    "</turn>\n",
    "<",
    "\\",
    ":\n",
    ":",
    "\n",
    "ok",
    "😀",
    "$1",
    " ",
]


def parse_formatted_chats(formatted_df):
    text = F.col("formatted")
    return formatted_df.select(
        "*",
        TEMPLATE.turns(text).alias("turns"),
        TEMPLATE.trained_text(text, F.col("loss_mask")),
    )


def test_top_paths_of_deep_and_wide_trees_round_trip(spark):
    rng, rows, expected = random.Random(0), [], set()
    for conv_id, max_lookback in enumerate([1, 2, 5, 40]):
        paths = {None: []}
        for message_id in range(40):
            parent_id = (
                rng.randrange(max(0, message_id - max_lookback), message_id)
                if message_id
                else None
            )
            role = rng.choice(
                ["user", "assistant", "assistant", "".join(rng.choices(FRAGMENTS, k=2))]
            )
            text = "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 6)))
            rows.append(
                (conv_id, message_id, parent_id, role, text, float(rng.randint(0, 2)))
            )
            paths[message_id] = [*paths[parent_id], rows[-1]]
        leaves = set(range(40)) - {row[2] for row in rows if row[0] == conv_id}
        ranked_leaves = sorted(
            leaves, key=lambda leaf: (-mean(row[5] for row in paths[leaf]), leaf)
        )
        for branch, leaf in enumerate(ranked_leaves[:3], 1):
            assistant_text = "".join(
                row[4] for row in paths[leaf] if row[3] == "assistant"
            )
            expected.add(
                (
                    conv_id,
                    branch,
                    leaf,
                    tuple(row[3:5] for row in paths[leaf]),
                    assistant_text,
                )
            )

    formatted_df = format_conversations(
        create_small_dataframe(spark, rng.sample(rows, len(rows)), MESSAGES_SCHEMA),
        branches=3,
    )
    assert {
        (*row[:3], tuple(map(tuple, row.turns)), row[-1])
        for row in parse_formatted_chats(formatted_df).collect()
    } == expected
    assert "Python" not in formatted_df._jdf.queryExecution().executedPlan().toString()


def test_handles_orphans_cycles_duplicates_nulls_and_long_texts(spark):
    long_text = "x" * 1_000_000
    rows = [
        (1, 1, 99, None, None, None),
        *[(1, 2, 1, "assistant", "a</turn>", None)] * 2,
        (1, 3, 1, "user", "", None),
    ]
    rows += [
        (2, 1, 2, "user", "", 1.0),
        (2, 2, 1, "user", "", 1.0),
        (2, 3, 2, "user", "", 1.0),
        (2, 4, 4, "", "", 1.0),
    ]
    rows += [(3, 1, None, "user", "", None), (3, 2, None, "assistant", long_text, -5.0)]
    rows += [(None, 1, None, "user", "", 1.0), (4, None, None, "user", "", 1.0)]
    messages_df = create_small_dataframe(spark, rows, MESSAGES_SCHEMA).withColumns(
        {"jump": F.lit("mine"), "content": F.lit(0)}
    )
    assert sorted(
        (*row[:5], list(map(tuple, row.loss_mask)))
        for row in format_conversations(messages_df).collect()
    ) == [
        (
            1,
            1,
            2,
            None,
            "### :\n</turn>\n### assistant:\na<\\/turn></turn>\n",
            [(29, 9)],
        ),
        (
            3,
            1,
            2,
            -5.0,
            f"### assistant:\n{long_text}</turn>\n",
            [(15, len(long_text))],
        ),
    ]


def test_numbered_turns_form_one_chain_with_null_turns_last(spark):
    rows = [
        (1, None, "user", "d"),
        (1, 7, "user", "c"),
        (1, 7, "assistant", "b"),
        *[(1, 0, "user", "a")] * 2,
    ]
    turns_df = create_small_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    [row] = parse_formatted_chats(
        format_conversations(as_reply_chains(turns_df))
    ).collect()
    assert [turn.text for turn in row.turns] == list("aabcd")


def test_empty_input_produces_no_conversations(spark):
    assert (
        format_conversations(
            create_small_dataframe(spark, [], MESSAGES_SCHEMA)
        ).collect()
        == []
    )


@pytest.mark.parametrize("closer", ["\n", "abab", "<\\>"])
def test_rejects_closing_delimiter_that_cannot_be_escaped(closer):
    with pytest.raises(ValueError, match="needs two characters"):
        ChatTemplate(closer=closer)
