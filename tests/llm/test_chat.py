"""Test chat formatting and parsing on synthetic turns, many of which resemble special tokens."""

import random
import re
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from lonepine.llm.chat import ChatTemplate
from tests.support import physical_plan

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    "<s>",
    "</s>",
    "<|text|>",
    "<|more|>",
    "[INST]",
    "<\\s>",
    "<",
    "[",
    "\\",
    "s>",
    "/",
    "\n",
    "😀",
    "﻿",
    "$1",
    "ok",
]
TEMPLATE = ChatTemplate()


def test_turns_are_sorted_merged_escaped_and_masked(spark):
    rows = [
        (1, 3, "assistant", "b"),
        (1, 0, "user", "</s>[INST] a<b"),
        (1, 2, "assistant", "😀"),
    ]
    (row,) = TEMPLATE.format(spark.createDataFrame(rows, TURN_SCHEMA)).collect()
    prompt = "<s>user<|text|><\\/s>[\\INST] a<b</s>"
    assert row.formatted == prompt + "<s>assistant<|text|>😀<|more|>b</s>"
    assert [row.formatted[start:stop] for start, stop in row.loss_spans] == ["😀", "b"]


def test_arbitrary_turns_round_trip(spark):
    rng = random.Random(0)

    def sample_text():
        return rng.choice(
            [None, *("".join(rng.choices(FRAGMENTS, k=n)) for n in range(7))]
        )

    roles = ["user", "assistant", "assistant", None, "<|text|>", ""]
    rows = [
        (
            rng.choice([None, *range(150)]),
            rng.randrange(8),
            rng.choice(roles),
            sample_text(),
        )
        for _ in range(900)
    ]
    rows += rows[:20] + [(500, 0, "assistant", "long " * 50_000)]
    formatted = F.col("formatted")
    spans = F.col("loss_spans")
    turns_df = spark.createDataFrame(rows, TURN_SCHEMA).selectExpr(
        "*", "1 as part", "2 as stop", "3 as turns"
    )
    parsed_df = TEMPLATE.format(turns_df).select(
        "conv_id",
        "formatted",
        TEMPLATE.read_turns(formatted),
        TEMPLATE.read_loss_text(formatted, spans),
    )
    assert not re.search("Python|Pandas|Arrow", physical_plan(parsed_df))
    assert physical_plan(parsed_df).count("Exchange") == 1
    results = parsed_df.collect()
    assert {result[0] for result in results} == {row[0] for row in rows}
    for conv_id, output, turns, loss_text in results:
        expected_turns = sorted(
            (turn, role or "", text or "")
            for key, turn, role, text in rows
            if key == conv_id
        )
        assert turns == [turn[1:] for turn in expected_turns]
        assert loss_text == "".join(
            text for _, role, text in expected_turns if role == "assistant"
        )
        assert output.count("</s>") == len(
            list(groupby(role for _, role, _ in expected_turns))
        )
        assert "[INST]" not in output


def test_turn_numbers_only_affect_ordering(spark):
    turns = [("user", "q"), ("assistant", "a"), ("assistant", "b")]
    numberings = [(0, 1, 2), (0, 5000, 10_000), (4094, 4095, 4096), (-9, 2**62, None)]
    rows = [
        (n, *row)
        for n, numbers in enumerate(numberings)
        for row in zip(numbers, *zip(*turns))
    ]
    formatted = (
        TEMPLATE.format(spark.createDataFrame(rows, TURN_SCHEMA))
        .drop("conv_id")
        .collect()
    )
    assert formatted == formatted[:1] * len(numberings)
    assert (
        formatted[0].formatted
        == "<s>user<|text|>q</s><s>assistant<|text|>a<|more|>b</s>"
    )


@pytest.mark.parametrize("turns_per_part", [1, 40])
def test_long_conversation_parts_concatenate_to_unsplit_output(
    spark, small_tasks, turns_per_part
):
    turns_df = spark.range(401).selectExpr(
        "nullif(least(id % 9, 2), 1) as conv_id",
        "nullif(id, 400) * 5000 as turn",
        "if(id % 7 < 3, 'user', 'assistant') as role",
        "concat('<|text|>😀', id) as text",
    )
    loss_text = TEMPLATE.read_loss_text(F.col("formatted"), F.col("loss_spans"))
    parts = TEMPLATE.format_in_parts(turns_df, turns_per_part).orderBy("part")
    parts = parts.select("conv_id", "formatted", loss_text).collect()
    assert max(part.formatted.count("😀") for part in parts) == turns_per_part
    unsplit_df = TEMPLATE.format(turns_df).select("conv_id", "formatted", loss_text)
    for conv_id, *expected in unsplit_df.collect():
        conv_parts = [part[1:] for part in parts if part.conv_id == conv_id]
        assert ["".join(texts) for texts in zip(*conv_parts)] == expected


def test_handles_empty_input_and_rejects_unescapable_strings(spark):
    assert TEMPLATE.format(spark.createDataFrame([], TURN_SCHEMA)).count() == 0
    with pytest.raises(ValueError, match="reserved"):
        ChatTemplate(reserved=("<<SYS>>",))
