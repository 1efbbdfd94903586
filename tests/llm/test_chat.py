"""Tests for chat example expansion and auditing. All conversations are synthetic."""

import random

import pytest

from airtally.llm.chat import (
    ChatTemplate,
    audit_conversations,
    audit_examples,
    expand_conversations,
)
from tests.llm.brute_force import conversation_digests
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    sort_rows,
    get_executed_plan,
    table,
    collect_sorted_tuples,
)

DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def test_example_includes_prior_turns_and_limits_loss_to_reply(spark):
    turns = [
        (1, 3, "assistant", "b</s>"),
        (1, 0, "user", "\U0001f600"),
        (1, 1, "assistant", "a < b"),
        (1, 2, "user", "[INST]"),
        (1, 4, "user", "thanks"),
        (2, 0, "user", "anyone?"),
    ]
    first_text = "<s>user<|says|>\U0001f600</s><s>assistant<|says|>a < b</s>"
    second_text = (
        first_text + r"<s>user<|says|>[\INST]</s><s>assistant<|says|>b<\/s></s>"
    )
    assert collect_sorted_tuples(
        expand_conversations(table(spark, "conversations", turns))
    ) == [
        (1, 0, first_text, 40, 45, False),
        (1, 1, second_text, 95, 101, False),
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("{go}", "$:\n", "{stop}\n", ())]
)
def test_turns_and_loss_masks_round_trip_for_arbitrary_text(spark, template):
    rng = random.Random(0)
    control_parts = [
        part for control in template.controls for part in (control[0], control[1:])
    ]
    fragments = [*template.controls, *control_parts, "\\", "\\", "$1", "\n", "é"]
    roles = ["user", "assistant", "assistant", "system", None, template.separator]
    turns = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, *range(8)]),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(8))),
        )
        for _ in range(400)
    ]
    turns += turns[:20] + [
        (70, n, "assistant", text) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    turns += [(71, n, roles[n % 2], f"turn {n}") for n in range(301)]
    turns += [
        (72, 0, "assistant", "long <s> " * 100_000),
        (73, 0, "user", "unanswered"),
    ]
    examples_df = expand_conversations(
        table(spark, "conversations", turns), template, keep_unanswered=True
    )
    audit_df = audit_examples(examples_df, template)
    assert collect_sorted_tuples(audit_df, *DIGEST_COLUMNS) == sort_rows(
        conversation_digests(turns)
    )
    assert not any(
        node in get_executed_plan(audit_df) for node in ("Python", "Pandas", "Arrow")
    )
    long_conv_examples = examples_df.where("conv_id = 71").orderBy("example").collect()
    assert [row.text.count(template.opening) for row in long_conv_examples] == [
        *range(2, 301, 2),
        301,
    ]


@pytest.mark.parametrize("controls", ["< <a> <b>", "<<a <b <c", "<a <ab <c"])
def test_rejects_unescapable_control_strings(controls):
    with pytest.raises(ValueError):
        ChatTemplate(*controls.split())


def test_audit_handles_short_long_and_unanswered_conversations(spark):
    turns = [
        (size, n, ("user", "assistant")[n % 2], "hi")
        for size in (1, 99)
        for n in range(size)
    ]
    audit_df = audit_conversations(table(spark, "conversations", turns))
    assert collect_sorted_tuples(audit_df, *DIGEST_COLUMNS) == sort_rows(
        conversation_digests(turns)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_examples(expand_conversations(table(spark, "conversations", []))).count()
        == 0
    )


def test_long_unanswered_conversation_yields_no_trainable_examples(spark):
    turns_df = table(
        spark, "conversations", [(1, turn, "user", "anyone?") for turn in range(100)]
    )
    assert collect_sorted_tuples(expand_conversations(turns_df)) == []
    (example,) = expand_conversations(turns_df, keep_unanswered=True).collect()
    assert example.is_whole and example.loss_start == example.loss_end
