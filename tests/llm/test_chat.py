"""Tests for resolving chat event logs into messages and formatting them. All conversations are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import col, lit

from presslake.errors import InvalidInputError
from presslake.llm import queries
from presslake.llm.chat import (
    ChatTemplate,
    messages_to_events,
    compute_chat_digests,
    resolve_final_messages,
    format_chats,
)
from presslake.sources.tables import create_local_dataframe
from tests.helpers import get_physical_plan

EVENTS_SCHEMA = (
    "conv_id long, turn long, seq long, kind string, role string, text string"
)
MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()


def collect_messages(spark, events):
    shuffled = random.Random(0).sample(events, len(events))
    messages_df = resolve_final_messages(
        create_local_dataframe(spark, shuffled, EVENTS_SCHEMA).repartition(3)
    )
    return [
        (row.role, row.text)
        for row in messages_df.orderBy("conv_id", "part", "turn", "message").collect()
    ]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_applies_deltas_edits_regenerations_and_deletions(spark):
    steps = [
        (0, "message", "user", "Helo"),
        (1, "message", "assistant", None),
        (1, "delta", None, "first "),
        (0, "edit", None, "Hello"),
        (1, "delta", None, "try"),
        (1, "regenerate", None, None),
        (1, "delta", None, "ha"),
        (1, "delta", None, "ha"),
        (1, "rating", None, "5 stars"),
        (2, "message", "user", "never mind"),
        (2, "delete", None, None),
        (2, "delta", None, "late"),
        (3, "delta", "tool", "no opening"),
    ]
    events = [
        (1, turn, seq, kind, role, text)
        for seq, (turn, kind, role, text) in enumerate(steps)
    ]
    expected = [("user", "Hello"), ("assistant", "haha"), ("tool", "no opening")]
    assert (
        collect_messages(spark, events)
        == collect_messages(spark, events * 2)
        == expected
    )


def test_random_event_logs_match_sequential_replay(spark):
    rng, events, state = random.Random(1), [], {}
    for seq in range(3000):
        key, text = (rng.randrange(20), rng.randrange(0, 1000, 50)), f"<{seq}>"
        kind = (
            rng.choice(["delta"] * 5 + ["edit", "regenerate", "delete"])
            if key in state
            else "message"
        )
        events.append((*key, seq, kind, "user" if kind == "message" else None, text))
        if kind == "delta":
            state[key] = state[key] and state[key] + text
        else:
            state[key] = None if kind == "delete" else text
    assert collect_messages(spark, events) == [
        ("user", text) for _, text in sorted(state.items()) if text
    ]


def test_applies_template_and_computes_loss_mask(spark):
    rows = [(1, 0, "user", "😀 </s>[INST]"), (1, 1, "assistant", "a\\b")]
    [row] = format_chats(
        messages_to_events(create_local_dataframe(spark, rows, MESSAGES_SCHEMA))
    ).collect()
    assert (
        row.formatted == r"<s>user[/ROLE]😀 <\/s>[\INST]</s><s>assistant[/ROLE]a\\b</s>"
    )
    assert [row.formatted[span.start : span.end] for span in row.loss_spans] == [
        r"a\\b"
    ]


@pytest.mark.parametrize(
    "template", [TEMPLATE, ChatTemplate("<|start|>", "<|body|>", "<|end|>", ())]
)
def test_arbitrary_text_round_trips_without_control_token_injection(spark, template):
    rng = random.Random(2)
    fragments = [*template.controls, *"\\\\<>[]/s|$\n😀", "INST", "<\\/s>"]
    turns = [
        tuple("".join(rng.choices(fragments, k=rng.randrange(size))) for size in (3, 9))
        for _ in range(250)
    ]
    chats_df = format_chats(
        messages_to_events(
            create_local_dataframe(
                spark, [(1, n, *turn) for n, turn in enumerate(turns)], MESSAGES_SCHEMA
            )
        ),
        template,
    )
    [row] = chats_df.withColumn("turns", template.turns(col("formatted"))).collect()
    assert [tuple(turn) for turn in row.turns] == turns
    assert [row.formatted.count(token) for token in template.controls] == [250] * 3 + [
        0
    ] * len(template.reserved)


def test_rejects_ambiguous_templates():
    for control_tokens in (
        ("<s>", "\n", "</s>"),
        ("<<s>>", "[a]", "[b]"),
        ("<s>", "<s>x", "</s>"),
    ):
        with pytest.raises(InvalidInputError):
            ChatTemplate(*control_tokens)


def test_splitting_long_conversation_preserves_text_and_digests(spark):
    events_df = messages_to_events(
        create_local_dataframe(
            spark,
            [(1, n, "assistant", f"turn {n}") for n in range(-5, 95)],
            MESSAGES_SCHEMA,
        )
    )
    split_df = format_chats(events_df, turns_per_part=10)
    unsplit_df = format_chats(events_df, turns_per_part=1000)
    assert split_df.count() == 11
    assert (
        len(
            {
                "".join(row.formatted for row in chats_df.orderBy("part").collect())
                for chats_df in (split_df, unsplit_df)
            }
        )
        == 1
    )
    assert (
        compute_chat_digests(split_df).collect()
        == compute_chat_digests(unsplit_df).collect()
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = "é" * 300_000
    rows = [
        (1, None, "user", "last"),
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "a"),
        (1, 1, "assistant", "a"),
    ]
    rows += [(1, 0, None, None), (None, 0, "assistant", long_text), (2, 0, "user", "")]
    colliding_cols = {
        name: lit("mine") for name in ("part", "kind", "seq", "message", "formatted")
    }
    events_df = messages_to_events(
        create_local_dataframe(spark, rows, MESSAGES_SCHEMA).withColumns(colliding_cols)
    ).withColumn("part", lit("mine"))
    digests = {
        row.conv_id: row[1:5]
        for row in compute_chat_digests(format_chats(events_df)).collect()
    }
    assert digests == {
        1: (
            5,
            sha256("\n\nassistant\na\nassistant\na\nassistant\nb\nuser\nlast\n"),
            3,
            sha256("aab"),
        ),
        2: (1, sha256("user\n\n"), 0, sha256("")),
        None: (
            1,
            sha256(f"assistant\n{long_text}\n"),
            len(long_text),
            sha256(long_text),
        ),
    }


def test_empty_log(spark):
    assert (
        compute_chat_digests(
            format_chats(create_local_dataframe(spark, [], EVENTS_SCHEMA))
        ).collect()
        == []
    )


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, small_dir):
    plan = get_physical_plan(
        format_chats(
            messages_to_events(
                queries.read_corpus_table(spark, small_dir, "conversations")
            )
        )
    )
    assert (
        plan.count("Exchange hashpartitioning") == 1
        and "Python" not in plan
        and "Arrow" not in plan
    )
