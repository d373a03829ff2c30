"""Test chat windowing against a pure Python reference implementation. All chat turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import length, lit

from shoplake.llm.chat import ChatTemplate, audit_chats, format_chats, loss_texts
from shoplake.llm.corpus import read_table
from tests.llm.support import (
    runs_python,
    read_corpus_table,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows

FRAGMENTS = [
    "</s>",
    "\n",
    "<|",
    "|>",
    "<",
    "|",
    ">",
    "[INST]",
    "[/INST]",
    "&",
    "#",
    "&#60;",
    "&#38;#",
    "$1",
    "🙂",
    "a ",
]
CHAT_ML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>\n", ())


def expected_digests(rows: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        checksums = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected.append(
            (conv_id, len(turns), checksums[0], len(loss_text), checksums[1])
        )
    return expected


def run_audit(windows, template=ChatTemplate()):
    return audit_chats(windows, template).select(
        "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
    )


def test_window_repeats_system_turn_and_history_with_loss_masked(spark):
    messages = [
        ("system", "Be kind"),
        ("user", "Hi"),
        ("assistant", "Hé🙂"),
        ("user", "</s>"),
        ("assistant", "Bye"),
    ]
    turns = table(
        spark,
        "conversations",
        [(1, index, *turn) for index, turn in enumerate(messages)],
    )
    windows = format_chats(
        turns, budget=4, history_turns=1, count_tokens=lambda text: lit(1)
    )
    first, second = (
        windows.withColumn("loss", loss_texts()).orderBy("first_turn").collect()
    )
    assert (
        first.text
        == "<|system|>\nBe kind</s>\n<|user|>\nHi</s>\n<|assistant|>\nHé🙂</s>\n<|user|>\n&#60;/s></s>\n"
    )
    assert (
        second.text
        == "<|system|>\nBe kind</s>\n<|user|>\n&#60;/s></s>\n<|assistant|>\nBye</s>\n"
    )
    assert (
        first.loss,
        second.loss,
        second.first_turn,
        second.n_repeated,
        second.n_new,
    ) == (["Hé🙂"], ["Bye"], 4, 2, 1)
    assert format_chats(turns, learn_closing=True).select(loss_texts()).first()[0] == [
        "Hé🙂</s>\n",
        "Bye</s>\n",
    ]


@pytest.mark.parametrize("stretch_turns", [7, 1000])
def test_window_spans_match_greedy_reference(spark, stretch_turns):
    rng = random.Random(1)
    budget = 200
    expected = []
    rows = []
    for conv_id, n_turns in enumerate([1, 2, 3, 7, 8, 15, 400, 1, 30]):
        roles = [
            "system" if conv_id % 2 == 0 else "user",
            *rng.choices(["user", "assistant", "system"], k=n_turns - 1),
        ]
        texts = ["x" * rng.choice([0, 5, 20, 60, 250]) for _ in roles]
        rows += [
            (conv_id, 10 * index, *turn) for index, turn in enumerate(zip(roles, texts))
        ]
        tokens = [len(f"<|{role}|>\n{text}</s>\n") for role, text in zip(roles, texts)]
        n_system, first_new = int(roles[0] == "system"), 0
        while first_new < n_turns:
            capacity = budget - sum(tokens[:n_system])
            start = max(first_new, n_system)
            end = min(start + 1, n_turns)
            while start > max(first_new - 2, n_system) and sum(
                tokens[start - 1 : first_new]
            ) <= min(70, capacity - tokens[first_new]):
                start -= 1
            while (
                end < n_turns
                and end % stretch_turns
                and sum(tokens[start : end + 1]) <= capacity
            ):
                end += 1
            total = sum(tokens[:n_system] + tokens[start:end])
            expected.append(
                (
                    conv_id,
                    first_new,
                    total,
                    n_system + first_new - start,
                    end - first_new,
                    total > budget,
                )
            )
            first_new = end

    turns = table(spark, "conversations", rows)
    windows = format_chats(
        turns,
        budget=budget,
        history_tokens=70,
        count_tokens=length,
        stretch_turns=stretch_turns,
    )
    assert_same_rows(windows.drop("text", "loss_spans"), expected)
    assert_same_rows(run_audit(windows), expected_digests(rows))


@pytest.mark.parametrize(
    "template", [ChatTemplate(), CHAT_ML], ids=["default", "chat_ml"]
)
def test_adversarial_text_nulls_ties_and_duplicates_round_trip(spark, template):
    rng = random.Random(2)

    def make_adversarial_text() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(7)))

    rows = [
        (
            rng.choice([None, None, None, *range(20)]),
            rng.choice([None, -1, 0, 1, 2]),
            rng.choice(
                [
                    None,
                    "system",
                    "user",
                    "assistant",
                    "assistant",
                    make_adversarial_text(),
                ]
            ),
            rng.choice(
                [
                    None,
                    make_adversarial_text(),
                    make_adversarial_text(),
                    make_adversarial_text(),
                ]
            ),
        )
        for _ in range(400)
    ]
    rows += [
        *rows[:30],
        *40 * [(50, 0, "system", "same")],
        (51, 0, "assistant", "long " * 100_000),
    ]
    turns = with_clashing_columns(table(spark, "conversations", rows))
    windows = format_chats(turns, template=template, budget=90, stretch_turns=16)
    assert_same_rows(run_audit(windows, template), expected_digests(rows))


def test_sample_round_trips_without_python_udfs(spark, zones):
    windows = format_chats(
        read_table(spark, zones["sample"], "conversations"), budget=800
    )
    expected = expected_digests(
        [
            tuple(row.values())
            for row in read_corpus_table(zones["sample"], "conversations")
        ]
    )
    assert not runs_python(
        spark, lambda: assert_same_rows(run_audit(windows), expected)
    )
    assert windows.count() > len(expected)


def test_empty_input_returns_no_windows(spark):
    assert audit_chats(format_chats(table(spark, "conversations", []))).isEmpty()


@pytest.mark.parametrize("closing", ["", "END", "<&>", "<><>"])
def test_rejects_template_that_cannot_round_trip(closing):
    with pytest.raises(ValueError):
        ChatTemplate(closing=closing)
