"""Tests for merging and rendering chat events. All chat data is synthetic."""

import hashlib
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import chat
from tallyhouse.llm.plans import compute_conversation_digests
from tests.llm.corpora import physical_plan, table, with_conflicting_columns
from tests.support import values

EVENT_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"


def create_events_df(spark, rows):
    return with_conflicting_columns(table(spark, rows, EVENT_SCHEMA), "part", "step")


def test_merges_out_of_order_deltas_edits_regenerations_and_deletions(spark):
    rows = [
        (1, 0, 1, 1, "open", "user", "Helo"),
        (1, 1, 2, 2, "open", "assistant", None),
        (1, 1, 2, 3, "delta", None, "Wha"),
        (1, 0, 1, 4, "edit", None, "Hello"),
        (1, 1, 2, 5, "regenerate", None, "H"),
        (1, 1, 2, 6, "delta", None, "i"),
        (1, 1, 2, 6, "delta", None, "i"),
        (1, 1, 2, 7, "delta", None, "i😀"),
        (1, 2, 3, 8, "open", "user", "oops"),
        (1, 2, 3, 9, "delete", None, None),
        (1, 2, 3, 10, "delta", None, "late"),
        (1, 1, 2, 11, "rating", None, "good"),
        (2, 0, 1, 1, "delete", "user", None),
        (2, 0, 1, 2, "edit", None, "back"),
    ]
    rendered_df = chat.render(
        chat.merge_message_events(
            create_events_df(spark, Random(13).sample(rows, len(rows)))
        )
    )
    assert values(rendered_df) == [
        (
            1,
            0,
            0,
            2,
            "<|im_start|>user\nHello<|im_end|>\n<|im_start|>assistant\nHii😀<|im_end|>\n",
            [(55, 59)],
        ),
        (2, 0, 0, 1, "<|im_start|>user\nback<|im_end|>\n", []),
    ]
    assert physical_plan(rendered_df).split("Initial Plan")[0].count("Exchange") == 2


def test_handles_nulls_and_sequence_ties_deterministically(spark):
    rows = [
        (None, None, None, 1, "delta", None, "c"),
        (None, None, None, 1, "delta", None, "b"),
        (None, None, None, 1, "open", None, "z"),
        (None, None, None, None, "delta", None, "lost"),
        (None, 0, 1, 1, None, "user", "no kind"),
    ]
    assert values(chat.merge_message_events(create_events_df(spark, rows))) == [
        (None, None, None, None, "", "zbc")
    ]
    assert (
        chat.render(chat.merge_message_events(create_events_df(spark, []))).count() == 0
    )


def test_long_conversation_with_adversarial_text_round_trips(spark):
    rng = Random(14)
    fragments = [chat.TURN_START, chat.TURN_END, "assistant\n", *"<|\\>\n\ufeff😀$1 %+"]
    turns = [
        (
            rng.choice(["user", "assistant", "assistant\n<|"]),
            "".join(rng.choices(fragments, k=size)),
        )
        for size in [*range(9)] * 100 + [100_000]
    ]
    rows = [
        (1, turn, 1, 1, "open", role, text) for turn, (role, text) in enumerate(turns)
    ]
    rendered_df = chat.render(
        chat.merge_message_events(create_events_df(spark, rows), part_turns=100)
    )
    formatted_col = F.col("formatted")
    parsed_cols = chat.parse_turns(formatted_col), chat.extract_loss_texts(
        formatted_col, F.col("loss_spans")
    )
    _, turn_counts, texts, parsed_turns, loss_texts = zip(
        *values(rendered_df.select("part", "n_turns", formatted_col, *parsed_cols))
    )
    assert turn_counts == (100,) * 9 + (1,)
    assert "".join(texts).count("<|") == 2 * len(turns)
    assert sum(parsed_turns, []) == turns
    assert sum(loss_texts, []) == [text for role, text in turns if role == "assistant"]


@pytest.mark.parametrize("turn", [7, None])
def test_renders_turn_with_many_messages_in_size_bounded_pieces(spark, turn):
    messages = [("assistant" if n % 2 else "user", f"😀<|{n}") for n in range(2000)]
    rows = [
        (1, turn, n, 1, "open", role, text) for n, (role, text) in enumerate(messages)
    ]
    messages_df = chat.merge_message_events(create_events_df(spark, rows))
    loss_texts_col = chat.extract_loss_texts(F.col("formatted"), F.col("loss_spans"))
    pieces_df = chat.render(messages_df, piece_chars=1000).select(
        "piece", "formatted", loss_texts_col
    )
    _, texts, loss_texts = zip(*values(pieces_df))
    assert max(map(len, texts)) < 1050
    assert ["".join(texts)] == values(chat.render(messages_df), "formatted")
    assert sum(loss_texts, []) == [
        text for role, text in messages if role == "assistant"
    ]


def compute_expected_digests(rows):
    """Replay deduplicated events in sequence order and hash each resulting conversation."""
    messages, conversations = {}, defaultdict(list)
    for *key, _, kind, role, text in sorted(set(rows), key=lambda row: row[3]):
        message = messages.setdefault(
            tuple(key), {"role": "", "text": "", "gone": False}
        )
        message["role"] = message["role"] if role is None else role
        if kind == "delta":
            message["text"] += text or ""
        else:
            message |= {"text": text or "", "gone": kind == "delete"}
    for key in sorted(
        messages, key=lambda key: (key[0], key[1] is None, key[1], key[2])
    ):
        if not messages[key]["gone"]:
            conversations[key[0]].append((messages[key]["role"], messages[key]["text"]))

    def build_digest_row(conv_id, turns):
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        return conv_id, len(turns), digests[0], len(loss_text), digests[1]

    return [build_digest_row(*conversation) for conversation in conversations.items()]


def test_random_event_log_with_skewed_turn_matches_reference_implementation(
    spark, spread_out
):
    rng = Random(23)

    def generate_event(seq):
        skewed_key = (1, None, rng.randrange(400))
        regular_key = (
            rng.randrange(20),
            rng.choice([None, 0, 1, 300]),
            rng.randrange(2),
        )
        kind = rng.choices(chat.KINDS, [2, 9, 1, 1, 1])[0]
        role = rng.choice([None, None, "user", "assistant"])
        text = rng.choice([None, "", "é😀", "<", "|im_end|>\n", f"t{seq}"])
        return *rng.choice([skewed_key, regular_key]), seq, kind, role, text

    rows = list(map(generate_event, range(3000)))
    rows = rng.sample(rows + rows[:500], 3500)
    pieces_df = chat.format_conversations(
        create_events_df(spark, rows), part_events=200, piece_chars=500
    )
    assert values(
        compute_conversation_digests(pieces_df).drop("formatted_chars")
    ) == compute_expected_digests(rows)
    skewed_turn_df = pieces_df.withColumn("task", F.spark_partition_id()).filter(
        "conv_id = 1 AND part IS NULL"
    )
    assert len(set(values(skewed_turn_df, "task"))) > 4
