import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from martflow.llm.chat import ChatTemplate, format_conversations, audit_conversations
from tests.helpers import (
    evaluate,
    make_df,
    sort_rows,
    get_physical_plan,
    collect_sorted,
)
from tests.llm.corpus import generate_text, with_conflicting_columns

# All turns below are synthetic test data; many deliberately resemble template markup.
TEXT_FRAGMENTS = [
    *ChatTemplate().controls,
    r"<\/s>",
    r"[\\INST]",
    "/s>",
    *"\\<[\n\r %+😀",
]
ROLES = [
    "user",
    "assistant",
    "assistant",
    "system",
    None,
    "",
    "tool\ncall",
    "<|im_end|>",
    "a+b 100%",
]
BRACKET_TEMPLATE = ChatTemplate(
    begin="", opener="[INST] ", separator=": ", closer="</s>"
)


def make_turns_df(spark, *rows):
    turns = make_df(spark, "conv_id long, turn long, role string, text string", *rows)
    return with_conflicting_columns(turns).repartition(2)


def audit_by_brute_force(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        yield conv_id, len(turns), sha256(full_text.encode()).hexdigest(), len(
            loss_text
        ), sha256(loss_text.encode()).hexdigest()


@pytest.mark.parametrize(
    "template", [ChatTemplate(), BRACKET_TEMPLATE], ids=["ChatML", "brackets"]
)
def test_adversarial_and_edge_case_conversations_round_trip(spark, template):
    rng = random.Random(4)
    rows = [
        (
            rng.choice([None, *range(150)]),
            rng.choice([None, *range(6)]),
            rng.choice(ROLES),
            "".join(fragments) or None,
        )
        for fragments in (
            rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 6)) for _ in range(900)
        )
    ]
    rows += [
        *rows[:20],
        (500, 0, "assistant", generate_text(1, 40_000) + "</s>"),
        (500, 1, "assistant", "<" + "\\" * 50_000),
    ]
    rows += [(501, turn, "assistant", "😀" * turn) for turn in range(1100)]
    audit = audit_conversations(
        format_conversations(make_turns_df(spark, *rows), template), template
    )
    assert collect_sorted(audit, *audit.columns[:5]) == sort_rows(
        audit_by_brute_force(rows)
    )


def test_escapes_only_turns_containing_control_strings(spark):
    turns = make_turns_df(
        spark, (1, 1, "assistant", "</s>[INST] ok"), (1, 0, "user", r"a \n <b> [c]")
    )
    (row,) = format_conversations(turns).collect()
    escaped = r"<\/s>[\INST] ok"
    plain_turn = "<|im_start|>user\na \\n <b> [c]<|im_end|>\n"
    assert (
        row.formatted == f"<s>{plain_turn}<|im_start|>assistant\n{escaped}<|im_end|>\n"
    )
    assert [row.formatted[span.start :][: span.length] for span in row.loss_spans] == [
        escaped
    ]
    assert row.n_escaped == 1


def test_parser_rejects_malformed_input(spark):
    malformed = [
        "user\nhi",
        *(
            f"<s><|im_start|>{turn}"
            for turn in ("u\nhi", "u<|im_end|>\n", "u\n</s><|im_end|>\n")
        ),
    ]
    assert evaluate(spark, ChatTemplate().parse, malformed) == [
        None,
        [None],
        [None],
        [None],
    ]


def test_splits_long_conversation_into_parts(spark):
    turns = spark.range(5000).select(
        F.lit(1).alias("conv_id"),
        F.col("id").alias("turn"),
        F.lit("user").alias("role"),
    )
    parts = format_conversations(
        turns.withColumn("text", F.lit("hi")), turns_per_part=100
    )
    assert collect_sorted(audit_conversations(parts).groupBy("n_turns").count()) == [
        (100, 50)
    ]


def test_rejects_template_with_overlapping_control_strings():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(opener="<<a>>", closer="<<b>>", controls=["<<a>>", "<<b>>"])


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, source):
    plan = get_physical_plan(
        audit_conversations(format_conversations(source.read("conversations")))
    )
    assert len(re.findall(r"\) Exchange", plan)) == 1 and not re.search(
        "Python|Arrow|Pandas", plan
    )
    assert format_conversations(make_turns_df(spark)).count() == 0
