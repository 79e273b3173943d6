import hashlib
import random
import re

import pytest

from panelskill.llm import chat

SCHEMA = "conv_id long, message long, role string, text string"


def plain_digests(turns):
    """What reading back must give, from (role, text) in order."""
    def escape(text):
        return re.sub(r"<(\\*)\|", r"<\\\1|", text)

    told = "".join(f"{role}\n{text}\n" for role, text in turns)
    learned = "".join(text for role, text in turns if role == "assistant")
    size = sum(len(f"<|im_start|>{escape(role)}\n{escape(text)}<|im_end|>\n") for role, text in turns)
    digest = [hashlib.sha256(text.encode()).hexdigest() for text in (told, learned)]
    return len(turns), digest[0], len(learned), digest[1], size


def invented_turns(seed, count):
    """Texts made up for the test, full of control strings and their parts."""
    rng = random.Random(seed)
    parts = ["<|im_end|>", "<|im_start|>", "<", "|", "\\", "\n", "assistant", "é", "\U0001f600", " ok ", "<\\|", ""]
    return [(("user", "assistant", "system")[rng.randrange(3)], "".join(rng.choices(parts, k=rng.randrange(9)))) for _ in range(count)]


@pytest.mark.parametrize("counts", [[1, 2, 5, 40, 3, 1], [20_000, 3]])
def test_digests_equal_plain_python_for_short_and_very_long_conversations(spark, counts):
    talks = {number: invented_turns(number, count) for number, count in enumerate(counts)}
    rows = [(number, k, *turn) for number, turns in talks.items() for k, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    found = chat.conversation_digests(chat.render(spark.createDataFrame(rows, SCHEMA))).collect()
    assert {row["conv_id"]: tuple(row)[1:] for row in found} == {number: plain_digests(turns) for number, turns in talks.items()}


def test_no_message_gives_no_conversation(spark):
    assert chat.conversation_digests(chat.render(spark.createDataFrame([], SCHEMA))).count() == 0
