"""Tests for daily digests of small and large chats. All messages and malformed timestamps are synthetic."""

import re
from datetime import date

import pytest

from chatdigest.operators.conversations import chat_daily_digest
from chatdigest.sources.dataset import Dataset
from tests.support import NOON, document, sorted_rows, write_dataset

pytestmark = pytest.mark.usefixtures("as_if_large")

FRIDAY = date(2024, 3, 1)
SATURDAY = date(2024, 3, 2)
MIDNIGHT_IN_ROME = NOON + 11 * 3600


@pytest.fixture
def index_of(spark, work):
    return lambda rows: Dataset(spark, write_dataset(work, message_index=rows)).index()


def get_executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().executedPlan().toString()


@pytest.mark.parametrize("timeless", [0, 100, 1000], ids=["large", "mixed", "small"])
def test_digest_handles_nulls_and_duplicates_regardless_of_chat_size(
    index_of, timeless
):
    rows = [
        *[document(1, summary="twice")] * 2,
        document(2, summary="replaced", text_length=99),
        document(3, MIDNIGHT_IN_ROME, id_message=2, summary="moved"),
        document(4, summary="hidden by a copy without a time", text_length=99),
        document(5, id_message=4, timestamp="unreadable"),
        document(6, summary=None, text_length=99, sender=None),
        document(7, summary="", text_length=99, sender={"id_sender": 8}),
        document(8, NOON - 1, summary=" "),
        document(9, summary="tie won"),
        document(10, NOON - 2, summary="tie lost"),
        document(11, id_message=None),
        document(12, id_chat=None),
        document(13, id_chat=5, id_message=1, text_length=None, sender=None),
        document(
            14, id_chat=5, id_message=2, text_length=0, sender={"id_sender": None}
        ),
        document(15, id_chat=5, id_message=3, text_length=-1, sender=None),
    ]
    # These null-timestamp rows produce no output, but make the chats above count as small by comparison.
    rows += [document(16 + n, id_chat=6, timestamp=None) for n in range(timeless)]
    assert sorted_rows(chat_daily_digest(index_of(rows))) == [
        (-1001, FRIDAY, 6, 2, "  | twice | tie won"),
        (-1001, SATURDAY, 1, 1, "moved"),
        (5, FRIDAY, 3, 0, None),
    ]


def test_small_chats_are_shuffled_once_and_read_once(index_of):
    plan = get_executed_plan(
        chat_daily_digest(index_of([document(n, id_chat=n % 100) for n in range(500)]))
    )
    assert plan.count("Exchange") == 1


def test_large_chat_is_not_shuffled_to_single_partition(index_of):
    plan = get_executed_plan(
        chat_daily_digest(index_of([document(n) for n in range(30)]))
    )
    assert "REPARTITION" not in plan
    assert re.search(
        r"Exchange hashpartitioning\(id_chat#\d+L, id_message.*\n.*partial_max_by", plan
    )
    assert re.search(r"row_number\(\), 3, Partial", plan)
