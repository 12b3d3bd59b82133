"""Functions written in Python, behind a name, against the jobs that use columns."""

from __future__ import annotations

import pytest

from sparkcalls.functions.sql import call_named, define_hinted
from sparkcalls.plans.calls import call_batch
from sparkcalls.plans.python_functions import python_function_answers


@pytest.mark.parametrize("folder", ["odd_dir", "mid_dir"])
def test_both_forms_answer_like_the_call_batch(spark, folder, request):
    tables = request.getfixturevalue(folder)
    answers = call_batch(spark, tables).where("error IS NULL AND function_name IN ('estimate_fare', 'page_summary')")
    want = {(r["call_id"], form): (r["function_name"], r["value_double"], r["value_text"]) for r in answers.collect() for form in ("typed", "declared")}
    got = python_function_answers(spark, tables).collect()
    assert len(got) == len(want)
    assert {(r["call_id"], r["form"]): (r["function_name"], r["value_double"], r["value_text"]) for r in got} == want


def test_registering_again_replaces_the_function(spark):
    def longer(text: str | None, times: int) -> str:
        """The text, several times."""
        return (text or "-") * times

    def shorter(text: str | None, times: int) -> str:
        return (text or "-")[:times]

    define_hinted(spark, longer, "reworked")
    assert call_named(spark, "reworked", {"times": 2, "text": "abc"}).first()["output"] == "abcabc"
    assert "several times" in "".join(r[0] for r in spark.sql("DESCRIBE FUNCTION EXTENDED reworked").collect())
    define_hinted(spark, shorter, "reworked")
    assert call_named(spark, "reworked", {"times": 2, "text": "abc"}).first()["output"] == "ab"
    with pytest.raises(TypeError):
        define_hinted(spark, _of_lists, "of_lists")


def _of_lists(values: list) -> int:
    return len(values)
