"""Tests for salting and shuffles when aggregating snapshots into monthly customer totals."""

import re

import pytest

import loantrail
from loantrail.operators import sizing, skew
from loantrail.operators.frames import aggregate
from tests.support import make_loan


def count_salts_by_key(spark, key_expr: str) -> dict[int | None, int]:
    df = spark.range(1000).selectExpr(f"{key_expr} AS key", "id")
    salted_df, row_count = skew.salt_hot_keys(df, "key", "id", rows_per_salt=50)
    assert row_count == 1000
    return dict(aggregate(salted_df, ["key"], salts="count(DISTINCT salt)").collect())


def test_only_hot_keys_are_salted(spark):
    salt_counts = count_salts_by_key(spark, "if(id < 200, -7, id % 40)")
    assert salt_counts == {-7: 4, **dict.fromkeys(range(40), 1)}


def test_null_keys_are_preserved_and_salted(spark):
    salt_counts = count_salts_by_key(spark, "if(id < 200, NULL, id % 40)")
    assert salt_counts == {None: 4, **dict.fromkeys(range(40), 1)}


def test_all_hot_keys_are_salted_when_hot_key_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEYS", 2)
    assert count_salts_by_key(spark, "id % 5") == dict.fromkeys(range(5), 4)


def test_terms_and_collateral_are_computed_after_first_shuffle(
    spark, small_book, capsys
):
    loantrail.feature_profile(spark, small_book).explain()
    post_shuffle, _, pre_shuffle = capsys.readouterr().out.rpartition("Exchange")
    assert "months_between" not in pre_shuffle and "collateral" not in pre_shuffle
    assert "months_between" in post_shuffle


def test_feature_profile_salts_only_skewed_customer(spark, book, monkeypatch, capsys):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 320)
    rows = [make_loan(0, 77 if n < 40 else n, n, balance=n) for n in range(60)]
    loantrail.feature_profile(spark, book(loan_snapshots=rows)).explain()
    plan_text = capsys.readouterr().out
    assert re.search(r"= 77\)+ THEN pmod\(xxhash64\(instr_nbr.*, 4\) ELSE 0", plan_text)
