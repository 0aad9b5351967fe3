"""Rule labelling against a plain loop over the rules. Titles and rules here
are made up for the tests."""

from __future__ import annotations

import pytest
import regex

from hirelens.functions.text import title_case
from hirelens.operators.labels import with_rule_labels
from hirelens.sources.tables import read_postings, read_title_rules
from tests.conftest import data_dir

RULES = [
    (1, "Senior", "contains", "sr"),
    (1, "Senior", "contains", "iv"),
    (2, "Mid", "contains", "ii"),
    (2, "Mid", "equals", "data analyst 2"),
    (3, "Single", "contains", "x"),
    (4, "Dotted", "contains", "jr."),
    (5, "Exact", "equals", "analyst"),
    (6, "Accent", "contains", "é"),
    (7, "Late", "contains", "sr"),
]
TITLES = [
    "Sr Analyst", "SR analyst", "Quantitative Analyst", "Analyst II", "analyst iii", "data analyst 2",
    "Data Analyst 2", "x", "Box", "tax-x", "Jr. Analyst", "jr.analyst", "analyst", "Analyst", "résumé",
    "é", "", " ", "sr", "srsr", "a sr", None, "ii-ii", "Ⅱ", "analyst\nsr",
]


def _expected(title, rules, case_blind):
    """The label of the first matching rule; None for an unmatched or NULL title."""
    text = title.lower() if title is not None and case_blind else title
    for _, label, kind, pattern in sorted(rules) if text is not None else ():
        whole_word = r"(?<![\p{L}\p{Nd}])" + regex.escape(pattern) + r"(?![\p{L}\p{Nd}])"
        if text == pattern if kind == "equals" else regex.search(whole_word, text) if case_blind else pattern in text:
            return label
    return None


def _check(titles, rules, case_blind):
    rows = with_rule_labels(titles, "title", rules, "label", case_blind=case_blind).withColumn("cased", title_case("title")).collect()
    ordered = [(r.rule_order, r.label, r.match_kind, r.pattern) for r in rules.collect()]
    assert len(rows) == titles.count()
    for r in rows:
        assert r.label == (_expected(r.title, ordered, case_blind) or r.cased), r.title


@pytest.mark.parametrize("case_blind", [False, True])
@pytest.mark.parametrize("more", [[], [(8, "Empty", "contains", "")]])
def test_labels_of_edge_titles(spark, case_blind, more):
    rules = spark.createDataFrame(RULES + more, "rule_order int, label string, match_kind string, pattern string")
    _check(spark.createDataFrame([(t,) for t in TITLES], "title string"), rules, case_blind)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("case_blind", [False, True])
def test_labels_of_sample_titles(spark, folder, case_blind):
    tables = data_dir(folder)
    _check(read_postings(spark, tables).select("title").distinct(), read_title_rules(spark, tables), case_blind)


def test_unknown_match_kind_is_refused(spark):
    rules = spark.createDataFrame([(1, "A", "regex", "a.*")], "rule_order int, label string, match_kind string, pattern string")
    with pytest.raises(ValueError):
        with_rule_labels(spark.createDataFrame([("abc",)], "title string"), "title", rules, "label")
