"""Tests for text statistics and quality thresholds. The low-quality texts are synthetic."""

import pytest

from tests.llm.corpus import (
    make_df,
    get_physical_plan,
    generate_text,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_results_equal, collect_sorted_rows, sample_dir
from tillflow.llm.quality_rules import Threshold, apply_quality_rules
from tillflow.llm.queries import quality_verdicts
from tillflow.llm.tables import read_table
from tillflow.llm.text_statistics import COUNTS, RATIOS


def test_base_counts_match_reference_sql(spark, corpus_dir):
    result_df = quality_verdicts(spark, corpus_dir).cache()
    assert_results_equal(
        result_df.drop("kept", "failed_rules"),
        run_sql("base_quality_counts", corpus_dir),
    )
    assert result_df.filter("kept AND base_failed").isEmpty()


def test_computes_statistics_for_regular_null_and_blank_texts(spark):
    text = "The cat, THE END...\n- 12 #x\n\n- 12 #x\nof it. \r"
    docs = make_df(spark, [(0, text), (1, None), (2, ""), (3, " \n ")])
    stats = (
        apply_quality_rules(docs, [], [*COUNTS, *RATIOS]).orderBy("doc_id").collect()
    )
    assert {name: stats[0][name] for name in COUNTS} == {
        "n_words": 12,
        "word_chars": 31,
        "n_distinct_words": 9,
        "n_stop_words": 2,
        "n_repeat_words": 0,
        "n_letterless_words": 4,
        "n_capital_runs": 2,
        "n_symbols": 2,
        "n_lines": 4,
        "n_dup_lines": 1,
        "n_bullet_lines": 2,
        "n_ellipsis_lines": 1,
        "n_sentence_lines": 2,
    }
    assert (stats[0].words_per_line, stats[0].dup_line_ratio) == (3.0, 0.25)
    assert {row[name] for row in stats[1:] for name in (*COUNTS, *RATIOS)} == {0}


def test_each_low_quality_text_fails_only_its_expected_rule(spark):
    words = generate_text(1, 120).split()
    lines = [" ".join(words[start : start + 8]) for start in range(0, 120, 8)]
    failing_text_by_rule = {
        "n_words": "too short to judge",
        "repeat_word_ratio": " ".join(words + words[:30]),
        "mean_word_length": " ".join(word * 5 for word in words[:40]),
        "symbol_ratio": "### ".join(words[:40]),
        "letterless_word_ratio": " ".join(
            f"{word} 1{n}" for n, word in enumerate(words[:30])
        ),
        "capital_run_ratio": " ".join(words[:40]).upper(),
        "stop_word_ratio": " ".join(f"{word}x" for word in words),
        "dup_line_ratio": "\n".join([" ".join(words), *"abaabbabbbaaa"]),
        "bullet_line_ratio": "\n".join(f"- {line}" for line in lines),
        "ellipsis_line_ratio": "...\n".join(lines),
    }
    docs = make_df(
        spark,
        [*failing_text_by_rule.items(), ("clean", "\n".join(lines))],
        "kind string, text string",
    )
    results = collect_sorted_rows(
        apply_quality_rules(docs).select("kind", "failed_rules", "kept")
    )
    assert results == sorted(
        [("clean", [], True), *((name, [name], False) for name in failing_text_by_rule)]
    )


def test_threshold_is_inclusive_and_skips_short_texts(spark):
    docs = make_df(spark, enumerate(["#", "# b c d", "# # c d", "a b c d"]))
    rule = Threshold("symbol_ratio", low=0.25, high=0.25, min_words=2)
    valid_df = apply_quality_rules(docs, [rule]).filter("kept").select("doc_id")
    assert collect_sorted_rows(valid_df) == [(0,), (1,)]
    with pytest.raises(ValueError, match="Unknown statistics"):
        apply_quality_rules(docs, [Threshold("charm", low=1)])


def test_rule_results_agree_with_labels(spark):
    data_dir = sample_dir("sf0.01")
    labeled_df = quality_verdicts(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    outcomes = collect_sorted_rows(
        labeled_df.filter("NOT base_failed").select("quality", "kept")
    )
    assert (1, False) not in outcomes
    assert outcomes.count((0, False)) > 10 * outcomes.count((0, True))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    valid_text = generate_text(2, 50)
    docs = with_conflicting_columns(
        make_df(spark, [(None, valid_text), (1, None), (1, None)]), "kept fields words"
    )
    result_df = apply_quality_rules(docs)
    assert result_df.columns == [
        "doc_id",
        "text",
        "kept",
        "fields",
        "words",
        "failed_rules",
    ]
    expected = [(None, True, "clash"), (1, False, "clash"), (1, False, "clash")]
    assert collect_sorted_rows(result_df.select("doc_id", "kept", "fields")) == expected
    assert apply_quality_rules(make_df(spark, [])).isEmpty()


def test_filter_does_not_duplicate_rule_expression_in_plan(spark):
    docs = read_table(spark, sample_dir("sf0.001"), "documents")
    plan = get_physical_plan(apply_quality_rules(docs).filter("kept").select("doc_id"))
    assert (
        plan.count("Generate") == 1
        and "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    )
    assert plan.count(r"\S+") == 1 and "Exchange" not in plan and "Python" not in plan
