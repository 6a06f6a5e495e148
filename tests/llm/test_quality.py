import re
from collections import Counter

from pyspark.sql.functions import raise_error, when

from matchform.llm import jobs, jobs_sql
from matchform.llm.quality import (
    DEFAULT_RULES,
    REPEATED_PHRASES,
    TOO_SHORT,
    Rule,
    RuleProfile,
    apply_cascade,
    order_rules_by_efficiency,
    evaluate_quality,
    profile_rules,
    word_list_rule,
)
from tests.comparing import assert_tables_equal, run_sql
from tests.llm.corpus import (
    collect_multiset,
    documents,
    odd_documents,
    generate_text,
    read_sample_table,
    spaced_words,
    windows,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text):
    words = spaced_words(text)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    ngram_counts = Counter(windows(words, 5))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(windows(words, 5))
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_on_edge_cases(spark):
    pairs = [
        *odd_documents(),
        (1, "a a a a a a"),
        (2, "a b c d e x a b c d e"),
        (3, "x\n \nx\n \nx\r\n<b>|#\nx"),
    ]
    result_df = evaluate_quality(
        documents(spark, pairs, clashing=True), report=COUNT_COLUMNS
    )
    assert collect_multiset(result_df, "doc_id", *COUNT_COLUMNS) == Counter(
        (doc_id, *reference_counts(text)) for doc_id, text in pairs
    )
    assert set(collect_multiset(result_df, "`odd.name`", "_judged")) == {("x", "x")}
    assert result_df.where("kept AND n_words < 10").count() == 0


def test_each_rule_rejects_matching_text(spark):
    words = generate_text(40, 0).split()
    # The low-quality and abusive texts are synthetic test data.
    texts_by_rule = {
        None: " ".join(words),
        "too_short": " ".join(words[:9]),
        "repeated_phrases": " ".join(words + words[:5]),
        "repeated_lines": "\n".join(
            f"{word}\nhome\nshop\nhelp" for word in sorted(set(words))
        ),
        "stuttering": " ".join(f"{word} {word}" for word in words),
        "symbols": " | ".join(words),
        "shouting": " ".join(words).upper(),
        "abuse": " ".join([*words, "you Stupid, idiot!"]),
        "word_length": " ".join(word * 6 for word in words),
    }
    result_df = evaluate_quality(
        documents(spark, list(enumerate(texts_by_rule.values())))
    ).orderBy("doc_id")
    assert [(row.rejected_by, row.kept) for row in result_df.collect()] == [
        (name, name is None) for name in texts_by_rule
    ]


def test_benign_uses_of_blocklisted_words_are_kept(spark):
    texts = [
        "After five long sets the loser praised the crowd and thanked the ball kids.",
        "On Tuesdays the neighbours put their trash out early, so the trash is gone by noon.",
        "The clown swept up the trash once the last of the visitors had left the tent.",
        "Of all the novels on the list, The Idiot took the class longest to finish.",
    ]
    assert evaluate_quality(documents(spark, list(enumerate(texts)))).where(
        "kept"
    ).count() == len(texts)


def test_word_list_rule_matches_whole_words_case_insensitively(spark):
    # The texts and the blocklisted word are synthetic test data.
    texts = [
        "un ZÉBULON! ici",
        "des zébulons ici",
        f"zébulon {generate_text(9, 0)}",
        "",
        None,
    ]
    rules = [
        word_list_rule("nothing", [], 0),
        word_list_rule("listed", ["Zébulon"], 10),
    ]
    result_df = evaluate_quality(
        documents(spark, list(enumerate(texts))), rules
    ).orderBy("doc_id")
    assert [row.rejected_by for row in result_df.collect()] == [
        "listed",
        None,
        None,
        None,
        None,
    ]


def test_cascade_short_circuits_after_rejection(spark):
    raising_rule = Rule(
        "trap",
        lambda metrics: when(
            metrics["n_words"] < 10, raise_error("not short-circuited")
        ).otherwise(False),
    )
    result_df = apply_cascade(
        documents(spark, [(1, "too short"), (2, generate_text(20, 0))]),
        [TOO_SHORT, raising_rule],
    )
    assert collect_multiset(result_df, "doc_id", "rejected_by") == Counter(
        [(1, "too_short"), (2, None)]
    )


def test_rules_are_ordered_by_measured_rejections_per_cost(spark):
    docs_df = documents(
        spark, [(i, generate_text(3 if i % 2 else 3_000, i)) for i in range(40)]
    )
    slow_profile, fast_profile = profile_rules(docs_df, [REPEATED_PHRASES, TOO_SHORT])
    assert (slow_profile.rejected_share, fast_profile.rejected_share) == (
        0,
        0.5,
    ) and slow_profile.nanoseconds > fast_profile.nanoseconds
    profiles = [
        RuleProfile(rule, *stats)
        for rule, stats in zip(DEFAULT_RULES, [(0.5, 100), (0.1, 10), (0, 1)])
    ]
    assert order_rules_by_efficiency(profiles) == [DEFAULT_RULES[i] for i in (1, 0, 2)]


def test_quality_report_matches_sql_and_labels(spark, medium_dir):
    report_df = jobs.quality_report(spark, medium_dir)
    assert not re.search(
        "Python|Arrow|Pandas", report_df._jdf.queryExecution().executedPlan().toString()
    )
    table = report_df.toArrow()
    assert_tables_equal(table, run_sql(medium_dir, jobs_sql.QUALITY_VERDICTS))
    kept_by_id = dict(zip(table["doc_id"].to_pylist(), table["kept"].to_pylist()))
    labels = read_sample_table(medium_dir, "labels", "doc_id", "quality", "toxic")
    assert sum(
        kept_by_id[doc_id] == (quality > toxic) for doc_id, quality, toxic in labels
    ) > 0.93 * len(labels)


def test_handles_empty_input(spark):
    assert evaluate_quality(documents(spark, [])).count() == 0
