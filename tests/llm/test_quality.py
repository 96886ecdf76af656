import re
from collections import Counter

from tallyhouse.llm.quality import METRIC_COLUMNS, QualityRules, apply_quality_rules
from tallyhouse.llm.queries import quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    collect,
    make_documents,
    make_random_text,
    read_sample_rows,
)


def reference_metrics(text: str | None) -> list:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    counts = [
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    ]
    return [
        *counts,
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    ]


def get_actual_metrics(row) -> list:
    return [row[name] for name in (*METRIC_COLUMNS, "base_failed")]


def test_edge_case_metrics_match_reference(spark, small_batches):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c a b c A b c",
        "#1\n#1\n \n \n#1 ",
        make_random_text(60, 0),
        "a b\n" * 100_000,
    ]
    rows = [*enumerate(texts), (None, "no id"), (1, "twice"), (1, "twice")]
    result = collect(apply_quality_rules(make_documents(spark, rows)))
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(rows)
    assert all(
        get_actual_metrics(row) == reference_metrics(row["text"])
        and row["kept"] != row["base_failed"]
        for row in result
    )
    assert collect(apply_quality_rules(make_documents(spark, []))) == []


def test_removes_boilerplate_lines_and_rejects_depleted_documents(spark, at_scale):
    legal_notice = make_random_text(120, "legal")
    tagline = make_random_text(8, "motto")
    duplicate_text = make_random_text(70, "popular")
    rows = [
        (
            n,
            f"Page {n:02} of the SITE{'!' * n}\n{make_random_text(60, n)}\n\n---",
            "big",
        )
        for n in range(40)
    ]
    rows += [
        (100 + n, f"{make_random_text(20, -n)}\n{legal_notice}", "big")
        for n in range(9)
    ]
    rows += [
        (
            200 + n,
            f"{tagline}\n{make_random_text(60, 200 + n)}",
            "big" if n < 8 else None,
        )
        for n in range(11)
    ]
    rows += [(300 + n, duplicate_text, "big") for n in range(30)]
    rows += [(400, f"Page 01 of the site\n{legal_notice}", "other")]
    rules = QualityRules(max_documents=8, min_documents=3, max_host_share=0.5)
    result = collect_by_id(apply_quality_rules(make_documents(spark, rows), rules))

    def get_outcome(doc_id: int) -> tuple:
        return result[doc_id]["n_lines_removed"], result[doc_id]["kept"]

    assert result[7]["text"] == f"{make_random_text(60, 7)}\n\n---" and get_outcome(
        7
    ) == (1, True)
    assert (
        get_outcome(100) == (1, False)
        and result[100]["depleted"]
        and not result[100]["base_failed"]
    )
    assert get_outcome(200) == (0, True), "at the limit, and a small share of its host"
    assert get_outcome(210) == (1, True), "all of a small host"
    assert get_outcome(300) == (0, True), "copies count once"
    assert get_outcome(400) == (0, True), "frequent on another host only"


def test_report_matches_reference(spark, small_dir):
    expected = {
        row["doc_id"]: reference_metrics(row["text"])
        for row in read_sample_rows(small_dir)
    }
    assert {
        row["doc_id"]: get_actual_metrics(row)
        for row in quality_verdicts(spark, small_dir).collect()
    } == expected
