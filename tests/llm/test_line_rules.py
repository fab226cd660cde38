"""Compare the line rules with reference implementations in plain Python and SQL."""

import re
from collections import Counter, defaultdict
from importlib.resources import files

from earshot.llm.line_rules import RuleThresholds, apply_rules
from earshot.llm.queries import line_rule_verdicts
from tests.llm.corpus import collect_row_counts, edge_case_rows, generate_text, table
from tests.support import assert_matches_sql, connect_duckdb, final_plan

NOTICE = generate_text("notice", 70)
ROWS = [
    *((doc_id, text, None) for doc_id, text in edge_case_rows()),
    *(
        (n, f"Page {n} of  {n * n}\n{generate_text(n)}\n\nALL rights\nall RIGHTS", "a")
        for n in range(6)
    ),
    *((10 + n, f"{NOTICE}\n{generate_text(n, 20 * n)}", None) for n in range(6)),
    *((20 + n, f"all rights\n{generate_text(n)}", "b") for n in range(3)),
    *((30 + n, generate_text("copy"), "b") for n in range(9)),
    (40, "a b c a b c d x x x x\n#*$ <%&|>\n \n \na b\na b\na b ", "b"),
    *(
        (50 + n, generate_text(f"reply {n}") + "\nYes." * (n < 4), "c")
        for n in range(10)
    ),
]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def reference_line_rules(rows, limits):
    def normalize(line):
        return tuple(words_of(re.sub("[0-9]+", "0", line.lower())))

    def max_doc_frequency(host, words):
        is_short = (
            len(words) < limits.short_line_words
            and len("".join(words)) < limits.short_line_chars
        )
        return max(
            limits.line_documents,
            limits.line_share * len(texts_by_host[host]) if is_short else 0,
        )

    texts_by_host = defaultdict(set)
    texts_by_line = defaultdict(set)
    for _, text, host in rows:
        texts_by_host[host].add(text or "")
        for line in filter(words_of, (text or "").split("\n")):
            texts_by_line[host, normalize(line)].add(text)
    for doc_id, text, host in rows:
        words, lines = words_of(text or ""), (text or "").split("\n")
        nonblank_lines, trigrams = list(filter(words_of, lines)), list(
            zip(words, words[1:], words[2:])
        )
        counts = Counter(trigrams)
        n_repeated_words = len(
            {
                pos + offset
                for pos, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for offset in range(3)
            }
        )
        kept_lines = [
            line
            for line in lines
            if len(texts_by_line[host, normalize(line)])
            <= max_doc_frequency(host, normalize(line))
        ]
        n_kept_words = len(words_of("\n".join(kept_lines)))
        failed = len(words) < 50 or 2 * n_repeated_words > len(words)
        depleted = 2 * n_kept_words < len(words)
        n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
        doc_stats = (
            len(words),
            sum(map(len, words)),
            n_symbols,
            len(nonblank_lines) - len(set(nonblank_lines)),
            n_repeated_words,
            failed,
        )
        removed_counts = len(lines) - len(kept_lines), len(words) - n_kept_words
        yield doc_id, *doc_stats, not (
            failed or depleted
        ), *removed_counts, depleted, "\n".join(kept_lines)


def test_removes_frequent_lines_and_rejects_depleted_documents(spark):
    actual = collect_row_counts(apply_rules(table(spark, ROWS, "doc_id text source")))
    assert actual == Counter(reference_line_rules(ROWS, RuleThresholds()))
    assert {row[0] for row in actual if row[-2]} == {10, 11, 12, 13}
    assert (0, f"{generate_text(0)}\n") in {(row[0], row[-1]) for row in actual}


def test_frequency_threshold_scales_with_host_size(spark):
    limits = RuleThresholds(line_share=0.5)
    actual = collect_row_counts(
        apply_rules(table(spark, ROWS, "doc_id text site"), host="site", limits=limits)
    )
    assert (
        actual
        == Counter(reference_line_rules(ROWS, limits))
        != Counter(reference_line_rules(ROWS, RuleThresholds()))
    )


def test_removes_same_boilerplate_on_small_and_large_hosts(spark):
    # The notices are synthetic. The last one uses a script that has no spaces between words.
    notices = (
        f"{NOTICE}\nAll rights reserved.\n本网站的所有内容均为虚构未经许可不得转载"
    )
    bodies = [generate_text(f"body {n}", 60) for n in range(4)]
    rows = [
        (n, f"{body}\n{notices}", host)
        for host in ("small", "hot")
        for n, body in enumerate(bodies)
    ]
    other_rows = [
        (10 + n, generate_text(f"other {n}", 60) + "\nYes." * (n < 5), "hot")
        for n in range(1_000)
    ]
    actual = collect_row_counts(
        apply_rules(table(spark, rows + other_rows, "doc_id text source")),
        "doc_id",
        "depleted",
        "text",
    )
    expected = [(n, True, body) for n, body in enumerate(bodies)] * 2 + [
        (n, False, text) for n, text, _ in other_rows
    ]
    assert actual == Counter(expected)


def test_statistics_match_sql_and_plan_has_no_python_udfs(spark, small_dir):
    verdicts = line_rule_verdicts(spark, small_dir)
    sql = (files("earshot.llm") / "sql" / "text_statistics.sql").read_text()
    assert_matches_sql(
        verdicts.select(verdicts.columns[:7]), connect_duckdb(small_dir), sql
    )
    assert not re.search("Python|Arrow|Pandas", final_plan(verdicts))
