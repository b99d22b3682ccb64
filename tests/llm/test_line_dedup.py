from haulwatch.llm.line_dedup import (
    hash_lines,
    remove_boilerplate,
    find_boilerplate_lines,
)
from haulwatch.sources.workspace import materialized
from tests.llm.corpus import documents, to_sorted_tuples

PAGES = [
    (1, "Menu\nfirst\n\nlocal", "a"),
    (2, "second\n  Menu\r\n\nlocal\nMenu", "b"),
    (3, "Menu", None),
    (4, "local\n\nlocal", "a"),
    (4, "local\n\nlocal", "a"),
    (4, "same id\nMenu", "a"),
    (None, "menu\nMenu", "a"),
    (5, None, "c"),
    (6, "", "c"),
]


def test_removes_lines_by_distinct_site_count_not_frequency(spark):
    cleaned = remove_boilerplate(documents(spark, PAGES), min_sites=3)
    assert to_sorted_tuples(
        cleaned.select("document.doc_id", "text", "n_lines", "n_removed")
    ) == to_sorted_tuples(
        [
            (1, "first\n\nlocal", 4, 1),
            (2, "second\n\nlocal", 5, 2),
            (3, "", 1, 1),
            (4, "local\n\nlocal", 3, 0),
            (4, "local\n\nlocal", 3, 0),
            (4, "same id", 2, 1),
            (None, "menu", 2, 1),
            (5, None, 0, 0),
            (6, "", 1, 0),
        ]
    )


def test_keeps_first_occurrence_and_does_not_truncate_long_texts(spark):
    long_text = "\n".join(f"line {i}\nMenu" for i in range(50_000))
    docs = documents(spark, [*PAGES, (7, long_text, "a")])
    cleaned = remove_boilerplate(docs, min_sites=3, keep_first=True)
    texts = dict(
        cleaned.where("text != 'x'").select("document.doc_id", "text").collect()
    )
    assert (texts[1], texts[3], texts[7]) == (
        PAGES[0][1],
        "",
        long_text.replace("\nMenu", ""),
    )


def test_estimates_near_the_threshold_are_replaced_by_exact_counts(spark):
    site_counts = [20, *range(290, 311), 900]
    pages = [
        (
            site,
            "\n".join(f"on {n_sites}" for n_sites in site_counts if site < n_sites),
            f"site{site}",
        )
        for site in range(900)
    ]
    lines = hash_lines(documents(spark, pages), "source")
    boilerplate = find_boilerplate_lines(lines, 300, 7, materialized).collect()
    assert sorted(row.n_sites for row in boilerplate if row.is_exact) == list(
        range(300, 311)
    )
    assert [row.n_sites > 600 for row in boilerplate if not row.is_exact] == [True]


def test_frequent_line_on_few_sites_is_aggregated_before_join(spark, at_scale, capsys):
    pages = [
        (doc_id, f"page {doc_id}\nMenu", f"site{doc_id % 3}") for doc_id in range(3000)
    ]
    boilerplate = find_boilerplate_lines(
        hash_lines(documents(spark, pages), "source"), 3, 12, materialized
    )
    boilerplate.explain()
    plan = capsys.readouterr().out
    assert plan.rindex("SortMergeJoin") < plan.index("count(distinct")
    assert to_sorted_tuples(
        boilerplate.select("first_doc_id", "n_sites", "is_exact")
    ) == [(0, 3, True)]
