from collections import defaultdict
from random import Random

import pytest

from skyhex.llm.boilerplate import remove_boilerplate
from skyhex.session import create_small_df
from tests.llm.texts import EDGE_CASE_TEXTS, index_by_id

SCHEMA = "doc_id long, text string, host string"


def test_removes_lines_by_distinct_site_count_not_frequency(spark):
    rows = [(n, f"own {n}\n  Accept cookies\r\n\nour motto", "busy") for n in range(50)]
    rows += [
        (50, "Accept cookies\nin two\nAccept cookies", "b"),
        (51, "Accept cookies", ""),
        (52, "in two\n\naccept cookies", "c"),
        (53, "in two\nAccept cookies\n", None),
        (54, None, "d"),
    ]
    result = index_by_id(
        remove_boilerplate(create_small_df(spark, rows, SCHEMA), "host", min_sites=3)
    )
    assert [result[n]["text"] for n in (7, 50, 51, 52, 53, 54)] == [
        "own 7\n\nour motto",
        "in two",
        "",
        "in two\n\naccept cookies",
        "in two\n",
        "",
    ]
    assert [result[50][name] for name in ("n_lines", "n_removed", "removed_lines")] == [
        3,
        2,
        [0, 2],
    ]


@pytest.mark.side_by_side
@pytest.mark.parametrize("sketch_bits", [4, 7])
def test_threshold_is_exact_with_low_precision_sketches(spark, sketch_bits):
    def build_text(site, limit):
        return "\n".join(f"on {n_sites} sites" for n_sites in range(site + 1, limit))

    rows = [(site, build_text(site, 300), f"site{site}") for site in range(300)]
    documents = create_small_df(spark, rows, SCHEMA).repartition(5)
    result = index_by_id(
        remove_boilerplate(documents, "host", min_sites=120, sketch_bits=sketch_bits)
    )
    assert [result[site]["text"] for site in range(300)] == [
        build_text(site, 120) for site in range(300)
    ]


def reference_remove_boilerplate(rows, min_sites):
    sites_by_line = defaultdict(set)
    for _, text, site in rows:
        for line in (text or "").encode().split(b"\n"):
            if line.strip() and site is not None:
                sites_by_line[line.strip()].add(site)
    for doc_id, text, _ in rows:
        lines = dict(enumerate((text or "").encode().split(b"\n")))
        removed = [
            n
            for n, line in lines.items()
            if len(sites_by_line[line.strip()]) >= min_sites
        ]
        cleaned_text = b"\n".join(line for n, line in lines.items() if n not in removed)
        yield doc_id, [len(lines), len(removed), removed, cleaned_text.decode()]


@pytest.mark.side_by_side
@pytest.mark.parametrize("min_sites", [1, 5, 20])
def test_matches_reference_on_random_crawl(spark, min_sites):
    rng = Random(min_sites)

    def random_line():
        prefix, suffix = rng.choices(
            ["", "", " ", "\t", "\r", "\N{NO-BREAK SPACE}"], k=2
        )
        return prefix + rng.choice(["", f"line {int(rng.paretovariate(0.5))}"]) + suffix

    texts = [
        "\n".join(random_line() for _ in range(rng.randrange(15))) for _ in range(400)
    ]
    hosts = [None, "", *["busy"] * 20, *(f"site{n}" for n in range(40))]
    rows = [
        (n, text, rng.choice(hosts))
        for n, text in enumerate(texts + EDGE_CASE_TEXTS * 6)
    ]
    documents = create_small_df(spark, rows, SCHEMA).repartition(5)
    result = index_by_id(remove_boilerplate(documents, "host", min_sites=min_sites))
    columns = "n_lines", "n_removed", "removed_lines", "text"
    actual = {doc_id: [row[name] for name in columns] for doc_id, row in result.items()}
    assert actual == dict(reference_remove_boilerplate(rows, min_sites))
